"""Token alignment against a merge of two token lists in plain Python, on texts made up for the test."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from txflow.llm import token_alignment
from txflow.llm.text import ROW_GROUP, stored, tokenizer_file

SCHEMA = "doc_id bigint, text string, batch bigint, codes string"


def texts_made_up():
    rng = random.Random(4)
    stems = ["the", "ing", "sho", "wer", "th", "ñad", "llo", "é", "3"]
    some = [" ".join("".join(rng.choices(stems, k=rng.randint(1, 3))) for _ in range(rng.randint(1, 200))) for _ in range(20)]
    odd = [None, "", " ", "  two  spaces ", "\ttab\r\n\nlines", "Don't <|endoftext|> </s> <0x41>", "a ▁ mark", "日本語 😀 \x00 ß", "ab" * 900, "\xa0x"]
    return [*some, *odd, some[0], some[0]]


def overlaps(ends_a, ends_b):
    """Links and cuts of two token lists, by comparing all byte ranges."""
    ranges_a, ranges_b = (list(zip([0, *ends[:-1]], ends)) for ends in (ends_a, ends_b))
    links = [(i, j) for i, (a, b) in enumerate(ranges_a) for j, (c, d) in enumerate(ranges_b) if max(a, c) < min(b, d)]
    return links, sorted(set(ends_a) & set(ends_b))


def test_lockstep_finds_all_overlaps():
    rng = random.Random(8)
    ends_a, ends_b, first, total = [], [], [], 0
    for size in (1, 2, 40, 7, 90):
        first.append(len(ends_a))
        for ends in (ends_a, ends_b):
            ends += sorted(rng.sample(range(total + 1, total + size), rng.randint(0, size - 1))) + [total + size]
        total += size
    links, cuts = overlaps(ends_a, ends_b)
    for stretch in (1, 3, 1000):
        a, b, cut_a, cut_b = token_alignment.lockstep(np.array(ends_a), np.array(ends_b), np.array(first), stretch)
        assert list(zip(a.tolist(), b.tolist())) == links
        assert np.array(ends_a)[cut_a].tolist() == np.array(ends_b)[cut_b].tolist() == cuts


def test_alignment_equals_a_plain_merge(spark):
    tokenizer, model = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    one, other = Tokenizer.from_str(tokenizer.decode()), sentencepiece.SentencePieceProcessor(model_proto=model)
    one.encode_special_tokens = True
    alphabet = token_alignment.byte_alphabet()
    texts, found, counts = texts_made_up(), [], Counter()
    for text in texts:
        a, b = (one.encode(" " + text, add_special_tokens=False).ids, other.encode(text)) if text else ([], [])
        bytes_a = [bytes(alphabet[c] for c in one.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(other.id_to_piece(i)[1:-1], 16)]) if other.is_byte(i) else other.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
            a, b, bytes_a, bytes_b = [], [], [], []
        ends_a, ends_b = (np.cumsum([len(x) for x in own], dtype=int).tolist() for own in (bytes_a, bytes_b))
        links, cuts = overlaps(ends_a, ends_b)
        groups = [
            ",".join(str(i) for i, end in zip(a, ends_a) if start < end <= cut) + "|" + ",".join(str(i) for i, end in zip(b, ends_b) if start < end <= cut)
            for start, cut in zip([0, *cuts], cuts)
        ]
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        found.append((len(a), len(b), len(groups), [(a[i], b[j]) for i, j in links], digest))
        counts.update(found[-1][3])
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    want = sorted(
        (i, n_a, n_b, n_groups, len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links), digest)
        for i, (n_a, n_b, n_groups, links, digest) in enumerate(found)
    )
    docs = spark.createDataFrame([(i, text, 0, "x") for i, text in enumerate(texts)], SCHEMA).repartition(3)
    columns = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    assert sorted(map(tuple, token_alignment.aligned_documents(docs, tokenizer, model).select(*columns).collect())) == want
    assert sum(row[1] == 0 for row in want) == 3  # null, empty, and a mark that reads back as a space
    assert token_alignment.aligned_documents(docs.limit(0), tokenizer, model).count() == 0


def test_rows_of_megabytes_are_stored_a_few_at_a_time(spark):
    """A task holds a whole row group, so its size must not follow the number of batches that a task aligns."""
    size = 2 << 20
    rows = spark.range(0, 24, 1, 1).select(F.expr(f"randstr({size}, 1)").cast("binary").alias("codes"))
    found = stored(rows, "wide", **ROW_GROUP)
    groups = [
        pq.ParquetFile(f.removeprefix("file://")).metadata.row_group(i).num_rows
        for f in found.inputFiles()
        for i in range(pq.ParquetFile(f.removeprefix("file://")).metadata.num_row_groups)
    ]
    assert sum(groups) == 24 and max(groups) * size <= 2 * ROW_GROUP["parquet.block.size"]
