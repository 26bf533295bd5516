"""Alignment of two tokenizations of the same texts, and how firmly the corpus links their tokens.

Both tokenizers cut a text's bytes into tokens.  A token of one and a token of
the other are linked where their byte ranges overlap; where tokens of both end
at the same byte, the text is cut into groups.

All documents of a batch are merged in lockstep.  One state vector has a pair of
pointers for each; a step emits the link under every pair, moves the pointer
whose token ends first, or both at a cut, and drops the documents that are
finished.  A long document takes several places in the vector, each with a
stretch of its tokens, so that it doesn't run on alone.

How often a pair of ids is linked is a count over the whole corpus.  A batch
has far fewer pairs of ids than links, so batches send only their pairs through
the shuffle and get back those pairs' counts; links stay where they are stored.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from txflow.llm.piece_codec import MARK, PieceCodec
from txflow.llm.text import ROW_GROUP, as_bytes, documents, map_batches, stored, tokenizer_file
from txflow.llm.token_counts import SPACE
from txflow.llm.token_store import UNEVEN, Encoder

#: Tokens that one place of the state vector merges at most.
STRETCH = 512
SPACE_FIRST = re.compile(f"[{SPACE}]")
SUMMARY = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"


def byte_alphabet() -> dict[str, int]:
    """The printable characters by which byte-level vocabularies write bytes: most stand for themselves, the rest from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """The bytes of each token, and how the tokens are written in a list of groups."""

    def __init__(self, surfaces: list[bytes], end: str):
        self.surfaces = surfaces
        self.sizes = np.array([len(s) for s in surfaces], "i8")
        #: Ids in decimal, before another one of their group and, from the vocabulary's size on, as the last of it.
        self.written = [f"{i}{after}" for after in (",", end) for i in range(len(surfaces))]

    def reads_as(self, ids: np.ndarray, text: bytes) -> bool:
        return b"".join(map(self.surfaces.__getitem__, ids.tolist())) == text


class TokenizerPair:
    """A byte-level tokenizer (A) and a SentencePiece model (B), both applied to a text after a space."""

    def __init__(self, tokenizer: bytes, model: bytes):
        self.encoder, self.codec = Encoder(tokenizer), PieceCodec(model)
        self.encoder.library.encode_special_tokens = True  # their strings in a text are plain text
        library, alphabet = Tokenizer.from_str(tokenizer.decode()), byte_alphabet()
        tokens = [library.id_to_token(i) or "" for i in range(library.get_vocab_size())]
        self.a = Vocabulary([bytes(alphabet.get(c, 0) for c in token) for token in tokens], "|")
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        raw = {i: bytes([b]) for b, i in enumerate(self.codec.byte_ids)}
        surfaces = [pieces.id_to_piece(i).replace(MARK, " ").encode() for i in range(pieces.get_piece_size())]
        self.b = Vocabulary([raw.get(i, surface) for i, surface in enumerate(surfaces)], ";")
        self.written = self.a.written + self.b.written

    def _after_space(self, text: str) -> bytes:
        if SPACE_FIRST.match(text) or UNEVEN.search(text):
            return self.encoder.encode(" " + text)
        return b"".join(map(self.encoder.after_space.__getitem__, text.split(" ")))

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of both; none where either's tokens don't read as the space and the text."""
        decoded, whole = text.decode(), b" " + text
        a = np.frombuffer(self._after_space(decoded), "<u4")
        b = np.frombuffer(self.codec.encode(decoded), "<u4")
        if text and self.a.reads_as(a, whole) and self.b.reads_as(b, whole):
            return a, b
        return a[:0], b[:0]


@lru_cache(maxsize=1)
def tokenizer_pair(tokenizer: bytes, model: bytes) -> TokenizerPair:
    return TokenizerPair(tokenizer, model)


def lockstep(ends_a: np.ndarray, ends_b: np.ndarray, first_a: np.ndarray, stretch: int = STRETCH):
    """Merge the tokens of many documents at once.

    ``ends_a`` and ``ends_b`` are the end bytes of all tokens, document after
    document, counted on from one to the next; ``first_a`` has each document's
    first A token.  Returns the linked A and B tokens in their order, and for
    each A and B token whether a group ends with it.
    """
    cut_a, cut_b = np.zeros(len(ends_a), bool), np.zeros(len(ends_b), bool)
    if not len(ends_a):
        return np.empty(0, "i8"), np.empty(0, "i8"), cut_a, cut_b
    begin = np.union1d(first_a, np.arange(0, len(ends_a), stretch))
    stop = np.append(begin[1:], len(ends_a))
    # The B token that reaches beyond the byte where the first A token begins.
    other = np.searchsorted(ends_b, np.append(0, ends_a)[begin], "right")
    room = stop - begin + np.append(other[1:], len(ends_b)) - other + 1
    at = np.cumsum(room) - room
    linked_a, linked_b = np.full(room.sum(), -1), np.full(room.sum(), -1)
    a, b = begin, other
    while len(a):
        linked_a[at], linked_b[at] = a, b
        end_a, end_b = ends_a[a], ends_b[b]
        cut = end_a == end_b
        cut_a[a[cut]] = cut_b[b[cut]] = True
        a, b, at = a + (end_a <= end_b), b + (end_b <= end_a), at + 1
        going = a < stop
        if not going.all():
            a, b, at, stop = a[going], b[going], at[going], stop[going]
    used = linked_a >= 0
    return linked_a[used], linked_b[used], cut_a, cut_b


def group_digests(pair: TokenizerPair, ids_a, ids_b, cut_a, cut_b, sizes_a, sizes_b) -> list[str]:
    """For each document, the SHA-256 of its groups written as ``a1,a2|b1;a3|b2,b3``; an empty text without tokens."""
    # A group's A tokens come before its B tokens, and both after all groups before.
    before_a = np.cumsum(cut_a) - cut_a
    before_b = np.cumsum(cut_b) - cut_b
    ends_a, ends_b = np.append(np.flatnonzero(cut_a) + 1, 0), np.append(0, np.flatnonzero(cut_b) + 1)
    place = np.empty(len(ids_a) + len(ids_b), "i8")
    place[np.arange(len(ids_a)) + ends_b[before_a]] = ids_a + len(pair.a.surfaces) * cut_a
    place[np.arange(len(ids_b)) + ends_a[before_b]] = ids_b + len(pair.b.surfaces) * cut_b + len(pair.a.written)
    found, start = [], 0
    for size in (sizes_a + sizes_b).tolist():
        text = "".join(map(pair.written.__getitem__, place[start : start + size].tolist()))
        found.append(hashlib.sha256(text[:-1].encode()).hexdigest() if size else "")
        start += size
    return found


def code_type(pairs: int) -> str:
    """The integers that number a batch's pairs."""
    return "<u2" if pairs <= 1 << 16 else "<u4"


def align(docs: DataFrame, tokenizer: bytes, model: bytes) -> DataFrame:
    """Align every text; one row for each batch of documents.

    ``batch``; ``docs`` with the documents' own figures; ``pairs``, the pairs of
    ids linked in the batch (B's id in the upper half), with how many ``links``
    each has; ``codes``, the number of each link's pair, as :func:`code_type` has it.
    """
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer, model))

    def step(batches):
        pair, number = tokenizer_pair(*shared.value), TaskContext.get().partitionId() << 32
        for doc_ids, texts in batches:
            encoded = [pair.encode(text) for text in as_bytes(texts)]
            ids_a, ids_b = (np.concatenate([np.empty(0, "u4"), *(x[i] for x in encoded)]).astype("i8") for i in (0, 1))
            sizes_a, sizes_b = (np.array([len(x[i]) for x in encoded], "i8") for i in (0, 1))
            ends_a, ends_b = np.cumsum(pair.a.sizes[ids_a]), np.cumsum(pair.b.sizes[ids_b])
            first_a = (np.cumsum(sizes_a) - sizes_a)[sizes_a > 0]
            linked_a, linked_b, cut_a, cut_b = lockstep(ends_a, ends_b, first_a)
            codes, pairs = pd.factorize(ids_b[linked_b] << 32 | ids_a[linked_a])
            owner = np.repeat(np.arange(len(encoded)), sizes_a)
            n_links = np.bincount(owner[linked_a], minlength=len(encoded))
            n_groups = np.bincount(owner[cut_a], minlength=len(encoded))
            digests = group_digests(pair, ids_a, ids_b, cut_a, cut_b, sizes_a, sizes_b)
            columns = [doc_ids.to_pylist(), *(x.tolist() for x in (sizes_a, sizes_b, n_groups, n_links)), digests]
            names = [field.split()[0] for field in SUMMARY.split(", ")]
            yield {
                "batch": [number],
                "docs": [[dict(zip(names, row)) for row in zip(*columns)]],
                "pairs": [pairs],
                "links": [np.bincount(codes, minlength=len(pairs))],
                "codes": [codes.astype(code_type(len(pairs))).tobytes()],
            }
            number += 1

    step.whole = True
    summary = ",".join(":".join(field.split()) for field in SUMMARY.split(", "))
    schema = f"batch bigint, docs array<struct<{summary}>>, pairs array<bigint>, links array<bigint>, codes binary"
    return map_batches(docs.select("doc_id", "text"), step, schema)


def pair_counts(batches: DataFrame) -> DataFrame:
    """``pair, count, best``: each pair of ids linked in the corpus, how many links it has, and whether its B id has none with more."""
    own = batches.select(F.explode(F.arrays_zip("pairs", "links")).alias("p")).groupBy("p.pairs").agg(F.sum("p.links").alias("count"))
    counts = stored(own.withColumnRenamed("pairs", "pair"), "pairs")
    highest = counts.groupBy(F.shiftright("pair", 32).alias("id_b")).agg(F.max("count").alias("highest"))
    joined = counts.join(highest, F.shiftright("pair", 32) == F.col("id_b"))
    return joined.select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))


def aligned_documents(docs: DataFrame, tokenizer: bytes, model: bytes) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256`` of every row's whole text.

    ``n_best`` counts the links whose pair of ids has the most links of all
    pairs with the same B id, ties included, and ``count_sum`` adds up the counts
    of all links' pairs.  A null or empty text has no tokens, nor has one that
    either tokenizer's tokens don't give back.  Rows stay as they are, repeated
    ones included.
    """
    batches = stored(align(docs, tokenizer, model), "alignments", **ROW_GROUP)
    places = batches.select("batch", F.posexplode("pairs").alias("at", "pair"))
    counts = F.array_sort(F.collect_list(F.struct("at", "count", "best"))).alias("counts")
    known = places.join(pair_counts(batches), "pair").groupBy("batch").agg(counts)
    known = known.select("batch", F.col("counts.count").alias("count"), F.col("counts.best").alias("best"))

    def step(summaries, codes, counts, best):
        out = []
        for rows, code, count, top in zip(summaries.to_pylist(), codes.to_pylist(), counts, best):
            code = np.frombuffer(code, code_type(len(count or ())))
            ends = np.cumsum([0, *(row["n_links"] for row in rows)])
            for name, values in (("count_sum", count), ("n_best", top)):
                if len(code):
                    values = np.asarray(values.values.to_numpy(zero_copy_only=False), "i8")
                    sums = np.append(0, np.cumsum(values[code]))
                    for row, n in zip(rows, (sums[ends[1:]] - sums[ends[:-1]]).tolist()):
                        row[name] = n
            out += rows
        names = [field.split()[0] for field in schema.split(", ")]
        return {name: [row.get(name, 0) for row in out] for name in names}

    schema = SUMMARY + ", n_best bigint, count_sum bigint"
    rows = batches.join(known, "batch", "left").select("docs", "codes", "count", "best")
    return map_batches(rows, step, schema, batch_rows=1)


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a SentencePiece tokenizer cut every document, and how usual its links between tokens are."""
    found = aligned_documents(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
