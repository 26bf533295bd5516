"""The corpus operators against plain versions, on small texts made up for the tests, odd ones included."""

import hashlib
import math
import random
import re
import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from txflow.llm import (
    class_lm,
    decontaminate,
    language_id,
    piece_codec,
    quality_outliers,
    simhash,
    suffix_dedup,
    token_counts,
    token_store,
    toxicity,
)
from txflow.llm.text import tokenizer_file

SCHEMA = "doc_id bigint, text string, lang string, source string, row bigint, key bigint, n bigint"
STEMS = {"aa": ["the", "ing", "sho", "wer", "th"], "bb": ["ñad", "que", "llo", "í", "ci"]}


def made_up(rng, lang, words):
    return " ".join("".join(rng.choices(STEMS[lang], k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    texts = [(made_up(rng, lang, rng.randint(5, 120)), lang) for lang in ("aa", "bb") * 30]
    shared = made_up(rng, "aa", 60)
    texts += [(f"{made_up(rng, 'aa', 9)} {shared} {made_up(rng, 'aa', 9)}", "aa") for _ in range(4)]
    texts += [(texts[0][0], "aa"), (texts[0][0] + "!", "aa"), ("", "aa"), (None, None), ("   ", None), ("one", "aa")]
    texts += [("ab" * 600, None), ("Don't\r\n\tSTOP  <|endoftext|> ÉÑ 日本語 \x00\x1c", None), (made_up(rng, "aa", 9000), "aa")]
    found = [(i, text, lang, "web", 0, 0, 0) for i, (text, lang) in enumerate(texts)]
    return found + [found[3]]  # a repeated row


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def same(found, want):
    assert Counter(map(tuple, found.collect())) == Counter(want)


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_near_duplicates(docs, rows, empty):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(len(words) - 3, 1))]
        return sum(1 << b for b in range(64) if words and 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {row[0]: plain(row[1]) for row in rows}
    groups = {i: i for i in prints}
    while changes := [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4 and groups[b] < groups[a]]:
        for a, b in changes:
            groups[a] = min(groups[a], groups[b])
    same(simhash.near_duplicates(docs), [(row[0], f"{prints[row[0]]:016x}", groups[row[0]]) for row in rows])
    assert simhash.near_duplicates(empty).count() == 0


def test_every_pair_of_close_fingerprints_shares_a_key():
    rng = np.random.default_rng(3)
    one = rng.integers(0, 2**63, 500, dtype="u8")
    other = one ^ np.array([sum(1 << int(b) for b in rng.choice(64, 4, False)) for _ in one], "u8")
    shared = set(zip(*(x.tolist() for x in simhash.search_keys(one)))) & set(zip(*(x.tolist() for x in simhash.search_keys(other))))
    assert {owner for _, owner in shared} == set(range(500))


def test_values_shared_by_neighbourhoods_link_exactly_close_fingerprints():
    by_value = {}
    for value, near in simhash.neighbours(np.array([0, 15, 31 << 8], "u8"), 4):
        by_value.setdefault(int(near), set()).add(int(value))
    assert {0, 15} in by_value.values() and not any(31 << 8 in found and len(found) > 1 for found in by_value.values())


def test_crowded_keys_link_like_small_groups(monkeypatch):
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 2**63, 12, dtype="u8")
    prints = np.unique([c ^ np.uint64(sum(1 << int(b) for b in rng.choice(64, 3, False))) for c in centres for _ in range(9)])

    def groups():
        batches = [(pa.array([7] * len(part)), pa.array(part.view("i8"))) for part in np.array_split(prints, 4)]
        above, members = {}, {}

        def root(x):
            while x in above:
                x = above[x]
            return x

        for found in simhash.links_by_key(4)(batches):
            for a, b in zip(found["a"].view("u8").tolist(), found["b"].view("u8").tolist()):
                if (a := root(a)) != (b := root(b)):
                    above[b] = a
        for x in prints.tolist():
            members.setdefault(root(x), set()).add(x)
        return {frozenset(own) for own in members.values()}

    small = groups()
    monkeypatch.setattr(simhash, "GROUP", 20)
    monkeypatch.setattr(simhash, "PART", 8)
    assert groups() == small and 1 < len(small) < len(prints)


def test_token_store_round_trip(spark, docs, rows, empty, tmp_path):
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    library, path = Tokenizer.from_str(tokenizer.decode()), str(tmp_path / "store")
    token_store.write_store(docs, tokenizer, 2, path)
    want, start = [], 0
    for doc_id, text, *_ in sorted(rows, key=lambda row: row[0]):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((doc_id, start, len(ids), struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)
    assert [(*row[:3], bytes(row.ids)) for row in token_store.read_store(spark, path).orderBy("start").collect()] == want
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    plan = token_store.read_store(spark, path, [5])._jdf.queryExecution().executedPlan().toString()
    assert "LessThanOrEqual(first_id,5)" in plan and "GreaterThanOrEqual(last_id,5)" in plan
    some = {row.doc_id: bytes(row.ids) for row in token_store.read_store(spark, path, [5, 9, 10**9]).collect()}
    assert some == {row[0]: row[3] for row in want if row[0] in (5, 9)}
    token_store.write_store(empty, tokenizer, 2, path + "-empty")
    assert token_store.read_store(spark, path + "-empty").count() == 0


def test_piece_codec_equals_the_library(docs, rows, empty):
    model = tokenizer_file("piece_bpe_32k.model")
    library, want = sentencepiece.SentencePieceProcessor(model_proto=model), []
    for doc_id, text, *_ in rows:
        ids = [1, *library.encode(text or ""), 2]
        raw = struct.pack(f"<{len(ids)}I", *ids)
        want.append((doc_id, len(ids), hashlib.sha256(raw).hexdigest(), hashlib.sha256(library.decode(ids).encode()).hexdigest()))
    same(piece_codec.encode_documents(docs, model).drop("ids"), want)
    assert piece_codec.encode_documents(empty, model).count() == 0


def test_repeated_passages(docs, rows, empty):
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    seen = Counter(text[i : i + 200] for _, text in texts for i in range(len(text) - 199))
    want = []
    for doc_id, text in texts:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            gone[i : i + 200] |= seen[text[i : i + 200]] > 1
        runs = int((np.diff(np.append([0], gone.astype(int))) == 1).sum())
        want.append((doc_id, len(text), int(gone.sum()), runs, bytes(np.frombuffer(text, "u1")[~gone])))
    # Boundaries between ranges fall among equal suffixes only if small ranges aren't merged.
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = docs.sparkSession.conf.get(merging)
    try:
        for merged, alike in (("true", suffix_dedup.ALIKE), ("false", suffix_dedup.ALIKE), ("false", 1)):
            docs.sparkSession.conf.set(merging, merged)
            found = [(*row[:4], bytes(row.kept)) for row in suffix_dedup.remove_repeats(docs, alike=alike).collect()]
            assert Counter(found) == Counter(want)
    finally:
        docs.sparkSession.conf.set(merging, before)
    assert suffix_dedup.remove_repeats(empty).count() == 0


def test_phrases_are_greedy_longest_matches():
    rng = random.Random(3)
    for _ in range(200):
        sample, word = ("".join(rng.choices("abc", k=k)) for k in (rng.randint(1, 30), rng.randint(0, 12)))
        word, want, i = word + rng.choice(["", "d", "da"]), 0, 0
        while i < len(word):
            i += max((n for n in range(1, len(word) - i + 1) if word[i : i + n] in sample), default=1)
            want += 1
        assert language_id.phrases(word, language_id.suffix_automaton(sample)) == want


def test_language_samples_read_whole_texts_and_keep_widespread_words(spark):
    texts = [(1, "common " + "x1 " * 2000 + "Tail-end", "aa"), (2, "common rare", "aa"), (3, "common", None), (4, None, "bb")]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string, lang string")
    assert set(language_id.language_samples(docs)["aa"].split()) == {"common", "x", "tailend", "rare"}
    assert language_id.language_samples(docs, 6) == {"aa": "common"}


def test_language_identification(spark, docs, empty):
    samples = language_id.language_samples(docs.where("doc_id % 4 != 2"))
    found = docs.select("text", "lang", language_id.language_of(spark, samples).alias("found")).collect()
    clear = [row for row in found if row.lang and row.text and len(row.text) > 30]
    assert sum(row.found.lang_pred == row.lang for row in clear) >= 0.95 * len(clear)
    assert all(row.found.lang_pred == "und" for row in found if not (row.text or "").strip())
    nothing = docs.select(language_id.language_of(spark, language_id.language_samples(empty)).alias("f"))
    assert {row.f.lang_pred for row in nothing.collect()} == {"und"}


def test_token_counts_equal_the_library(docs, rows, empty):
    tokenizer = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_str(tokenizer.decode())
    counts = [(row[0], row[1] or "", len(library.encode(row[1] or "", add_special_tokens=False).ids)) for row in rows]
    same(token_counts.count_tokens(docs, tokenizer), [(i, len(text.encode()), n, n > 2048) for i, text, n in counts])
    assert token_counts.count_tokens(empty, tokenizer).count() == 0


def test_quality_rejects_what_is_unlike_its_source(spark, empty):
    rng = random.Random(5)
    texts = [made_up(rng, "aa", 80) for _ in range(200)] + [made_up(rng, "aa", 80).replace(" ", "### ")] * 2
    texts += [None, "", "few words", f"{made_up(rng, 'aa', 12)}\n" * 4, f"one line\n{made_up(rng, 'aa', 60)}\none line"]
    table = [(i, text, "aa", None, 0, 0, 0) for i, text in enumerate(texts)]
    found = {row.doc_id: row for row in quality_outliers.quality(spark.createDataFrame(table, SCHEMA)).collect()}
    assert [i for i, row in found.items() if not row.kept and not row.base_failed] == [200, 201]
    assert {i for i, row in found.items() if row.base_failed} == {202, 203, 204, 205}
    assert (found[205].n_words, found[205].n_repeat_words, found[205].n_dup_lines) == (48, 48, 3)
    assert found[206].n_dup_lines == 1 and found[200].n_symbols == 79 * 3
    assert quality_outliers.quality(empty).count() == 0


def test_quality_judges_rare_languages_and_sources(spark):
    rng = random.Random(6)
    junk = lambda: made_up(rng, "aa", 80).replace(" ", "### ")
    # One source of the language aa is small, and so is all of bb; each has one text full of symbols.
    kinds = [("aa", "web", 100), ("aa", "rare", 5), ("bb", "web", 5)]
    table = [(made_up(rng, "aa", 80), lang, source) for lang, source, n in kinds for _ in range(n)]
    table += [(junk(), "aa", "rare"), (junk(), "bb", "web")]
    docs = spark.createDataFrame([(i, *row, 0, 0, 0) for i, row in enumerate(table)], SCHEMA)
    found = quality_outliers.quality(docs)
    assert [row.doc_id for row in found.where("not kept").orderBy("doc_id").collect()] == [110, 111]
    # A small table is judged as well.
    few = quality_outliers.quality(docs.where("doc_id >= 100"))
    assert {row.doc_id for row in few.where("not kept").collect()} == {110, 111}


def test_contamination(spark, docs, empty):
    rng = random.Random(9)
    items = [(1, made_up(rng, "aa", 30)), (2, "Only Five WORDS in here"), (3, None), (None, "no id"), (4, "...")]
    words = [items[0][1].split(), made_up(rng, "bb", 40).split()]
    texts = [" ".join(words[1][:20] + words[0][4:20] + words[1][20:]), "x only five, words IN here y", " ".join(words[0][:12]), None]
    table = spark.createDataFrame([(i, text, "aa", "web", 0, 0, 0) for i, text in enumerate(texts)], SCHEMA)
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    found = decontaminate.contamination(table, bench).orderBy("doc_id").select("n_words", "n_hit", "items", "contaminated")
    assert [tuple(row) for row in found.collect()] == [(56, 16, ["1"], True), (7, 5, ["2"], True), (12, 0, [], False), (0, 0, [], False)]
    assert decontaminate.contamination(table, bench.limit(0)).where("n_hit > 0").count() == 0
    assert decontaminate.contamination(empty, bench).count() == 0


def test_severity_follows_telling_words(spark, empty):
    rng = random.Random(11)
    texts = [made_up(rng, "aa", 40) + (" grumble" * (i % 5 == 0)) + (" snarling" * (i % 10 == 0)) for i in range(300)]
    table = spark.createDataFrame([(i, text, "aa", "web", 0, 0, 0) for i, text in enumerate([*texts, None])], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)] + [(300, None)], "doc_id bigint, toxic int")
    model = toxicity.fit_labelled(table, labels)
    found = {row.doc_id: row.f for row in table.select("doc_id", toxicity.severity_of(spark, model).alias("f")).collect()}
    assert {i for i, f in found.items() if f.toxic} == set(range(0, 300, 5))
    assert found[250].severity > found[255].severity > found[251].severity
    unlearned = toxicity.fit_labelled(empty, labels)
    assert not any(p >= 0.5 for p in unlearned.exceeds("grumble"))


def test_severity_learns_from_rare_toxic_texts(spark):
    rng = random.Random(12)
    # Of 9,000 distinct texts 20 are toxic; a third as many rows again are copies of one clean text.
    texts = [made_up(rng, "aa", 12) + f" t{i}" + (" grumble" * (i < 20)) for i in range(9000)] + ["one copied text"] * 3000
    docs = spark.createDataFrame([(i, text, "aa", "web", 0, 0, 0) for i, text in enumerate(texts)], SCHEMA)
    labels = docs.select("doc_id", (F.col("doc_id") < 20).cast("int").alias("toxic"))
    model = toxicity.fit_labelled(docs, labels)
    assert "grumble" in model.weights and "copied" not in model.weights
    found = docs.select("doc_id", toxicity.severity_of(spark, model).alias("f")).where("f.toxic")
    assert {row.doc_id for row in found.collect()} == set(range(20))


def test_language_model_scores(docs, rows, empty):
    texts = {row[0]: [*re.findall(r"[^\x20\x09-\x0D]+", lowered(row[1])), "\n"] for row in rows}
    training = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 7 != 2]
    counts = Counter(word for row in training for word in texts[row[0]])
    total = sum(counts.values())
    found = class_lm.score_texts(docs, docs.where(~class_lm.held_out())).collect()
    assert len(found) == len(rows)
    for row in found:
        own = texts[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(word in counts for word in own), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))
        assert row.score < 0
    assert class_lm.score_texts(empty, empty).count() == 0
    assert class_lm.score_texts(docs.limit(3), empty).where(F.col("n_known") == 0).count() == 3
