"""Language identification by cross-parsing texts with suffix automata.

A suffix automaton of a language's labelled text tells how far a string goes
on matching somewhere in that text.  Cut greedily into longest matches, a word
of the same language needs few phrases and one of another language many.  The
language needing the fewest phrases wins, after weighing each by the logarithm
of its sample's length (what it costs to point into the sample).

Words are parsed one by one, so a worker parses each distinct word once.
"""

from __future__ import annotations

import math
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txflow.llm.text import BATCH_BYTES, Memo, documents

UNDETERMINED = "und"
#: Bounds of the labelled sample: documents read (whole) for each language, and letters kept of their distinct words.
SAMPLE_DOCUMENTS = 300
SAMPLE_LETTERS = 40_000
#: Phrase counts of all languages are summed in one integer, each in a field of so many bits.
FIELD = 40


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from learning: a quarter of all, by the checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def letters(word: str) -> str:
    return word if word.isalpha() else "".join(filter(str.isalpha, word))


def suffix_automaton(text: str) -> list[dict[str, int]]:
    """Transitions of the automaton that accepts exactly the substrings of ``text``."""
    follow, link, length, last = [{}], [-1], [0], 0
    for char in text:
        state, at = len(follow), last
        follow.append({})
        length.append(length[last] + 1)
        link.append(0)
        while at >= 0 and char not in follow[at]:
            follow[at][char] = state
            at = link[at]
        if at >= 0:
            target = follow[at][char]
            if length[target] > length[at] + 1:
                copy = len(follow)
                follow.append(dict(follow[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at >= 0 and follow[at].get(char) == target:
                    follow[at][char] = copy
                    at = link[at]
                link[target] = target = copy
            link[state] = target
        last = state
    return follow


def phrases(word: str, follow: list[dict[str, int]]) -> int:
    """Longest matches needed to cover ``word``; a letter that the sample lacks is one by itself."""
    count, state = 0, 0
    for char in word:
        after = follow[state].get(char) if state else None
        if after is None:
            count += 1
            after = follow[0].get(char, 0)
        state = after
    return count


class Identifier:
    def __init__(self, samples: dict[str, str]):
        self.names = sorted(samples)
        automata = [suffix_automaton(samples[name]) for name in self.names]
        self.weights = [math.log2(len(samples[name]) + 2) for name in self.names]

        def parse(word: str) -> int:
            own = letters(word)
            return sum(phrases(own, a) << FIELD * (i + 1) for i, a in enumerate(automata)) + len(own)

        self.known = Memo(parse)

    def identify(self, text: str | None) -> tuple[str, float, bool]:
        total = sum(map(self.known.__getitem__, (text or "").lower().split()))
        if not total or not self.names:
            return UNDETERMINED, 0.0, total > 0
        counts = [(total >> FIELD * (i + 1)) % (1 << FIELD) * w for i, w in enumerate(self.weights)]
        (best, name), *others = sorted(zip(counts, self.names))
        return name, 1 - best / others[0][0] if others else 1.0, True


@lru_cache(maxsize=1)
def identifier(samples: tuple[tuple[str, str], ...]) -> Identifier:
    return Identifier(dict(samples))


def language_samples(docs: DataFrame, letters_kept: int = SAMPLE_LETTERS) -> dict[str, str]:
    """A bounded sample of each language's labelled text: distinct words, lower-cased, letters only.

    The sampled documents are read whole.  Of their words, those found in most
    of them come first, until ``letters_kept`` is reached.  Rows without text or
    ``lang`` are left out.  Documents, and words found equally often, are chosen
    by a hash, so the sample is the same in every run.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = labelled.select("doc_id", "lang").withColumn("_rank", F.row_number().over(order))
    ids = [row.doc_id for row in chosen.where(F.col("_rank") <= SAMPLE_DOCUMENTS).select("doc_id").collect()]
    spaced = F.split(F.regexp_replace(F.lower("text"), r"[^\p{L}\s\p{Z}]+", ""), r"[\s\p{Z}]+")
    words = labelled.where(F.col("doc_id").isin(ids)).select("lang", F.explode(F.array_distinct(spaced)).alias("word"))
    words = words.where("word != ''").groupBy("lang", "word").count()
    first = Window.partitionBy("lang").orderBy(F.desc("count"), F.xxhash64("word"), "word")
    words = words.withColumn("letters", F.sum(F.length("word") + 1).over(first.rowsBetween(Window.unboundedPreceding, 0)))
    # The word that reaches the bound is cut there, so a single long one still leaves a sample.
    kept = words.where(F.col("letters") - F.length("word") <= letters_kept).orderBy("lang", "letters")
    samples: dict[str, list[str]] = {}
    for row in kept.select("lang", F.substring("word", 1, letters_kept).alias("word")).collect():
        samples.setdefault(row.lang, []).append(row.word)
    return {lang: " ".join(own)[:letters_kept] for lang, own in samples.items()}


def language_of(spark: SparkSession, samples: dict[str, str], text: str = "text") -> Column:
    """``lang_pred``, ``score`` (0 to 1, the lead over the next language) and ``has_letters`` of each whole text, as a struct.

    A null text, one without letters, or any text when no language was learned
    is ``und`` with score 0; ``has_letters`` tells the last case from the
    others.  Ties go to the first language by name.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    shared = spark.sparkContext.broadcast(tuple(sorted(samples.items())))

    @F.pandas_udf("lang_pred string, score double, has_letters boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        own = identifier(shared.value)
        return pd.DataFrame([own.identify(x) for x in texts], columns=["lang_pred", "score", "has_letters"])

    # Spark then runs it once for a row, however many of its fields a plan filters or selects by.
    return predict.asNondeterministic()(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled documents that are not held out."""
    docs = documents(spark, folder, "doc_id", "text", "lang")
    found = language_of(spark, language_samples(docs.where(~held_out())))
    found = docs.select("doc_id", held_out().alias("held_out"), found.alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
