"""Toxicity severity by cumulative-link (proportional odds) regression on words and word beginnings.

Grades are ordered: 0 is clean, higher is worse.  One set of word weights
serves all grades and only the thresholds between grades differ:
P(grade > k) = sigmoid(weights of the text's words - threshold k).  The sum of
these probabilities over k is the expected severity.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txflow.llm.text import BATCH_BYTES, documents
from txflow.session import materialize
from txflow.sources.tables import read_table

WORD = re.compile(r"[^\W\d_]+")
#: Distinct labelled texts read to fit the model (the driver holds their distinct words): at most so many toxic and clean ones.
SAMPLE_TOXIC, SAMPLE_CLEAN = 2_000, 4_000
#: A word becomes a feature if so many sampled texts of one label have it, and its share of toxic texts is further off
#: than chance would bring about for any of the words tried (by the likelihood ratio, which holds for rare words too).
LEAST_TEXTS = 5


def features_of(words: set[str]) -> set[str]:
    """The words and, so that inflected forms count together, the first four and five letters of longer ones."""
    return words | {w[:4] + "*" for w in words if len(w) > 4} | {w[:5] + "*" for w in words if len(w) > 5}


@dataclass(frozen=True)
class SeverityModel:
    weights: dict[str, float]
    thresholds: tuple[float, ...]
    #: How much likelier a clean text was to be sampled than a toxic one.
    clean_rate: float = 1.0

    def exceeds(self, text: str | None) -> list[float]:
        """Probability that the text's grade is above 0, above 1 and so on."""
        found = self.weights.keys() & features_of(set(WORD.findall((text or "").lower())))
        total = sum(self.weights[word] for word in sorted(found))
        chances = [float(1 / (1 + np.exp(t - total))) for t in self.thresholds]
        # From the mix of labels in the sample to that of all texts.
        every = chances[0] * self.clean_rate + 1 - chances[0]
        return [p * self.clean_rate / every for p in chances]


def telling_features(texts: list[set[str]], toxic: np.ndarray) -> list[str]:
    """Words whose presence goes with the toxic label by more than chance."""
    share = toxic.mean() if len(toxic) else 0.0
    all_texts = Counter(word for words in texts for word in words)
    marked = Counter(word for words, is_toxic in zip(texts, toxic) if is_toxic for word in words)
    tried = {word: n for word, n in all_texts.items() if n >= LEAST_TEXTS}
    surprise = lambda found, expected: found * np.log(found / expected) if found else 0.0

    def tells(word: str, n: int) -> bool:
        bad, good = marked[word], n - marked[word]
        ratio = surprise(bad, n * share) + surprise(good, n * (1 - share))
        return max(bad, good) >= LEAST_TEXTS and ratio > np.log(len(tried))

    return sorted(word for word, n in tried.items() if tells(word, n))


def grades_of(texts: list[set[str]], toxic: np.ndarray, words: list[str]) -> np.ndarray:
    """Severity grades from yes-or-no labels: toxic texts with more than the median number of telling words are grade 2."""
    marked = Counter(word for own, is_toxic in zip(texts, toxic) if is_toxic for word in own)
    clean = Counter(word for own, is_toxic in zip(texts, toxic) if not is_toxic for word in own)
    telling = {word for word in words if marked[word] * (~toxic).sum() > clean[word] * toxic.sum()}
    counts = np.array([len(telling & own) for own in texts])
    return np.where(toxic, 1 + (counts > np.median(counts[toxic])) if toxic.any() else 1, 0)


def fit(texts: list[set[str]], grades: np.ndarray, words: list[str], steps: int = 600, decay: float = 1e-5) -> SeverityModel:
    """Maximum likelihood by gradient steps (Adam) over the texts' words; ``grades`` run from 0 without gaps."""
    place = {word: i for i, word in enumerate(words)}
    pairs = [(row, place[word]) for row, own in enumerate(texts) for word in own & place.keys()]
    rows, columns = np.array(pairs, int).reshape(-1, 2).T
    levels, n = int(grades.max(initial=0)), max(len(texts), 1)
    above = grades[:, None] > np.arange(levels)
    at = np.concatenate([np.zeros(len(words)), np.linspace(2, 3, levels)])
    mean, square = np.zeros_like(at), np.zeros_like(at)
    edge = lambda p: np.concatenate([np.ones((len(p), 1)), p, np.zeros((len(p), 1))], axis=1)
    own = np.arange(len(grades))
    for step in range(1, steps + 1):
        total = np.bincount(rows, at[columns], len(texts))
        p = 1 / (1 + np.exp(at[len(words) :] - total[:, None]))
        bounds, slope = edge(p), edge(p * (1 - p)) * ([0.0] + [1.0] * levels + [0.0])
        chance = np.maximum(bounds[own, grades] - bounds[own, grades + 1], 1e-9)
        by_total = (slope[own, grades] - slope[own, grades + 1]) / chance
        upper = np.where(above & (np.arange(levels) == grades[:, None] - 1), slope[:, 1:-1], 0)
        lower = np.where(np.arange(levels) == grades[:, None], slope[:, 1:-1], 0)
        by_threshold = ((lower - upper) / chance[:, None]).sum(0)
        gradient = np.concatenate([np.bincount(columns, by_total[rows], len(words)), by_threshold]) / n
        gradient[: len(words)] -= decay * at[: len(words)]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        at = at + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        at[len(words) :] = np.maximum.accumulate(at[len(words) :])
    return SeverityModel(dict(zip(words, at.tolist())), tuple(at[len(words) :].tolist()))


def fit_labelled(docs: DataFrame, labels: DataFrame) -> SeverityModel:
    """Fit on bounded samples of the distinct toxic and clean texts; rows without text or label are left out.

    The two are sampled apart, so rare toxic texts are learned from however many
    clean ones there are.  A text with both labels is toxic.  Which texts are
    sampled follows from a hash of them.  Without toxic ones the model finds
    nothing toxic.
    """
    marked = labels.where(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    hashed = docs.where(F.col("text").isNotNull()).withColumn("digest", F.xxhash64("text"))
    labelled = hashed.select("doc_id", "digest").join(marked, "doc_id").groupBy("digest")
    labelled = materialize(labelled.agg((F.max("toxic") > 0).alias("toxic"), F.min("doc_id").alias("doc_id")))
    sizes = {row.toxic: row["count"] for row in labelled.groupBy("toxic").count().collect()}
    bad, good = (labelled.where(F.col("toxic") == kind).orderBy("digest") for kind in (True, False))
    sample = bad.limit(SAMPLE_TOXIC).unionAll(good.limit(SAMPLE_CLEAN))
    distinct = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), 1))
    rows = hashed.join(F.broadcast(sample), ["doc_id", "digest"]).select("digest", "toxic", distinct.alias("words"))
    found = rows.dropDuplicates(["digest"]).orderBy("digest").toLocalIterator()
    texts, toxic, seen = [], [], {}
    for row in found:
        texts.append({seen.setdefault(word, word) for word in features_of(set(row.words))})
        toxic.append(row.toxic)
    toxic = np.array(toxic, bool)
    if not toxic.any():
        return SeverityModel({}, (np.inf,))
    words = telling_features(texts, toxic)
    rate = lambda kind, most: min(1.0, most / max(sizes.get(kind, 0), 1))
    clean_rate = rate(False, SAMPLE_CLEAN) / rate(True, SAMPLE_TOXIC)
    return replace(fit(texts, grades_of(texts, toxic, words), words), clean_rate=clean_rate)


def severity_of(spark: SparkSession, model: SeverityModel, text: str = "text") -> Column:
    """``severity`` (expected grade) and ``toxic`` (more likely above grade 0 than not) of each whole text, as a struct.

    A null or empty text is judged like any text without known words.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("severity double, toxic boolean")
    def grade(texts: pd.Series) -> pd.DataFrame:
        found = [shared.value.exceeds(x) for x in texts]
        return pd.DataFrame({"severity": [sum(p) for p in found], "toxic": [p[0] >= 0.5 for p in found]})

    return grade(text)


def document_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected toxicity severity of every document, learned from the labels table."""
    docs = documents(spark, folder)
    model = fit_labelled(docs, read_table(spark, folder, "labels"))
    return docs.select("doc_id", severity_of(spark, model).alias("found")).select("doc_id", "found.*")
