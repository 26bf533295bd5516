"""Quality rules with robust multivariate outlier rejection, in Spark's own expressions.

Fixed rules reject texts that are very short or repeat themselves.  What is
left is judged against its own kind: for each language and source the minimum
covariance determinant estimate gives the centre and shape of the bulk of the
texts' statistics, which junk can't pull towards itself, and a text whose
Mahalanobis distance from it is far too large is rejected.  Where a language
and source have too few texts for that, the estimate is over the whole
language, and where that has too few as well, over all texts.

The estimate is found by concentration steps: distances from the current
estimate, then mean and covariance of the three quarters of rows that are
nearest.  Each step aggregates one narrow table by group.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txflow.llm.decontaminate import sized
from txflow.llm.text import documents
from txflow.session import materialize

SPACE = " \t\n\x0b\f\r"
SHINGLE = 8
#: What texts are judged by: 0 for their language and source, 1 for their language (source is null), 2 for all (both are).
KEYS = ("level", "by_lang", "by_source")
FEATURES = ("word_length", "symbols", "repeated_lines", "repeated_words")
#: Share of a group's rows that the estimate rests on, and how often it is refined.
CORE, STEPS = 0.75, 3
#: Languages and sources with fewer rows have no estimate of their own and are judged by the next wider one.
LEAST_ROWS = 50
#: Least standard deviation of a feature: where nearly all rows agree, small differences mean nothing.
LEAST_SPREAD = 0.25
#: Chi-squared with four degrees of freedom: its median, and the value exceeded once in a million.
MEDIAN, CUTOFF = 3.357, 33.4


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` without ``text`` but with counts of its words, their characters, symbols, repeated lines and words.

    ``n_repeat_words`` counts words inside eight-word windows that the text has
    twice or more.  A null text has no words, lines or symbols.
    """
    text = F.coalesce("text", F.lit(""))
    others = [c for c in docs.columns if c != "text"]
    lines = F.filter(F.split(text, "\n"), lambda line: F.ltrim(line, F.lit(SPACE)) != "")
    counted = docs.select(
        *others,
        F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("words"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        lines.alias("lines"),
    )
    window = lambda i: F.xxhash64(F.slice("words", i, SHINGLE))
    starts = F.sequence(F.lit(1), F.size("words") - (SHINGLE - 1))
    hashed = counted.select(
        *others,
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.when(F.size("words") > SHINGLE, F.transform(starts, window)).alias("hashes"),
    )
    # Only texts with a repeated window have their windows sorted, so that equal ones are neighbours.
    places = F.array_sort(F.transform("hashes", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    repeats = F.size(F.array_distinct("hashes")) < F.size("hashes")
    ordered = hashed.withColumn("ordered", F.when(repeats, places))
    beside = lambda i: F.coalesce(F.get("ordered", i)["hash"], F.lit(None))
    same = lambda x, i: x["hash"].eqNullSafe(beside(i - 1)) | x["hash"].eqNullSafe(beside(i + 1))
    found = ordered.withColumn("found", F.array_sort(F.transform(F.filter("ordered", same), lambda x: x["at"])))
    covered = F.aggregate(
        "found",
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda sofar, at: F.struct(
            (sofar["n"] + at + SHINGLE - F.greatest(sofar["end"], at)).alias("n"), (at + SHINGLE).alias("end")
        ),
        lambda sofar: sofar["n"],
    )
    return found.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("bigint")).drop(
        "hashes", "ordered", "found"
    )


def features() -> list[Column]:
    """The statistics as shares of the text, on a logarithmic scale."""
    words = F.greatest("n_words", F.lit(1))
    shares = (
        F.log(F.greatest("word_chars", F.lit(1)) / words),
        F.log1p(10 * F.col("n_symbols") / words),
        F.log1p(100 * F.col("n_dup_lines") / words),
        F.log1p(10 * F.col("n_repeat_words") / words),
    )
    return [share.alias(name) for share, name in zip(shares, FEATURES)]


def estimates(rows: DataFrame) -> DataFrame:
    """Mean of each feature by group, and the Cholesky factor of its covariance matrix."""
    pairs = [(i, j) for i in range(len(FEATURES)) for j in range(i + 1)]
    means = [F.avg(name).alias(f"m{i}") for i, name in enumerate(FEATURES)]
    spreads = [F.covar_pop(FEATURES[i], FEATURES[j]).alias(f"c{i}{j}") for i, j in pairs]
    found = rows.groupBy(*KEYS).agg(*means, *spreads)
    for i, j in pairs:
        rest = F.col(f"c{i}{j}") - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
        factor = F.sqrt(F.greatest(rest, F.lit(0.0)) + LEAST_SPREAD**2) if i == j else rest / F.col(f"l{j}{j}")
        found = found.withColumn(f"l{i}{j}", factor)
    return materialize(found.select(*KEYS, *[f"m{i}" for i in range(len(FEATURES))], *[f"l{i}{j}" for i, j in pairs]))


def with_groups(rows: DataFrame, groups: DataFrame, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """``rows`` with the columns of their group; null keys are a group like any other."""
    other = groups.withColumnsRenamed({key: f"_{key}" for key in keys})
    same = [rows[key].eqNullSafe(other[f"_{key}"]) for key in keys]
    return rows.join(sized(other), reduce(and_, same), "left").drop(*[f"_{key}" for key in keys])


def at_level(rows: DataFrame, level: Column) -> DataFrame:
    """``rows`` with the keys of the group they have at a level."""
    by_lang, by_source = F.when(F.col("level") < 2, F.col("lang")), F.when(F.col("level") < 1, F.col("source"))
    return rows.withColumn("level", level).withColumns({"by_lang": by_lang, "by_source": by_source})


def levels(passed: DataFrame) -> DataFrame:
    """``lang, source, own, serves``: the level that judges these rows, and all levels whose estimates they are part of."""
    groups = materialize(passed.groupBy("lang", "source").agg(F.count("*").alias("n")))
    languages = materialize(groups.groupBy("lang").agg(F.sum("n").alias("in_lang"), F.min("n").alias("least")))
    scarce = languages.where(F.col("in_lang") < LEAST_ROWS).limit(1).count() > 0
    enough, enough_in_lang = F.col("n") >= LEAST_ROWS, F.col("in_lang") >= LEAST_ROWS
    serves = F.array(
        F.when(enough, 0),
        F.when(enough_in_lang & (F.col("least") < LEAST_ROWS), 1),
        F.when(F.lit(scarce), 2),
    )
    own = F.when(enough, 0).when(enough_in_lang, 1).otherwise(2)
    found = with_groups(groups, languages, ("lang",))
    return materialize(found.select("lang", "source", own.alias("own"), F.array_compact(serves).alias("serves")))


def distances(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` with the squared Mahalanobis distance from their group's estimate."""
    found = with_groups(rows, groups)
    for i, name in enumerate(FEATURES):
        rest = F.col(name) - F.col(f"m{i}") - sum((F.col(f"l{i}{k}") * F.col(f"z{k}") for k in range(i)), F.lit(0.0))
        found = found.withColumn(f"z{i}", rest / F.col(f"l{i}{i}"))
    squared = sum((F.col(f"z{i}") * F.col(f"z{i}") for i in range(len(FEATURES))), F.lit(0.0))
    return found.select(*rows.columns, squared.alias("distance"))


def quality(docs: DataFrame) -> DataFrame:
    """Statistics of every row of ``doc_id, text, lang, source``, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts under 20 words, null ones included, or with
    over 30 % repeated words.  ``kept`` also needs the text not to be an outlier
    among those of its language and source (null counting as a value), or of a
    wider group where these are few.  Repeated rows stay and count.
    """
    counted = text_statistics(docs.select("doc_id", "text", "lang", "source"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rows = materialize(counted.select("*", failed.alias("base_failed"), *features()))
    passed = rows.where(~F.col("base_failed"))
    judges = levels(passed)
    members = with_groups(passed.select("lang", "source", *FEATURES), judges, ("lang", "source"))
    members = at_level(members, F.explode("serves")).select(*KEYS, *FEATURES)
    groups = estimates(members)
    for _ in range(STEPS):
        ranked = distances(members, groups)
        core = materialize(ranked.groupBy(*KEYS).agg(F.percentile_approx("distance", CORE, 1000).alias("edge")))
        groups = estimates(with_groups(ranked, core).where(F.col("distance") <= F.col("edge")))
    middle = distances(members, groups).groupBy(*KEYS).agg(F.percentile_approx("distance", 0.5, 1000).alias("middle"))
    scale = F.greatest(F.col("middle") / MEDIAN, F.lit(1.0))  # the core alone makes the spread look too small
    judged = at_level(with_groups(rows, judges, ("lang", "source")), F.col("own"))
    judged = with_groups(distances(judged, groups), materialize(middle))
    # Only where no text of a language and source passed the rules is there no distance.
    outlier = F.coalesce(F.col("distance") > CUTOFF * scale, F.lit(False))
    return judged.withColumn("kept", ~F.col("base_failed") & ~outlier).drop(*KEYS, "own", "serves")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of the quality rules for every document."""
    return quality(documents(spark, folder, "doc_id", "text", "lang", "source")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
