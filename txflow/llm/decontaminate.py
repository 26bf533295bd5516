"""Benchmark decontamination: exact passages of benchmark items in documents, by a prefix-filtered join.

An item is cut into windows of consecutive words.  A document that holds a
window holds every word of it, so it is enough to look for the window's rarest
word in the documents: the prefix, in order of rarity, that a full match needs.
Where that word stands fixes where the window would begin; it must fit into the
document (the bound on position and length), and is then compared word by word.

Everything runs in Spark's own expressions.  Benchmark and candidates are
broadcast only after their number of rows has been checked; beyond the bound
the same joins shuffle.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txflow.llm.text import documents
from txflow.session import materialize
from txflow.sources.tables import read_table

WINDOW = 13
#: Rows up to which a side is broadcast; none is wider than a window and the ids of its items.
BROADCAST_ROWS = 200_000
#: Candidate places, of some 400 bytes each, up to which the documents that have them are broadcast.
BROADCAST_PLACES = 100_000
#: What stands between words once ASCII capitals count as letters: ASCII characters but letters and digits.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def lower_ascii(text: str) -> Column:
    """The text with A-Z in lower case and all other letters as they are."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def words_of(text: str = "text") -> Column:
    return F.array_remove(F.split(F.coalesce(lower_ascii(text), F.lit("")), BETWEEN), "")


def sized(rows: DataFrame) -> DataFrame:
    """A stored DataFrame, marked for broadcast if it is small enough."""
    return F.broadcast(rows) if rows.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else rows


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """``passage, size, items``: each distinct window of the items, and the ids of the items that have it."""
    words = items.where(F.col("item_id").isNotNull()).select("item_id", words_of().alias("words"))
    last = F.greatest(F.size("words") - window, F.lit(0))
    starts = words.where(F.size("words") > 0).select("item_id", "words", F.explode(F.sequence(F.lit(0), last)).alias("at"))
    passage = F.slice("words", F.col("at") + 1, window)
    found = starts.select(F.col("item_id").cast("string").alias("item"), passage.alias("passage"))
    return found.groupBy("passage").agg(F.collect_set("item").alias("items")).withColumn("size", F.size("passage"))


def rarest_words(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """The windows with their rarest word in the documents (``word``) and its place in the window (``offset``)."""
    wanted = materialize(windows.select(F.explode("passage").alias("word")).distinct())
    found = docs.select(F.explode(words_of()).alias("word")).join(sized(wanted), "word").groupBy("word").count()
    places = windows.select("passage", F.posexplode("passage").alias("offset", "word")).join(sized(materialize(found)), "word")
    # A window with a word that no document has can't occur.
    complete = places.groupBy("passage").agg(
        F.min(F.struct("count", "word", "offset")).alias("rarest"), F.count("*").alias("present")
    )
    complete = complete.where(F.col("present") == F.size("passage"))
    return windows.join(complete, "passage").select("passage", "size", "items", "rarest.word", "rarest.offset")


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, share: float = 0.05) -> DataFrame:
    """``doc_id, n_words, n_hit, n_items, items, contaminated`` of every document.

    ``n_hit`` counts the document's words inside any occurrence of a window of
    ``window`` words of an item, or of a whole shorter item; ``items`` lists the
    ids of such items, sorted as text.  A document is contaminated if the hit
    words make up ``share`` of its words or more.  A null or empty text has no
    words and hits nothing; items without an id or words are left out.  Rows
    that repeat a document id each get the result of their own text.
    """
    windows = materialize(rarest_words(docs, materialize(item_windows(items, window))))
    numbered = docs.select("doc_id", words_of().alias("words"))
    at = numbered.select("doc_id", F.size("words").alias("n_words"), F.posexplode("words").alias("at", "word"))
    begin = F.col("at") - F.col("offset")
    candidates = at.join(sized(windows), "word").where((begin >= 0) & (begin + F.col("size") <= F.col("n_words")))
    places = candidates.select("doc_id", F.struct(begin.alias("begin"), "passage", "items").alias("place")).distinct()
    places = materialize(places.groupBy("doc_id").agg(F.collect_list("place").alias("places")))
    total = places.agg(F.coalesce(F.sum(F.size("places")), F.lit(0))).first()[0]
    places = F.broadcast(places) if total <= BROADCAST_PLACES else places
    matches = F.filter("places", lambda p: F.slice("words", p["begin"] + 1, F.size(p["passage"])) == p["passage"])
    spans = F.transform("found", lambda p: F.sequence(p["begin"], p["begin"] + F.size(p["passage"]) - 1))
    # Where this join shuffles, texts take half the room of their words.
    return (
        docs.select("doc_id", "text")
        .join(places, "doc_id", "left")
        # Generated rows keep Spark from splitting a text again wherever its words are used.
        .select("doc_id", "places", F.explode(F.array(words_of())).alias("words"))
        .select("doc_id", F.size("words").alias("n_words"), F.coalesce(matches, F.array()).alias("found"))
        .select(
            "doc_id",
            F.col("n_words").cast("bigint").alias("n_words"),
            F.size(F.array_distinct(F.flatten(spans))).cast("bigint").alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(F.transform("found", lambda p: p["items"])))).alias("items"),
        )
        .withColumn("n_items", F.size("items").cast("bigint"))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= F.lit(share) * F.col("n_words")))
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is made of passages of the benchmark table's items."""
    found = contamination(documents(spark, folder), read_table(spark, folder, "benchmark"))
    digest = F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest, "contaminated")
