"""Prepare a text corpus for training: from raw documents to token ids, in five stages.

Each stage takes what its predecessor kept.  All but the last return the
columns of the documents table (``doc_id, text, lang, source, n_chars``).  Rows
may repeat, and different texts may share an id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txflow.llm.decontaminate import contamination, sized
from txflow.llm.language_id import UNDETERMINED, language_of, language_samples
from txflow.llm.piece_codec import encode_documents
from txflow.llm.simhash import near_duplicates
from txflow.llm.suffix_dedup import remove_repeats
from txflow.llm.text import stored, tokenizer_file
from txflow.session import materialize, prepare
from txflow.sources.tables import read_table


def numbered(docs: DataFrame) -> DataFrame:
    """``row, doc``: every row with a number, stored so that each reader sees the same numbers."""
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")), "rows")


def texts_by_row(rows: DataFrame) -> DataFrame:
    """Numbered rows as ``doc_id, text``, with the row's number for its id."""
    return rows.select(F.col("row").alias("doc_id"), "doc.text")


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language (null texts and those without a letter), and name the language where ``lang`` is null.

    The languages are learned from the documents that have a ``lang``.  Without
    any, none can be named, and texts with letters stay all the same.
    """
    prepare(spark)
    found = docs.select(F.struct(*docs.columns).alias("doc"), language_of(spark, language_samples(docs)).alias("found"))
    learned = F.when(F.col("found.lang_pred") != UNDETERMINED, F.col("found.lang_pred"))
    named = F.col("doc").withField("lang", F.coalesce("doc.lang", learned))
    return found.where("found.has_letters").select(named.alias("doc")).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest id, and the first of those that share it.

    Null and empty texts are near duplicates of each other.
    """
    prepare(spark)
    rows = numbered(docs)
    groups = near_duplicates(texts_by_row(rows), words=4, bits=4).select(F.col("doc_id").alias("row"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = rows.select("row", "doc.doc_id").join(groups, "row").groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(first.select("first.row"), "row", "left_semi").select("doc.*")


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occur more than once out of the texts; every document stays, null and empty texts as they are.

    A character of which only some bytes were repeated goes as well.  Rows that
    repeat are copies of each other.
    """
    prepare(spark)
    columns = F.struct(*[name for name in docs.columns if name != "text"])
    others = F.struct(columns.alias("doc"), F.isnull("text").alias("no_text"))
    kept = remove_repeats(docs.select("doc_id", "text", others.alias("others")), carried="others")
    valid = F.coalesce(F.try_validate_utf8("kept"), F.regexp_replace(F.make_valid_utf8("kept"), "�", ""))
    found = kept.select("others", F.when(~F.col("others.no_text"), valid).alias("text"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return found.select(*[new.get(name, F.col(f"others.doc.{name}")).alias(name) for name in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more is made of benchmark passages; null and empty texts stay.

    Rows that repeat go or stay together.
    """
    prepare(spark)
    # Texts are told apart by id, digest and length, since different ones may share an id.
    key = F.concat_ws(":", F.col("doc_id").cast("string"), F.xxhash64("text").cast("string"), F.length("text").cast("string"))
    found = contamination(docs.select(key.alias("doc_id"), "text"), read_table(spark, folder, "benchmark"))
    bad = sized(materialize(found.where("contaminated").select(F.col("doc_id").alias("key")).distinct()))
    rows = docs.select(key.alias("key"), F.struct(*docs.columns).alias("doc"))
    return rows.join(bad, "key", "left_anti").select("doc.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text, as little-endian unsigned 32-bit integers, with digests of the ids and of what they decode to."""
    prepare(spark)
    return encode_documents(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("language identification", identify_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("token ids", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table, each stored before the next reads it."""
    prepare(spark)
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "corpus")
    return docs
