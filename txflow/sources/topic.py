"""The topic: an append-only Parquet folder of ``msg_id, publish_time, value`` messages.

Publishing appends one file set per call; reading as a stream picks up new
files as they land.  Message ids are 63-bit hashes of the publishing run,
the source_ref (file path or fetch id) and the record position, so a retried publish of the
same run writes the same ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

MESSAGE_SCHEMA = "msg_id bigint, publish_time timestamp, value binary"


def to_messages(texts: DataFrame, run_id: str, publish_time: Column | None = None) -> DataFrame:
    """From ``source, source_ref, position, text`` rows (one per message): message rows.

    Keeps ``source`` and ``source_ref`` beside ``msg_id, publish_time, value``.
    The id hashes the run, the source_ref and the record's position in it, so
    a retried task writes the same ids and no shuffle is needed.
    """
    at = F.current_timestamp() if publish_time is None else publish_time
    msg_id = F.xxhash64(F.lit(run_id), "source", "source_ref", "position").bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
    return texts.select(
        "source",
        "source_ref",
        msg_id.alias("msg_id"),
        at.cast("timestamp").alias("publish_time"),
        F.encode("text", "UTF-8").alias("value"),
    )


def publish(messages: DataFrame, topic_dir: str) -> dict[str, int]:
    """Append ``msg_id, publish_time, value`` rows to the topic; return messages written per source.

    The counts are gathered while writing (an observed metric), so the input
    is read once.
    """
    obs = Observation(f"publish-{uuid.uuid4().hex[:8]}")
    counted = messages.observe(
        obs,
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("source") == "csv", 1)).alias("csv"),
        F.count(F.when(F.col("source") == "api", 1)).alias("api"),
    )
    counted.select("msg_id", "publish_time", "value").write.mode("append").parquet(topic_dir)
    return {k: int(v) for k, v in obs.get.items()}


def read_topic_dir(spark: SparkSession, topic_dir: str) -> DataFrame:
    return spark.read.schema(MESSAGE_SCHEMA).parquet(topic_dir)


