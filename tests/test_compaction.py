"""Compaction of the output tables, with a stream that goes on afterwards."""

import os

import pytest
from helpers import rows_of, same_rows
from pyspark.sql import functions as F

from txflow.plans.enrichment import enrich_topic_batch, error_log_entries
from txflow.sources.compaction import compact, compacted_tables, replaced_loads
from txflow.sources.tables import read_product_lookup, read_topic, read_user_lookup
from txflow.sources.warehouse import (
    ERROR_LOGS,
    TRANSACTION_DATA,
    append_transactions,
    read_errors,
    read_transactions,
    table_dir,
    write_load,
)
from txflow.streaming.enrichment import run_enrichment

def clock():
    return F.lit("2026-05-01 00:00:00").cast("timestamp")


@pytest.fixture()
def stream(spark, small, workdir):
    """A function that adds part ``n`` of three of the topic and drains it into the tables; and the tables' folder."""
    topic_dir, tables = os.path.join(workdir, "topic"), os.path.join(workdir, "tables")
    lookups = read_user_lookup(spark, small), read_product_lookup(spark, small)

    def drain_part(n):
        part = read_topic(spark, small).where(F.pmod(F.hash("msg_id"), F.lit(3)) == n)
        part.repartition(3).write.mode("append").parquet(topic_dir)
        return run_enrichment(spark, topic_dir, *lookups, tables, os.path.join(workdir, "checkpoint"), max_files_per_trigger=1, clock=clock())

    return drain_part, tables


def test_stream_goes_on_after_compaction(spark, small, stream):
    drain_part, tables = stream
    drain_part(0)
    rows = rows_of(read_transactions(spark, tables)), rows_of(read_errors(spark, tables))
    for name in (TRANSACTION_DATA, ERROR_LOGS):
        report = compact(spark, tables, name)
        assert report["files_after"] < report["files_before"]
        # The newest batch could still be written again.
        assert len(replaced_loads(spark, tables, name)) == 2
    drain_part(1)
    drain_part(2)
    found = compacted_tables(spark, tables)
    again = rows_of(compacted_tables(spark, tables))
    same_rows(rows_of(found), again)
    assert compact(spark, tables, ERROR_LOGS, running=False) == {"files_before": 1, "files_after": 1}
    same_rows(rows_of(read_transactions(spark, tables)), rows_of(enrich_topic_batch(spark, small)))
    same_rows(rows_of(read_errors(spark, tables)), rows_of(error_log_entries(spark, small, clock())))
    assert set(rows[0]) <= set(rows_of(read_transactions(spark, tables)))


def test_a_merge_that_broke_off_is_not_seen(spark, small, workdir):
    rows = enrich_topic_batch(spark, small).limit(20)
    for n in range(3):
        append_transactions(rows, workdir, f"load-{n}")
    # As left by a merge that ended before its record was written.
    write_load(rows, table_dir(workdir, TRANSACTION_DATA), "merged-unfinished")
    assert read_transactions(spark, workdir).count() == 60
    assert compact(spark, workdir, TRANSACTION_DATA)["files_after"] == 1
    assert read_transactions(spark, workdir).count() == 60
    # A load that is retried after it was merged replaces its earlier attempt as before.
    append_transactions(rows, workdir, "load-1")
    assert read_transactions(spark, workdir).count() == 60


def test_nothing_to_merge(spark, workdir):
    assert compact(spark, workdir, ERROR_LOGS) == {"files_before": 0, "files_after": 0}
