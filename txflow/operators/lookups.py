"""Lookup tables: collapse to one row per key, and join by exact key.

A lookup has no declared key.  Collapsing keeps, per key (NULL being a key
too), the row with the greatest attribute tuple.  ``max`` over a struct is
algebraic, so the collapse aggregates map-side and a key with many rows never
lands whole in one task.  Spark orders a NULL struct field below every string
and compares strings by code point, which is the tie rule wanted.

Joins mark hits with a ``True`` column from the lookup side, so a lookup row
whose attributes are all NULL still counts as found.  The lookup side is
broadcast only when its row count is under a bound; above it the join is a
shuffle join whose skewed partitions adaptive execution splits.  That join hashes
each partition of the lookup, whose keys are distinct, so items are never sorted
or spilled for it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest lookup, in rows, that is broadcast to every task (session setting
# txflow.lookup.broadcastMaxRows overrides it).
DEFAULT_BROADCAST_MAX_ROWS = 500_000
BROADCAST_SETTING = "txflow.lookup.broadcastMaxRows"


# When a version of a lookup row was in force: from the first time on, and before the second.
VALIDITY = ("valid_from", "valid_to")


@dataclass(frozen=True)
class Lookup:
    """A lookup table's shape: its key column and its attribute columns."""

    name: str
    key: str
    attributes: tuple[str, ...]


USERS = Lookup("user", "user_id", ("user_name", "user_email"))
PRODUCTS = Lookup("product", "product_id", ("product_name", "product_category"))


def collapse(table: DataFrame, lookup: Lookup) -> DataFrame:
    """One row per distinct key, attributes from the row with the greatest attribute tuple."""
    winner = F.max(F.struct(*[F.col(a) for a in lookup.attributes])).alias("_winner")
    return table.groupBy(lookup.key).agg(winner).select(
        lookup.key, *[F.col(f"_winner.{a}").alias(a) for a in lookup.attributes]
    )


def history(snapshots: DataFrame, lookup: Lookup) -> DataFrame:
    """Versions of each key with the time they were in force, from the lookup as read at several starts (``started_at``).

    A start's rows, collapsed to one per key, hold from that start to the next;
    the first start's also hold before it, and the last one's have no end.  A key
    that a start lacks has no version in force until a later start has it again.
    Versions that stay equal from start to start are one row (``valid_from``,
    ``valid_to``, NULL for no bound), so the table grows with the changes.
    """
    order = Window.orderBy("started_at")  # one row for each start
    starts = snapshots.select("started_at").distinct().select(
        "started_at", F.row_number().over(order).alias("_no"), F.lead("started_at").over(order).alias("_next")
    )
    version = F.max(F.struct(*lookup.attributes)).alias("_version")
    read = snapshots.groupBy("started_at", lookup.key).agg(version).join(join_side(starts), "started_at")
    by_start = Window.partitionBy(lookup.key).orderBy("_no")
    goes_on = (F.lag("_no").over(by_start) == F.col("_no") - 1) & F.lag("_version").over(by_start).eqNullSafe(F.col("_version"))
    runs = read.withColumn("_new", F.when(goes_on, 0).otherwise(1)).withColumn("_run", F.sum("_new").over(by_start))
    first, last = F.min(F.struct("_no", "started_at")), F.max(F.struct("_no", "_next"))
    found = runs.groupBy(lookup.key, "_run").agg(F.first("_version").alias("_version"), first.alias("_first"), last.alias("_last"))
    return found.select(
        lookup.key,
        *[F.col(f"_version.{a}").alias(a) for a in lookup.attributes],
        F.when(F.col("_first._no") > 1, F.col("_first.started_at")).alias("valid_from"),
        F.col("_last._next").alias("valid_to"),
    )


def broadcast_bound(spark, max_broadcast_rows: int | None = None) -> int:
    """The row bound for broadcasting a lookup: the argument, else the session setting, else the default."""
    if max_broadcast_rows is not None:
        return max_broadcast_rows
    setting = spark.conf.get(BROADCAST_SETTING, None)
    return int(setting) if setting else DEFAULT_BROADCAST_MAX_ROWS


def join_side(
    collapsed: DataFrame, max_broadcast_rows: int | None = None, rows: int | None = None
) -> DataFrame:
    """The collapsed lookup, hinted for broadcast when its row count is within the bound.

    The bound comes from :func:`broadcast_bound`.  ``rows`` may give an upper
    bound known already (the raw lookup's row count, which collapsing can
    only lower); otherwise the collapsed lookup is counted.  Either count runs
    on the lookup alone, small next to the topic.
    """
    rows = collapsed.count() if rows is None else rows
    bound = broadcast_bound(collapsed.sparkSession, max_broadcast_rows)
    return F.broadcast(collapsed) if rows <= bound else collapsed.hint("shuffle_hash")


def lookup_side(table: DataFrame, lookup: Lookup, max_broadcast_rows: int | None = None) -> DataFrame:
    """Collapse a raw lookup and choose broadcast or shuffle join by its raw row count."""
    return join_side(collapse(table, lookup), max_broadcast_rows, rows=table.count())


def probe(
    items: DataFrame,
    side: DataFrame,
    lookup: Lookup,
    key: Column,
    can_match: Column,
    prefix: str,
    at: Column | None = None,
) -> DataFrame:
    """Left-join ``items`` to a collapsed lookup on ``key <=> lookup key`` where ``can_match``.

    Adds ``{prefix}_hit`` (never NULL) and the lookup's attributes.  The lookup
    is collapsed, so the join never multiplies items.  With ``at``, the side is a
    lookup history (see :func:`history`), and the version in force at that time
    is taken; a key's versions never overlap, so this holds there too.
    """
    right = side.select(
        F.col(lookup.key).alias(f"_{prefix}_key"),
        *[F.col(a) for a in lookup.attributes],
        F.lit(True).alias(f"_{prefix}_found"),
        *([F.col(c).alias(f"_{prefix}_{c}") for c in VALIDITY] if at is not None else []),
    )
    cond = key.eqNullSafe(F.col(f"_{prefix}_key")) & can_match
    if at is not None:
        begin, end = (F.col(f"_{prefix}_{c}") for c in VALIDITY)
        cond = cond & (begin.isNull() | (at >= begin)) & (end.isNull() | (at < end))
    joined = items.join(right, cond, "left")
    return joined.withColumn(f"{prefix}_hit", F.coalesce(F.col(f"_{prefix}_found"), F.lit(False))).drop(
        f"_{prefix}_key", f"_{prefix}_found", *[f"_{prefix}_{c}" for c in VALIDITY]
    )
