"""Connected groups of users and products linked by accepted purchases.

Every node takes the smallest label among itself and its neighbours as its
parent; following parents to their ends puts each node under a root.  An edge
then links two roots, or vanishes within one, and the same begins again with
the distinct edges that are left, until there are none.  Roots are far fewer
than nodes, so all but the first step are over a small part of the graph.
Parents are followed in jumps that double, so a long chain settles in about
log2(length) of them.  The smallest label of a group never gets a parent and
ends as the root of them all.  Edges are distinct (user, product) pairs, so
repeated purchases add nothing.  Each step is checkpointed to the shared
checkpoint folder, so a lost executor recomputes one step at most, and the
driver only reads whether there is more to do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txflow.plans.analytics import accepted
from txflow.session import checkpoint_dir


def edges_of(rows: DataFrame) -> DataFrame:
    """Distinct user-product edges (``U:`` and ``P:`` node labels) of transaction rows."""
    return rows.select(
        F.concat(F.lit("U:"), "user_id").alias("a"), F.concat(F.lit("P:"), "product_id").alias("b")
    ).where(F.col("a").isNotNull() & F.col("b").isNotNull()).distinct()


def root_of_each(parents: DataFrame) -> DataFrame:
    """``node, parent`` with every parent replaced by the last one above it; a root is its own parent."""
    while True:
        above = parents.select(F.col("node").alias("_parent"), F.col("parent").alias("_above"))
        found = parents.join(above, parents["parent"] == above["_parent"])
        jumped = found.select("node", F.col("_above").alias("parent"), (F.col("_above") != F.col("parent")).alias("moved")).checkpoint(eager=True)
        parents = jumped.select("node", "parent")
        if not jumped.where("moved").head(1):
            return parents


def components(edges: DataFrame) -> DataFrame:
    """``node, component``: the smallest node label reachable from each node."""
    checkpoint_dir(edges.sparkSession)
    edges = edges.select("a", "b").checkpoint(eager=True)
    labels = None
    while labels is None or edges.head(1):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("parent")).checkpoint(eager=True)
        roots = root_of_each(parents)
        if labels is None:
            labels = roots.select("node", F.col("parent").alias("component"))
        else:
            lifted = roots.select(F.col("node").alias("component"), "parent")
            labels = labels.join(lifted, "component", "left").select("node", F.coalesce("parent", "component").alias("component")).checkpoint(eager=True)
        for end in ("a", "b"):
            edges = edges.join(roots.select(F.col("node").alias(end), F.col("parent").alias(f"{end}_root")), end)
        edges = edges.select(F.col("a_root").alias("a"), F.col("b_root").alias("b")).where("a != b").distinct().checkpoint(eager=True)
    return labels


def user_product_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every user and product with the smallest node label of its purchase-connected group."""
    found = components(edges_of(accepted(spark, folder)))
    return found.select(
        F.when(F.col("node").startswith("U:"), F.lit("user")).otherwise(F.lit("product")).alias("node_kind"),
        F.substring("node", 3, 1 << 30).alias("node_id"),
        "component",
    )
