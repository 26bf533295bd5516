"""Merkle manifest of a corpus: one root digest, and for every document a proof that it belongs under it.

The rows of a source, in the order of their ids, are the leaves of a tree;
every 16 neighbours make one node above.  The roots of all sources, in the
order of the sources' names, are the leaves of a last tree, whose root stands
for the corpus.

Proofs are built by pointer jumping.  Each node starts with the digests beside
it and a pointer to the node above.  Joining the nodes with themselves appends
the segment of the node pointed to and takes over its pointer, so a pointer
reaches twice as far after each round, and a tree of any height is done after
the logarithm of its height.  Leaves with the same node above have the same way
from there on, so that node jumps for all of them, and only at the end does
each leaf put its own neighbours in front.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txflow.llm.decontaminate import lower_ascii
from txflow.llm.text import documents, stored
from txflow.operators.ranking import global_row_number

FANOUT = 16
#: Columns of a leaf, in the order in which they enter its digest.
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
#: The tree over all sources, and the height its nodes start from, above that of any source's tree.
TOP_TREE, TOP_LEVEL = 0, 64

NODE = "struct<tree:bigint,level:int,place:bigint>"
PATH = "array<struct<before:string,after:string>>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values: each is ``-`` if null, else its length in UTF-8 bytes, a colon and its text."""
    texts = [value.cast("string") for value in values]
    written = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*written), 256)


def node_id(tree, level, place) -> Column:
    return F.struct(tree, level, place).cast(NODE)


def placed(leaves: DataFrame) -> tuple[DataFrame, int, int]:
    """Leaves with their source's number (``tree``), their ``place`` in it and its ``count``; the number of sources; the largest count.

    Numbers come from one distributed sort, so a source may hold any share of the rows.
    """
    order = [F.col("source").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), F.col("leaf"), F.col("row")]
    ranked = stored(global_row_number(leaves.withColumn("row", F.monotonically_increasing_id()), order), "leaves")
    sources = ranked.groupBy("source").agg(F.min("rank").alias("first"), F.count("*").alias("count"))
    sources = stored(global_row_number(sources, [F.col("first")], "tree"), "sources")
    own = sources.select(F.col("source").alias("_source"), "tree", "first", "count")
    found = ranked.join(own, F.col("source").eqNullSafe(F.col("_source")))
    largest = sources.agg(F.count("*"), F.max("count")).first()
    return found.withColumn("place", F.col("rank") - F.col("first")).drop("_source", "first", "rank", "row"), largest[0], largest[1] or 0


def beside(members: Column, at: Column) -> Column:
    """The digests before and after one member of a run, concatenated."""
    digests = F.transform(members, lambda m: m["digest"])
    after = F.slice(digests, at + 2, F.lit(FANOUT))
    return F.struct(F.array_join(F.slice(digests, F.lit(1), at), "").alias("before"), F.array_join(after, "").alias("after"))


def run_digest(members: Column) -> Column:
    return F.sha2(F.array_join(F.transform(members, lambda m: m["digest"]), ""), 256)


def runs(nodes: DataFrame, *kept: str) -> DataFrame:
    """Every 16 neighbours of a tree as one row: ``members`` in order, each with its place, its digest and ``kept``."""
    members = F.array_sort(F.collect_list(F.struct("place", "digest", *kept))).alias("members")
    return nodes.groupBy("tree", F.floor(F.col("place") / FANOUT).alias("run"), "count").agg(members)


def climb(nodes: DataFrame, widest: int) -> tuple[DataFrame, list[DataFrame]]:
    """From nodes of one level up to the root of each tree: the roots, and every node below with a pointer to the one above.

    ``nodes``: ``node, tree, place, count, digest``, where ``count`` is how many
    its tree has on this level, ``widest`` at most.
    """
    roots, links = [nodes.where("count = 1")], []
    while widest > 1:
        grouped = runs(nodes.where("count > 1"), "node")
        level = F.element_at("members", 1)["node"]["level"] + 1
        grouped = stored(grouped.withColumn("up", node_id(F.col("tree"), level, F.col("run"))), "nodes")
        single = grouped.select("up", "members", F.posexplode("members").alias("at", "member"))
        links.append(single.select("member.node", "up", F.array(beside(F.col("members"), F.col("at"))).cast(PATH).alias("path")))
        count = F.ceil(F.col("count") / FANOUT)
        nodes = grouped.select(F.col("up").alias("node"), "tree", F.col("run").alias("place"), count.alias("count"), run_digest(F.col("members")).alias("digest"))
        widest = -(-widest // FANOUT)
        roots.append(nodes.where("count = 1"))
    return reduce(DataFrame.unionByName, roots), links


def jumped(links: DataFrame) -> DataFrame:
    """Follow every node's pointer to the root; each round doubles its reach and appends the segment passed."""
    links, reach = stored(links, "links"), 1
    while links.where("up is not null").limit(1).count():
        above = links.where(F.col("node.level") >= reach).select(*[F.col(c).alias(f"_{c}") for c in links.columns])
        links = stored(
            links.join(above, F.col("up") == F.col("_node"), "left").select(
                "node",
                F.col("_up").alias("up"),
                F.when(F.col("_path").isNull(), F.col("path")).otherwise(F.concat("path", "_path")).alias("path"),
                F.coalesce("subroot", "_subroot").alias("subroot"),
                F.coalesce("root", "_root").alias("root"),
            ),
            "links",
        )
        reach *= 2
    return links


def proofs(leaves: DataFrame) -> DataFrame:
    """``doc_id, leaf, claimed, subroot, root, path`` of every leaf (``doc_id, source, leaf, claimed``).

    ``path`` has, level by level up to the root, the digests that stand before
    and after the leaf's ancestor in its run.  ``claimed`` is passed through.  A
    null source is a source of its own and comes first, and so does a null id
    within its source; rows that repeat are leaves of their own, side by side.
    A table without rows has no root.
    """
    found, n_sources, largest = placed(leaves.select("doc_id", "source", "leaf", "claimed"))
    first = stored(runs(found.withColumnRenamed("leaf", "digest"), "doc_id", "claimed"), "runs")
    # A source with one row has that row's digest for its root.
    digest = F.when(F.col("count") == 1, F.element_at("members", 1)["digest"]).otherwise(run_digest(F.col("members")))
    first = first.withColumn("node", node_id(F.col("tree"), F.lit(0), F.col("run")))
    count = F.ceil(F.col("count") / FANOUT).alias("count")
    subroots, links = climb(first.select("node", "tree", F.col("run").alias("place"), count, digest.alias("digest")), -(-largest // FANOUT))
    subroots = stored(subroots.select("node", "digest", "tree"), "subroots")

    # The sources' roots keep their names on the lowest level of the last tree, which counts on from a height of its own.
    named = F.col("node").withField("level", F.lit(TOP_LEVEL))
    top = subroots.select(named.alias("node"), F.lit(TOP_TREE).alias("tree"), (F.col("tree") - 1).alias("place"), F.lit(n_sources).alias("count"), "digest")
    roots, top_links = climb(top, n_sources)
    none = F.lit(None).cast("string")
    into_top = subroots.select("node", named.alias("up"), F.array().cast(PATH).alias("path"), F.col("digest").alias("subroot"), none.alias("root"))
    inner = [rows.select("*", none.alias("subroot"), none.alias("root")) for rows in (*links, *top_links)]
    end = roots.select("node", F.lit(None).cast(NODE).alias("up"), F.array().cast(PATH).alias("path"), none.alias("subroot"), F.col("digest").alias("root"))
    ways = jumped(reduce(DataFrame.unionByName, [into_top, end, *inner]))

    rows = first.join(ways, "node").select("count", "members", "path", "subroot", "root", F.posexplode("members").alias("at", "member"))
    own = F.when(F.col("count") > 1, F.array(beside(F.col("members"), F.col("at")))).otherwise(F.array()).cast(PATH)
    return rows.select("member.doc_id", F.col("member.digest").alias("leaf"), "member.claimed", "subroot", "root", F.concat(own, "path").alias("path"))


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(path, leaf, lambda below, s: F.sha2(F.concat(s["before"], below, s["after"]), 256))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's leaf, roots and proof, checked against a copy of the corpus in which some texts were changed.

    The copy has the texts of about a fifth of the documents, chosen by a
    checksum of their ids, in lower case.  ``verified`` tells whether the copy's
    row still leads to the root; it fails just where that changed a text.
    """
    docs = documents(spark, folder, *LEAF_COLUMNS)
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    presented = F.when(changed, leaf_digest(*map(F.col, LEAF_COLUMNS[:-1]), lower_ascii("text")))
    leaves = docs.select("doc_id", "source", leaf_digest(*map(F.col, LEAF_COLUMNS)).alias("leaf"), presented.alias("claimed"))
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["before"], s["after"])), "")
    found = proofs(leaves).withColumn("folded_root", folded(F.coalesce("claimed", "leaf"), F.col("path")))
    proof = F.sha2(siblings, 256).alias("proof_sha256")
    return found.select("doc_id", "leaf", "subroot", "root", proof, "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
