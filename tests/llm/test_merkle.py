"""Merkle manifests against a tree built in plain Python, on rows made up for the test."""

import hashlib

import pytest
from pyspark.sql import functions as F

from txflow.llm import merkle

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, leaf string, root string, path string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def levels(nodes):
    """All levels of a tree: every 16 neighbours make a node."""
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][i : i + 16]) for i in range(0, len(found[-1]), 16)])
    return found


def path(tree, at):
    steps = []
    for nodes in tree[:-1]:
        run = at // 16 * 16
        steps.append(("".join(nodes[run:at]), "".join(nodes[at + 1 : run + 16])))
        at //= 16
    return steps


def rows_made_up():
    sizes = {None: 1, "": 17, "a": 300, "b": 16, "é": 2} | {f"s{i}": 1 for i in range(15)}
    rows, number = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            rows.append((number, source, None if number % 7 == 0 else "en", number, f"Text {number}" if number % 5 else None))
            number += 1
    return [*rows, rows[20], (None, "a", "de", 3, ""), (None, "b", "de", 3, "")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*row, "x", "x", "x") for row in rows_made_up()], SCHEMA).repartition(5)


def proven(docs, changed=None):
    own = merkle.leaf_digest(*map(F.col, merkle.LEAF_COLUMNS))
    claimed = F.lit(None).cast("string") if changed is None else changed
    return merkle.proofs(docs.select("doc_id", "source", own.alias("leaf"), claimed.alias("claimed")))


def test_proofs_equal_a_plain_tree(docs):
    rows = sorted(rows_made_up(), key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0))
    by_source = {}
    for row in rows:
        by_source.setdefault(row[1], []).append(row)
    trees = {source: levels([leaf(row) for row in own]) for source, own in by_source.items()}
    top = levels([tree[-1][0] for tree in trees.values()])
    want = sorted(
        (str(row[0]), trees[source][0][i], trees[source][-1][0], top[-1][0], path(trees[source], i) + path(top, k))
        for k, (source, own) in enumerate(by_source.items())
        for i, row in enumerate(own)
    )
    found = [(str(r.doc_id), r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in proven(docs).collect()]
    assert sorted(found) == want


def test_only_an_unchanged_row_leads_to_the_root(docs):
    # Row 30 is presented with another digest than it had.
    found = proven(docs, F.when(F.col("doc_id") == 30, F.sha2(F.lit("forged"), 256)))
    checked = found.select("doc_id", (merkle.folded(F.coalesce("claimed", "leaf"), F.col("path")) == F.col("root")).alias("ok"))
    assert [r.doc_id for r in checked.where("not ok").collect()] == [30]


def test_small_tables(docs):
    assert proven(docs.limit(0)).count() == 0
    only = proven(docs.where("doc_id = 3")).first()
    assert only.root == only.subroot == only.leaf and only.path == []
