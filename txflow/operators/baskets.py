"""What is bought together: how many users each two products share.

Users with few products give their pairs directly.  The pairs of a user who
bought thousands of products would be millions of rows, so products are put
into blocks of 1,024 and such users are counted block against block, by
multiplying user-by-product matrices.  Either way one task holds one table of
block by block, whatever a user bought.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txflow.session import materialize

BLOCK = 1024
#: Users with more products than this are counted by blocks.
PAIRED_PRODUCTS = 64
#: Tasks that share the users of two blocks.
SALTS = 16
USERS_AT_ONCE = 1024


def _incidence(products: pa.ListArray) -> np.ndarray:
    """A 0/1 matrix of users by the products of a block."""
    table = np.zeros((len(products), BLOCK), "f4")
    users = np.repeat(np.arange(len(products)), products.value_lengths().to_numpy())
    table[users, products.flatten().to_numpy()] = 1
    return table


def _count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Users of each two products, from rows sorted by their blocks ``i, j``."""
    current, table = None, None

    def counted() -> pa.RecordBatch:
        low, high = np.nonzero(np.triu(table, 1) if current[0] == current[1] else table)
        return pa.record_batch(
            {"low": current[0] * BLOCK + low, "high": current[1] * BLOCK + high, "users_both": table[low, high]}
        )

    for batch in batches:
        i, j = batch["i"].to_numpy(), batch["j"].to_numpy()
        changes = np.flatnonzero((np.diff(i) != 0) | (np.diff(j) != 0)) + 1
        for first, last in zip([0, *changes], [*changes, len(i)]):
            if first == last:
                continue
            if current != (i[first], j[first]):
                if current:
                    yield counted()
                current, table = (i[first], j[first]), np.zeros((BLOCK, BLOCK), "i8")
            for start in range(first, last, USERS_AT_ONCE):
                part = batch.slice(start, min(USERS_AT_ONCE, last - start))
                table += (_incidence(part["left"]).T @ _incidence(part["right"])).astype("i8")
    if current:
        yield counted()


def shared_users(baskets: DataFrame, paired_products: int = PAIRED_PRODUCTS) -> DataFrame:
    """``low, high, users_both`` of every two products with a user in common.

    ``baskets`` has a row per user with ``products``, the ascending numbers of
    the products bought.
    """
    few = baskets.where(F.size("products") <= paired_products).select("products", F.posexplode("products").alias("at", "low"))
    pairs = few.select("low", F.explode(F.expr("slice(products, at + 2, size(products))")).alias("high"))
    pairs = pairs.groupBy("low", "high").agg(F.count(F.lit(1)).alias("users_both"))

    many = baskets.where(F.size("products") > paired_products).select("user_id", F.explode("products").alias("product"))
    blocks = many.groupBy("user_id", F.expr(f"product div {BLOCK}").alias("block")).agg(
        F.collect_list((F.col("product") % BLOCK).cast("int")).alias("members")
    )
    left = blocks.select("user_id", F.col("block").alias("i"), F.col("members").alias("left"))
    right = blocks.select("user_id", F.col("block").alias("j"), F.col("members").alias("right"))
    salt = F.pmod(F.xxhash64("user_id"), F.lit(SALTS))
    by_block = (
        left.join(right, "user_id")
        .where("i <= j")
        .select("i", "j", "left", "right", salt.alias("salt"))
        .repartition("i", "j", "salt")
        .sortWithinPartitions("i", "j")
        .select("i", "j", "left", "right")
        .mapInArrow(_count_blocks, "low bigint, high bigint, users_both bigint")
    )
    return pairs.unionByName(by_block).groupBy("low", "high").agg(F.sum("users_both").alias("users_both"))


def bought_together(purchases: DataFrame, top: int = 5, paired_products: int = PAIRED_PRODUCTS) -> DataFrame:
    """For each product, the ``top`` others with the greatest share of common users (ties by id), numbered from 1.

    ``purchases`` has ``user_id, product_id``; repeated rows don't matter, and
    rows without one of the two ids don't count.  The share is the users of
    both products divided by the users of at least one.
    """
    bought = materialize(purchases.select("user_id", "product_id").dropna().distinct())
    products = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("users"))
    products = materialize(products.withColumn("product", F.monotonically_increasing_id()))
    baskets = bought.join(products, "product_id").groupBy("user_id").agg(F.sort_array(F.collect_list("product")).alias("products"))
    counts = shared_users(materialize(baskets), paired_products)

    def side(name: str) -> DataFrame:
        return products.select(
            F.col("product").alias(name), F.col("product_id").alias(f"{name}_id"), F.col("users").alias(f"{name}_users")
        )

    either = F.col("low_users") + F.col("high_users") - F.col("users_both")
    shares = counts.join(side("low"), "low").join(side("high"), "high").withColumn("share", F.col("users_both") / either)
    views = F.array(
        F.struct(F.col("low_id").alias("product_id"), F.col("high_id").alias("other_product_id")),
        F.struct(F.col("high_id").alias("product_id"), F.col("low_id").alias("other_product_id")),
    )
    strongest = Window.partitionBy("product_id").orderBy(F.desc("share"), "other_product_id")
    return (
        shares.select(F.inline(views), "users_both", "share")
        .withColumn("rank", F.row_number().over(strongest))
        .where(F.col("rank") <= top)
        .select("product_id", "rank", "other_product_id", "users_both", "share")
    )
