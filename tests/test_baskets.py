"""Products bought together, against counting every pair in plain Python."""

import random
from collections import defaultdict

import pytest

from helpers import rows_of, same_rows
from txflow.operators.baskets import BLOCK, bought_together
from txflow.plans import analytics


def plain(purchases, top=5):
    users = defaultdict(set)
    for user, product in purchases:
        if user is not None and product is not None:
            users[product].add(user)
    rows = []
    for product, own in users.items():
        found = []
        for other, theirs in users.items():
            both = len(own & theirs)
            if other != product and both:
                found.append((-both / len(own | theirs), other, both))
        rows += [(product, i + 1, other, both, -share) for i, (share, other, both) in enumerate(sorted(found)[:top])]
    return rows


@pytest.mark.parametrize("paired_products", [0, 4, 64])
def test_equals_counting_every_pair(spark, paired_products):
    rng = random.Random(5)
    purchases = [(f"u{rng.randrange(40)}", f"p{min(rng.randrange(60), rng.randrange(60))}") for _ in range(400)]
    purchases += [("all", f"p{i}") for i in range(70)]  # one user bought everything
    purchases += purchases[:50] + [(None, "p1"), ("u1", None), ("alone", "single"), ("U1", "P1"), ("U1", "p1")]
    rows = spark.createDataFrame(purchases, "user_id string, product_id string")
    same_rows(rows_of(bought_together(rows, paired_products=paired_products)), plain(purchases))


def test_products_of_several_blocks(spark):
    count = 2 * BLOCK + 10
    purchases = [("all", f"p{i}") for i in range(count)] + [("some", f"p{i}") for i in range(0, count, 9)]
    rows = spark.createDataFrame(purchases, "user_id string, product_id string").coalesce(1)
    found = bought_together(rows)
    assert found.count() == 5 * count
    same_rows(rows_of(found.where("product_id = 'p9'")), [("p9", i + 1, p, 2, 1.0) for i, p in enumerate(sorted(f"p{i}" for i in range(0, count, 9) if i != 9)[:5])])


def test_no_purchases(spark):
    assert bought_together(spark.createDataFrame([], "user_id string, product_id string")).isEmpty()


def test_whole_topic(spark, small):
    accepted = rows_of(analytics.accepted(spark, small), ["user_id", "product_id"])
    same_rows(rows_of(analytics.products_bought_together(spark, small)), plain(accepted))
