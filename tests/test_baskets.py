"""Frequent sets equal a brute-force count on small made-up orders."""

import random
from itertools import combinations

from marketlake.plans.baskets import products_bought_together
from marketlake.session import work_root


def test_rules_equal_brute_force(spark):
    work_root(spark)
    rng = random.Random(3)
    category = {f"p{i}": f"c{i % 3}" for i in range(8)}
    items = [(f"o{n}", rng.choice(list(category))) for n in range(60) for _ in range(rng.choice([1, 1, 2, 3, 5]))]
    tables = {"order_items": spark.createDataFrame(items, "order_id string, product_id string"),
              "products": spark.createDataFrame(list(category.items()), "product_id string, product_category_name string")}
    baskets = {}
    for order, product in items:
        baskets.setdefault(order, set()).update({f"product:{product}", f"category:{category[product]}"})
    holding = lambda entries: sum(set(entries) <= b for b in baskets.values())
    expected = {}
    for entries in {s for b in baskets.values() for k in range(2, len(b) + 1) for s in combinations(sorted(b), k)}:
        implied = any(f"category:{category[e[8:]]}" in entries for e in entries if e.startswith("product:"))
        if holding(entries) >= 2 and not implied:
            for one in entries:
                rest = [e for e in entries if e != one]
                confidence = holding(entries) / holding(rest)
                expected[" + ".join(rest), one] = (holding(entries), confidence, confidence / (holding([one]) / len(baskets)))
    got = {(r.antecedent, r.consequent): (r.orders, r.confidence, r.lift) for r in products_bought_together(tables).collect()}
    assert got.keys() == expected.keys() and len(got) > 50
    assert all(abs(x - y) < 1e-9 for k in got for x, y in zip(got[k], expected[k]))


def test_no_orders(spark):
    work_root(spark)
    tables = {"order_items": spark.createDataFrame([], "order_id string, product_id string"),
              "products": spark.createDataFrame([], "product_id string, product_category_name string")}
    assert products_bought_together(tables).count() == 0
