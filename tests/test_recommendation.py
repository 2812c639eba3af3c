"""Recommended products against scoring every pair, and their hit rate. The small orders are made up."""

from __future__ import annotations

import random
from collections import Counter

from orderlake.operators.recommendation import PRIOR_ORDERS, recommended_products
from orderlake.plans import source_reports
from tests.conftest import data_dir


def test_recommendations_equal_scoring_all_pairs(spark):
    rnd = random.Random(6)
    products = [(f"p{i:02}", rnd.choice(["Books", " books", "Food", None])) for i in range(40)]
    bought = [(f"c{i % 25}", f"p{min(39, int(rnd.expovariate(0.15))):02}") for i in range(160)]
    bought += [("all", p) for p, _ in products] + [("most", p) for p, _ in products[4:]]
    category = {p: (c or "").strip().lower() for p, c in products}
    sold = Counter(p for _, p in bought) + Counter(p for p, _ in products)
    in_category = Counter()
    for p, n in sold.items():
        in_category[category[p]] += n
    want, true = {}, {}
    for customer in {c for c, _ in bought}:
        own = [p for c, p in bought if c == customer]
        habits = Counter(category[p] for p in own)
        scores = []
        for p, c in category.items():
            habit = (habits[c] + PRIOR_ORDERS * in_category[c] / sum(sold.values())) / (len(own) + PRIOR_ORDERS)
            scores.append((-round(habit * sold[p] / in_category[c], 12), p))
        true |= {(customer, p): s for s, p in scores if p not in own}
        want |= {(customer, i): s for i, (s, _) in enumerate(sorted(s for s in scores if s[1] not in own)[:10], 1)}
    rows = recommended_products(spark.createDataFrame(bought, "customer_id string, product_id string"),
                                spark.createDataFrame(products, "product_id string, category string")).collect()
    # Nearly equal scores may come in either order, so products are checked by their scores.
    assert {(r["customer_id"], r["rank"]): -round(r["score"], 12) for r in rows} == want
    assert all(true[r["customer_id"], r["product_id"]] == -round(r["score"], 12) for r in rows)
    assert len({(r["customer_id"], r["product_id"]) for r in rows}) == len(rows)


def test_left_out_orders_are_hit_far_above_chance(spark):
    r = source_reports.recommendation_hit_rate(spark, data_dir("sf0.1")).first()
    assert r["customers"] > 500 and r["hit_rate"] > 3 * r["random_rate"] > 0
