"""Rules of products bought together, on small baskets."""

from __future__ import annotations

from itertools import combinations

from pluvia.operators.baskets import basket_rules


def test_rules_equal_counting_every_set(spark):
    baskets = [{1, 2, 3}, {1, 2}, {1, 2, 3, 4}, {2}, {3, 4}, {1, 3}, {5}, {9, 1}]
    rows = [(i, p) for i, b in enumerate(baskets) for p in b] + [(0, 1), (0, None), (20, None)]
    found = basket_rules(spark.createDataFrame(rows, "invoice_id long, product_id long"), per_mille=250).collect()

    def holding(products):
        return sum(products <= b for b in baskets)

    expected = {}
    for size in (2, 3):
        for group in map(set, combinations(range(1, 10), size)):
            if (n := holding(group)) * 1000 >= 250 * len(baskets):
                for then in group:
                    others = sorted(group - {then})
                    sure = n / holding(set(others))
                    expected[(*others, None)[:2] + (then,)] = (n, n / 8, round(sure, 9), round(sure / (holding({then}) / 8), 9))
    assert len(expected) == 11  # four pairs and one set of three
    assert {(r.if_product, r.and_product, r.then_product): (r.baskets, r.support, round(r.confidence, 9), round(r.lift, 9)) for r in found} == expected


def test_no_baskets_give_no_rules(spark):
    assert basket_rules(spark.createDataFrame([(1, None)], "invoice_id long, product_id long")).isEmpty()
