"""Product rules, the return curve and the choice of series to judge, on small tables."""

import datetime as dt
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from tillroll.operators.cross_sell import cross_sell_rules
from tillroll.operators.idle import return_curve


def test_rules_equal_counts_of_all_product_sets(spark):
    draw = random.Random(5)
    baskets = {str(i): set(draw.choices("ABCDE", weights=(9, 6, 4, 2, 1), k=draw.randint(1, 5))) for i in range(40)}
    lines = [(i, code) for i, codes in baskets.items() for code in codes] + [("0", min(baskets["0"])), (None, "A")]
    sets = Counter(s for codes in baskets.values() for k in range(1, 6) for s in combinations(sorted(codes), k))
    expected = {}
    for items, n in sets.items():
        for y in items if len(items) > 1 and n >= 4 else ():
            given = tuple(x for x in items if x != y)
            if Fraction(n, sets[given]) >= Fraction("0.5"):
                share = n / sets[given]
                expected["|".join(given), y] = (n, n / 40, share, share / (sets[y,] / 40))
    found = cross_sell_rules(spark.createDataFrame(lines, "invoice_no string, stock_code string"), "0.1", "0.5")
    found = {(r[0], r[1]): tuple(r[2:]) for r in found.collect()}
    assert expected and found.keys() == expected.keys()
    for key, values in expected.items():
        assert found[key] == pytest.approx(values)


def test_no_baskets_give_no_rules(spark):
    assert cross_sell_rules(spark.createDataFrame([], "invoice_no string, stock_code string")).isEmpty()


def _bought(spark, days):
    rows = [(c, dt.datetime(2024, 1, 1) + dt.timedelta(days=d)) for c, d in days]
    return spark.createDataFrame(rows, "customer_id long, invoice_ts timestamp_ntz")


def test_return_curve(spark):
    # Gaps: two and four days closed, three days open, and one that starts on the last day.
    rows = return_curve(_bought(spark, [(1, 0), (1, 2), (1, 6), (2, 3)]), ahead=2).orderBy("days").collect()
    assert [(r["days"], r["idle"], r["returned"]) for r in rows] == [(1, 3, 0), (2, 3, 1), (3, 2, 0), (4, 1, 1)]
    assert [r["still_idle"] for r in rows] == pytest.approx([1, 2 / 3, 2 / 3, 0])
    assert [r["return_chance"] for r in rows] == [pytest.approx(1 / 3), 1, None, None]


def test_return_curve_without_gaps(spark):
    assert return_curve(_bought(spark, [])).isEmpty()
    assert return_curve(_bought(spark, [(1, 0), (2, 0)])).isEmpty()
