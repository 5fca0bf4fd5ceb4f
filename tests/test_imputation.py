import itertools

import pytest

from lodestar.operators.imputation import ORDER_MEASURE_RULES, impute_measures

COLS = ("product_price", "quantity", "sales", "discount_amount", "discount_rate", "total_amount")
SCHEMA = "product_price double, quantity int, sales double, discount_amount double, discount_rate double, total_amount double"
N = None

# (price, quantity, sales, discount amount, discount rate, total) -> expected
CASES = [
    ((50, 2, 7, 10, 0.1, 90), (50, 2, 7, 10, 0.1, 90)),
    ((N, 3, 100, 10, 0.1, 90), (33.33333, 3, 100, 10, 0.1, 90)),
    ((50, N, 100, 10, 0.1, 90), (50, 2, 100, 10, 0.1, 90)),
    ((0.1, N, 0.3, 0, 0, 0.3), (0.1, 2, 0.3, 0, 0, 0.3)),
    ((50, 2, N, 10, 0.1, 90), (50, 2, 100, 10, 0.1, 90)),
    ((50, 2, 100, N, 0.1, 90), (50, 2, 100, 5, 0.1, 90)),
    ((50, 2, 100, 10, N, 90), (50, 2, 100, 10, 0.2, 90)),
    ((50, 2, 100, 10, 0.1, N), (50, 2, 100, 10, 0.1, 40)),
    ((N, 2, 100, N, 0.1, N), (50, 2, 100, 5, 0.1, 45)),
    ((N, N, 100, 10, 0.1, 90), (0, N, 100, 10, 0.1, 90)),
    ((N, 2, N, 10, 0.1, 90), (0, 2, 0, 10, 0.1, 90)),
    ((50, N, N, 10, 0.1, 90), (50, 0, 0, 10, 0.1, 90)),
    ((N, 0, 100, N, N, N), (N, 0, 100, 0, 0, 0)),
    ((50, 2, 100, N, N, N), (50, 2, 100, 0, 0, 50)),
    ((N, N, N, N, N, N), (0, 0, 0, 0, N, 0)),
]


def _f(x):
    return None if x is None else float(x)


def _row(t):
    p, q, s, a, r, tot = t
    return (_f(p), None if q is None else int(q), _f(s), _f(a), _f(r), _f(tot))


@pytest.mark.parametrize("given,expected", CASES)
def test_hand_worked_cases(spark, given, expected):
    df = spark.createDataFrame([_row(given)], SCHEMA)
    got = impute_measures(df, ORDER_MEASURE_RULES).first()
    assert tuple(got) == _row(expected)


def test_present_values_never_change_under_all_null_patterns(spark):
    full = (40.0, 3, 120.0, 4.0, 0.1, 36.0)
    rows = []
    for mask in itertools.product([False, True], repeat=6):
        rows.append(tuple(None if m else v for m, v in zip(mask, full)))
    df = spark.createDataFrame(rows, SCHEMA)
    out = impute_measures(df, ORDER_MEASURE_RULES).collect()
    assert len(out) == 64
    for given, got in zip(rows, out):
        for g, o in zip(given, got):
            if g is not None:
                assert g == o
