"""The aggregate top-1 per group equals a row_number() window under the same order."""

from datetime import date, datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gestar.operators.temporal import asc, desc, top_per_group

SCHEMA = "g STRING, n BIGINT, x DOUBLE, d DATE, t TIMESTAMP_NTZ, s STRING, id INT"

# Small made-up rows with ties, NULLs, NaN, the smallest long and a group of one NULL row.
ROWS = [
    ("a", 3, 1.5, date(2024, 1, 2), datetime(2024, 1, 2, 8), "x", 1),
    ("a", 3, 1.5, date(2024, 1, 2), datetime(2024, 1, 2, 9), "y", 2),
    ("a", None, None, None, None, None, 3),
    ("a", -9223372036854775808, float("nan"), date(1969, 12, 31), datetime(1969, 12, 31, 23), "z", 4),
    ("b", 1, float("nan"), date(2024, 5, 1), None, "m", 5),
    ("b", 1, 2.0, date(2024, 5, 1), datetime(2024, 5, 1), None, 6),
    ("b", 1, 2.0, date(2024, 5, 1), datetime(2024, 5, 1), "m", 7),
    ("c", None, None, None, None, None, 8),
    (None, 5, 0.0, date(2020, 1, 1), datetime(2020, 1, 1), "k", 9),
    (None, 5, -0.5, date(2020, 1, 1), datetime(2020, 1, 1), "k", 10),
]


def _window_order(k):
    if k.descending:
        return k.col.desc_nulls_first() if k.nulls_first else k.col.desc_nulls_last()
    return k.col.asc_nulls_first() if k.nulls_first else k.col.asc_nulls_last()


def _brute(df, keys, order):
    w = Window.partitionBy(*keys).orderBy(*[_window_order(k) for k in order])
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


ORDERS = {
    "long desc then id": lambda: [desc("n"), asc("id")],
    "long desc nulls first": lambda: [desc("n", nulls_first=True), asc("id")],
    "double desc with nan": lambda: [desc("x"), asc("id")],
    "double asc nulls last": lambda: [asc("x", nulls_first=False), desc("id")],
    "date desc then text": lambda: [desc("d"), asc("s"), asc("id")],
    "timestamp_ntz desc": lambda: [desc("t"), desc("id")],
    "text desc falls back to a window": lambda: [desc("s"), asc("id")],
    "expression keys": lambda: [asc(F.when(F.col("n") > 0, 1).otherwise(2)), desc(F.col("d")), asc("id")],
}


@pytest.mark.parametrize("name", sorted(ORDERS))
def test_top_per_group_matches_window(spark, name):
    df = spark.createDataFrame(ROWS, SCHEMA)
    order = ORDERS[name]()
    got = top_per_group(df, ["g"], order)
    want = _brute(df, ["g"], order)
    assert got.columns == df.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_top_per_group_is_an_aggregate(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    plan = top_per_group(df, ["g"], [desc("n"), asc("id")])._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan
    assert "Aggregate" in plan
