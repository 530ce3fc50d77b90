"""The odd-rows tables (nulls, repeats, repeated keys) keep every output key unique."""

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gestar.plans.dates import history_dates
from gestar.plans.history import build_history
from gestar.sources.readers import load_sources, read_snapshot


@pytest.fixture(scope="module")
def odd_history(spark):
    folder = os.path.join(os.path.dirname(os.environ["TEST_DATA_DIR"].rstrip("/")), "testdata", "odd")
    if not os.path.isdir(folder):
        folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    src = load_sources(spark, folder)
    dates = history_dates("quarterly", "2023-01-01", "2025-12-31")
    loc = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    counts = build_history(src, dates, loc).collect()
    return spark, loc, dates, counts


def test_keys_unique(odd_history):
    spark, loc, dates, counts = odd_history
    assert sum(r["n_gestacoes"] for r in counts) > 0
    for table, keys in (("gestacoes", ["data_snapshot", "id_gestacao"]),
                        ("atendimentos", ["data_snapshot", "id_gestacao", "numero_consulta"]),
                        ("linha_tempo", ["data_snapshot", "id_gestacao"])):
        df = read_snapshot(spark, loc, table, dates)
        assert df.select(*keys).distinct().count() == df.count(), table


def test_visit_numbers_run_one_to_n(odd_history):
    spark, loc, dates, _ = odd_history
    v = read_snapshot(spark, loc, "atendimentos", dates)
    per = v.groupBy("data_snapshot", "id_gestacao").agg(F.count("*").alias("n"), F.max("numero_consulta").alias("m"),
                                                        F.min("numero_consulta").alias("lo"))
    assert per.where((F.col("n") != F.col("m")) | (F.col("lo") != 1)).count() == 0
    w = Window.partitionBy("data_snapshot", "id_gestacao").orderBy("numero_consulta")
    ordered = v.withColumn("prev", F.lag("data_consulta").over(w)).where(F.col("prev") > F.col("data_consulta"))
    assert ordered.count() == 0


def test_timeline_visit_count_matches_visits(odd_history):
    spark, loc, dates, _ = odd_history
    tl = read_snapshot(spark, loc, "linha_tempo", dates)
    v = read_snapshot(spark, loc, "atendimentos", dates).groupBy("data_snapshot", "id_gestacao").count()
    j = tl.join(v, ["data_snapshot", "id_gestacao"], "left").where(
        F.coalesce(F.col("count"), F.lit(0)) != F.col("total_consultas_prenatal"))
    assert j.count() == 0
