"""Source tables that are missing, mistyped or in folders, and reports over a whole history."""

import os
import tempfile
from datetime import date

import pytest
from pyspark.sql import functions as F

from gestar.operators.features.conditions import condition_history
from gestar.operators.reports import list_snapshots, phase_counts, snapshot_consistency
from gestar.plans import jobs
from gestar.plans.dates import history_dates
from gestar.sources.readers import SchemaMismatch, load_sources, scan_sources
from gestar.sources.schemas import SOURCE_SCHEMAS


def copied(spark, small_dir, **changed):
    """A folder with links to all source tables but those in ``changed``, which are written as folders, or left out if None."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in SOURCE_SCHEMAS:
        path = f"{small_dir}/{name}.parquet"
        if name not in changed:
            os.symlink(path, f"{folder}/{name}.parquet")
        elif changed[name]:
            changed[name](spark.read.parquet(path)).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_missing_table_names_itself(spark, small_dir):
    with pytest.raises(FileNotFoundError, match="solicitacoes"):
        load_sources(spark, copied(spark, small_dir, solicitacoes=None))


@pytest.mark.parametrize("change", [
    lambda df: df.union(df.limit(1)),
    lambda df: df.withColumn("id_hci", F.when(F.col("id_hci") != df.first().id_hci, F.col("id_hci"))),
    lambda df: df.withColumn("entrada_data", F.col("entrada_data").cast("string")),
    lambda df: df.drop("condicoes"),
])
def test_scan_refuses_bad_encounters(spark, small_dir, change):
    with pytest.raises(SchemaMismatch, match="episodio_assistencial"):
        scan_sources(spark, copied(spark, small_dir, episodio_assistencial=change)).collect()


def test_scan_counts_rows(spark, small_dir):
    counts = {r.tabela: r.linhas for r in jobs.scan_sources(spark, small_dir).collect()}
    assert counts == {n: spark.read.parquet(f"{small_dir}/{n}.parquet").count() for n in SOURCE_SCHEMAS}


@pytest.mark.parametrize("in_folder", [False, True])
def test_stream_reads_a_file_or_a_folder(spark, small_dir, in_folder):
    changed = {"episodio_assistencial": lambda df: df.repartition(3)} if in_folder else {}
    got = jobs.stream_condition_history(spark, copied(spark, small_dir, **changed))
    want = condition_history(load_sources(spark, small_dir).encounters)
    assert got.count() == want.count() > 0 and not got.exceptAll(want).count()


def test_reports_over_tables_that_differ(spark):
    a, b = date(2024, 1, 31), date(2024, 2, 29)
    cohort = spark.createDataFrame([(a, "Gestação"), (a, "Puerpério"), (b, "Gestação")], "data_snapshot date, fase_atual string")
    assert [r[0] for r in list_snapshots(cohort).collect()] == [b, a]
    assert sorted(tuple(r) for r in phase_counts(cohort).collect()) == [(a, 2, 1, 1), (b, 1, 1, 0)]
    odd = snapshot_consistency(cohort, cohort.where(F.col("data_snapshot") == a), cohort).collect()
    assert [r["data_snapshot"] for r in odd] == [b]


def test_dates_of_each_mode(spark, small_dir):
    assert history_dates("weekly", "2024-01-02", "2024-01-15") == [date(2024, 1, 8), date(2024, 1, 15)]
    assert history_dates("quarterly", "2024-01-01", "2024-06-29") == [date(2024, 3, 31)]
    assert history_dates("month_end", "2024-02-01", "2024-02-29") == [date(2024, 2, 29)]
    rows = jobs.history_dates(spark, small_dir)
    assert {r["modo"]: r["count"] for r in rows.where("modo <> 'explicita'").groupBy("modo").count().collect()} == {"semanal": 157, "mensal": 36, "fim_de_mes": 36, "trimestral": 12}
