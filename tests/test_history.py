"""History builds: reruns replace dates, many dates equal single-date runs, resume, skips."""

import json
from collections import Counter
import os
import tempfile
from datetime import date

import pytest
from pyspark.sql import functions as F

from gestar.plans.history import build_history
from gestar.sources.readers import load_sources, read_snapshot
from gestar.sources.storage import list_files

DATES = [date(2024, 6, 30), date(2024, 9, 30)]


def _rows(spark, loc, table):
    df = read_snapshot(spark, loc, table, DATES)
    return Counter(tuple(r) for r in df.collect())


def test_rerun_and_single_date_runs(spark, small_dir):
    src = load_sources(spark, small_dir)
    both = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = build_history(src, DATES, both).orderBy("data_snapshot").collect()
    assert all(r["n_gestacoes"] > 0 and r["n_linha_tempo"] > 0 for r in first)
    before = {t: _rows(spark, both, t) for t in ("gestacoes", "atendimentos", "linha_tempo")}
    again = build_history(src, DATES, both).orderBy("data_snapshot").collect()
    assert [tuple(r) for r in again] == [tuple(r) for r in first]
    for t, rows in before.items():
        assert _rows(spark, both, t) == rows, t
    one_by_one = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for d in DATES:
        build_history(src, [d], one_by_one)
    for t, rows in before.items():
        assert _rows(spark, one_by_one, t) == rows, t
    counts = {r["data_snapshot"]: r for r in first}
    cohort = read_snapshot(spark, both, "gestacoes", DATES)
    for d in DATES:
        assert cohort.where(F.col("data_snapshot") == d).count() == counts[d]["n_gestacoes"]
    keys = cohort.select("data_snapshot", "id_gestacao")
    assert keys.distinct().count() == keys.count()


def test_date_without_rows_is_replaced_and_resume_skips(spark, small_dir):
    src = load_sources(spark, small_dir)
    loc = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    build_history(src, DATES[:1], loc, stages=("gestacoes",))
    assert read_snapshot(spark, loc, "gestacoes", DATES[:1]).count() > 0
    src.encounters = src.encounters.where(F.lit(False))
    out = build_history(src, DATES[:1], loc, stages=("gestacoes",)).first()
    assert out["n_gestacoes"] == 0 and out["n_atendimentos"] is None
    assert read_snapshot(spark, loc, "gestacoes", DATES[:1]).count() == 0
    resumed = build_history(src, DATES[:1], loc, stages=("gestacoes",), resume=True).first()
    assert resumed["n_gestacoes"] == 0


def test_export_dashboard_and_table(spark, small_dir):
    from gestar.operators.reports import dashboard_indicators
    from gestar.sources import schemas
    from gestar.sources.sinks import export_dashboard, export_table

    src = load_sources(spark, small_dir)
    loc = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    build_history(src, DATES, loc)
    timeline = read_snapshot(spark, loc, "linha_tempo", DATES)
    rows = export_dashboard(dashboard_indicators(timeline), f"{loc}/dash").collect()
    files = list_files(spark, f"{loc}/dash", suffix=".json")
    assert files == ["dashboard_data.json"]
    with open(os.path.join(loc, "dash", files[0]), encoding="utf-8") as fh:
        doc = json.load(fh)
    assert isinstance(doc, list) and len(doc) == len(DATES) == len(rows)
    assert [o["data_snapshot"] for o in doc] == ["2024-09-30", "2024-06-30"]
    assert all(list(o) == sorted(o) and len(o) == 16 and all(isinstance(v, str) for v in o.values()) for o in doc)
    cohort = read_snapshot(spark, loc, "gestacoes", DATES)
    export_table(cohort, f"{loc}/export")
    back = spark.read.schema(schemas.struct(schemas.COHORT)).json(f"{loc}/export")
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, cohort.collect()))


def test_stopped_rebuild_ends_like_a_clean_run(spark, small_dir, monkeypatch):
    from gestar.plans import history

    src, day = load_sources(spark, small_dir), DATES[:1]
    loc, clean = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    build_history(src, day, loc)
    src.encounters = src.encounters.where("crc32(id_hci) % 3 <> 0")

    def stopped(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setitem(history._BUILDERS, "atendimentos", stopped)
        with pytest.raises(RuntimeError, match="stopped"):
            build_history(src, day, loc)
    assert not _rows(spark, loc, "atendimentos") and not _rows(spark, loc, "linha_tempo")
    build_history(src, day, loc, resume=True)
    build_history(src, day, clean)
    for table in history.STAGES:
        assert _rows(spark, loc, table) == _rows(spark, clean, table) != Counter(), table


def test_dashboard_keeps_fields_without_a_value(spark):
    from gestar.sources.sinks import export_dashboard

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    export_dashboard(spark.createDataFrame([(DATES[0], None, 1.5)], "data_snapshot date, percentual double, outro double"), f"{folder}/dash")
    with open(f"{folder}/dash/dashboard_data.json", encoding="utf-8") as fh:
        assert json.load(fh) == [{"data_snapshot": "2024-06-30", "outro": "1.5", "percentual": None}]
