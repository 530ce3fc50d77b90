"""Plan shape: no Python evaluation, no cartesian products, filters reach the scan."""

import os
import re
import tempfile
from collections import Counter
from datetime import date

from gestar.operators import pregnancies as P
from gestar.operators import visits as V
from gestar.operators.features import risk
from gestar.operators.features.referrals import high_risk_requests
from gestar.operators.timeline import Features, timeline_snapshot
from gestar.plans.history import build_history
from gestar.sources.readers import load_sources, read_snapshot
from gestar.sources.storage import path_exists, shared_root
from tests.rows import empty


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_stage_one_plan(spark, small_dir):
    src = load_sources(spark, small_dir)
    plan = _plan(P.pregnancy_snapshot(src.encounters, src.patients, [date(2024, 6, 30), date(2024, 9, 30)]))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan
    assert "PushedFilters: [IsNotNull(paciente.id_paciente)" in plan


def test_timeline_plan(spark, small_dir):
    src = load_sources(spark, small_dir)
    loc = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    dates = [date(2024, 6, 30)]
    build_history(src, dates, loc, stages=("gestacoes", "atendimentos"))
    tl = timeline_snapshot(read_snapshot(spark, loc, "gestacoes", dates),
                           read_snapshot(spark, loc, "atendimentos", dates), src)
    plan = _plan(tl)
    for bad in ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan
    assert len(tl.columns) == 114


def _scan_filters(df):
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text = df._jdf.queryExecution().explainString(mode)
    return [line for line in text.splitlines() if "PushedFilters" in line and "entrada_data" in line]


def test_encounter_scans_are_bounded_by_the_snapshot_dates(spark, small_dir):
    src = load_sources(spark, small_dir)
    dates = [date(2024, 6, 30)]
    cohort = P.pregnancy_snapshot(src.encounters, src.patients, dates)
    f = Features(cohort, empty(spark, "atendimentos"), src, dates=dates, cut=lambda df: df)
    bounds = {
        "2023-07-26": V.assign_visits(cohort, V.visits_near(src.encounters, dates)),
        "2023-01-27": V.baseline_weight(cohort, V.weighings_near(src.encounters, dates)),
        "2025-04-21": f.delivery,
        "2024-06-30": f.categories,
    }
    for bound, df in bounds.items():
        assert any(f"{bound})" in line for line in _scan_filters(df)), bound


def test_a_build_leaves_no_work_tables(spark, small_dir):
    before = set(os.listdir(shared_root(spark).removeprefix("file:"))) if path_exists(spark, shared_root(spark)) else set()
    loc = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    build_history(load_sources(spark, small_dir), [date(2024, 6, 30)], loc)
    assert set(os.listdir(shared_root(spark).removeprefix("file:"))) == before


def _stages(plan):
    """The operators of a plan's text by stage; a stage is named by the exchange it feeds."""
    above, stages = [], {}
    for n, line in enumerate(plan.splitlines()):
        name = re.search(r"[A-Z]\w+.*", line)
        if not name:
            continue
        above = [(depth, stage) for depth, stage in above if depth < name.start()]
        stage = n if name[0].startswith("Exchange") else above[-1][1] if above else 0
        above.append((name.start(), stage))
        stages.setdefault(stage, []).append(name[0])
    return stages


def _without_broadcasts(spark, make):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return make()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_no_stage_of_the_feature_table_joins_many_frames(spark, small_dir):
    src, dates = load_sources(spark, small_dir), [date(2024, 6, 30)]
    steps = []

    def cut(df):
        steps.append(_plan(df))
        return spark.createDataFrame([], df.schema)

    f = Features(empty(spark, "gestacoes"), empty(spark, "atendimentos"), src, dates=dates, cut=cut)
    _without_broadcasts(spark, lambda: steps.append(_plan(f.wide)))
    joins = [Counter(o.split(" ")[0] for o in stage)["SortMergeJoin"] for plan in steps for stage in _stages(plan).values()]
    assert 0 < max(joins) <= 12


def test_risk_features_store_only_what_they_need(spark, small_dir):
    stored = set()

    def cut(df):
        stored.update(df.columns)
        return spark.createDataFrame([], df.schema)

    f = Features(empty(spark, "gestacoes"), empty(spark, "atendimentos"), load_sources(spark, small_dir), cut=cut)
    assert risk.with_risk(f.risk_inputs).columns
    assert "tem_encaminhamento_has" in stored
    assert not stored & {"n_consultas_unidade", "unidade_cadastro", "cns_lista", "total_visitas_acs", "tipo_parto", "Urg_Emrg"}


def test_single_features_store_nothing(spark, small_dir):
    stored = []
    f = Features(empty(spark, "gestacoes"), empty(spark, "atendimentos"), load_sources(spark, small_dir), cut=stored.append)
    for df in (f.supplements, f.home_visits, f.profile, f.recency, f.categories):
        assert df is not None
    assert stored == []


def test_rows_of_a_snapshot_are_shuffled_no_more(spark, small_dir):
    src = load_sources(spark, small_dir)
    plan = _without_broadcasts(spark, lambda: _plan(P.pregnancy_snapshot(src.encounters, src.patients, [date(2024, 6, 30)])))
    last = _stages(plan)[0]
    assert any(o.startswith("Generate explode(filter(") and "condicoes" not in o for o in last)


def test_copies_for_the_snapshots_are_neither_sorted_nor_moved(spark, small_dir):
    src = load_sources(spark, small_dir)
    dates = [date(2024, 6, 30), date(2024, 9, 30)]
    for job in (P.classified_episodes, P.pregnancy_snapshot):
        after_copying = _plan(job(src.encounters, src.patients, dates)).split("Generate")[0]
        assert not re.search("Sort|Exchange|Window|Aggregate", after_copying), after_copying


def test_visits_are_not_moved_to_meet_their_baselines(spark, small_dir):
    src, dates = load_sources(spark, small_dir), [date(2024, 6, 30)]
    plan = _without_broadcasts(spark, lambda: _plan(V.visit_snapshot(empty(spark, "gestacoes").union(
        P.pregnancy_snapshot(src.encounters, src.patients, dates)), src.encounters, dates=dates)))
    last = _stages(plan)[0]
    assert any(o.startswith("SortMergeJoin") and "entrada_data" in o for o in last), last


def test_visits_per_unit_are_counted_once(spark, small_dir):
    stored = []

    def cut(df):
        stored.append(df.columns)
        return spark.createDataFrame([], df.schema)

    src = load_sources(spark, small_dir)
    assert Features(empty(spark, "gestacoes"), empty(spark, "atendimentos"), src, cut=cut).wide is not None
    assert sum("n_consultas_unidade" in columns for columns in stored) == 1


def _features(spark, small_dir):
    return Features(empty(spark, "gestacoes"), empty(spark, "atendimentos"), load_sources(spark, small_dir))


def test_diagnoses_are_read_once_for_all_flags(spark, small_dir):
    assert _plan(_features(spark, small_dir).flags).count("FileScan") == 1


def test_forms_meet_pregnancies_that_carry_their_profile(spark, small_dir):
    assert _plan(_features(spark, small_dir).forms).count("Scan ExistingRDD") == 1


def test_referrals_and_requests_meet_pregnancies_that_carry_their_profile(spark, small_dir):
    f = _features(spark, small_dir)
    assert _plan(f.sisreg).count("Scan ExistingRDD") == 1
    # Requests are counted per day before they are numbered, so the pregnancies are read twice.
    assert _plan(high_risk_requests(f.preg, f.profile, f.src.requests)).count("Scan ExistingRDD") == 2
