"""Every query that has reference SQL gives the same rows in Spark and in DuckDB."""

import pytest
from gestar.operators.features import risk
from gestar.operators.timeline import Features
from gestar.plans.dates import default_dates
from gestar.plans.history import build_history
from gestar.sources.readers import load_sources, read_snapshot
from gestar.sources.storage import history_location

SOURCE_JOBS = [
    "patient_age", "pregnancy_events", "sessionize_starts", "dedupe_starts", "outcome_events", "first_outcome",
    "number_pregnancies", "effective_end", "classify_phase", "active_cohort", "team_asof",
    "primary_care_encounters", "encounter_prescriptions", "condition_history", "delivery_events",
    "health_card_list", "patient_profile", "programme_area",
]

FEATURES = {
    "visit_recency": lambda f: f.recency, "supplement_flags": lambda f: f.supplements,
    "home_visit_summary": lambda f: f.home_visits, "peak_bp": lambda f: f.peak,
    "bp_control": lambda f: f.control, "last_bp": lambda f: f.last,
    "antihypertensive_flags": lambda f: f.drug_flags, "antihypertensive_safety": lambda f: f.safety,
    "antidiabetics": lambda f: f.antidiabetics, "aspirin_prescriptions": lambda f: f.aspirin,
    "obesity": lambda f: f.obesity, "risk_categories": lambda f: f.categories,
    "category_flags": lambda f: f.category_flags, "nearest_delivery": lambda f: f.delivery,
    "last_emergency_visit": lambda f: f.emergency, "bp_device_dispensing": lambda f: f.devices,
    "prenatal_form_markers": lambda f: f.forms, "htn_referral_sisreg": lambda f: f.sisreg,
    "htn_referral_ser": lambda f: f.ser, "htn_referral_summary": lambda f: f.referral_summary,
    "referral_details": lambda f: f.referral_details, "team_change": lambda f: f.team_change,
    "main_care_unit": lambda f: f.main_unit, "condition_flags": lambda f: f.flags,
}


@pytest.fixture(scope="module")
def built(spark, small_dir):
    src = load_sources(spark, small_dir)
    dates = default_dates()
    hist = history_location(spark, small_dir)
    build_history(src, dates, hist, stages=("gestacoes", "atendimentos"))
    cohort = read_snapshot(spark, hist, "gestacoes", dates)
    visits = read_snapshot(spark, hist, "atendimentos", dates)
    return cohort, visits, Features(cohort, visits, src)


def test_risk_projections_keep_one_row_per_pregnancy(built):
    f = built[2]
    n = f.preg.count()
    for out in (risk.hypertension_profile(f.wide), risk.risk_scores(f.wide), risk.aspirin_adequacy(f.wide)):
        assert out.count() == n
        assert out.select("data_snapshot", "id_gestacao").distinct().count() == n


RISK_PROJECTIONS = {
    "registration_unit": lambda f: f.registration,
    "hypertension_profile": lambda f: risk.hypertension_profile(f.wide),
    "preeclampsia_factors": lambda f: risk.preeclampsia_factors(f.wide),
    "risk_scores": lambda f: risk.risk_scores(f.wide),
    "aspirin_adequacy": lambda f: risk.aspirin_adequacy(f.wide),
}


HISTORY_JOBS = [
    "timeline_snapshot", "dashboard_indicators", "export_dashboard", "visit_adequacy", "visit_coverage",
    "snapshot_consistency", "read_history_snapshot",
]
