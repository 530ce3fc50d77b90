"""Query entry points: each takes a Spark session and a source folder.

Every job reads the source tables of ``location`` with their declared
schemas, runs over the default history dates (month ends of 2023 to 2025),
and returns a DataFrame. Jobs that build history tables write them under the
cluster's shared folder (see ``gestar.sources.storage``) and return what
they wrote, read back.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gestar.operators import pregnancies as P
from gestar.plans.dates import default_dates
from gestar.rules import DEFAULT_RULES
from gestar.sources.readers import load_sources, read_source, scan_sources as _scan_sources

# ---------------------------------------------------------------- sources


def scan_sources(spark: SparkSession, location: str) -> DataFrame:
    return _scan_sources(spark, location, validate=True)


# ---------------------------------------------------------------- stage one


def patient_age(spark: SparkSession, location: str) -> DataFrame:
    return P.patient_age(read_source(spark, "paciente", location), default_dates())


def pregnancy_events(spark: SparkSession, location: str) -> DataFrame:
    src = load_sources(spark, location)
    return P.pregnancy_events(src.encounters, src.patients, default_dates())


def sessionize_starts(spark: SparkSession, location: str) -> DataFrame:
    return P.sessionize_starts(pregnancy_events(spark, location))


def dedupe_starts(spark: SparkSession, location: str) -> DataFrame:
    return P.dedupe_starts(pregnancy_events(spark, location))


def outcome_events(spark: SparkSession, location: str) -> DataFrame:
    return P.outcome_events(read_source(spark, "episodio_assistencial", location), default_dates())


def first_outcome(spark: SparkSession, location: str) -> DataFrame:
    src = load_sources(spark, location)
    starts = P.pregnancy_starts(src.encounters, src.patients, default_dates())
    return P.first_outcome(starts, P.outcome_conditions(src.encounters), default_dates()).drop("anteriores")


def _episodes(spark: SparkSession, location: str) -> DataFrame:
    src = load_sources(spark, location)
    return P.classified_episodes(src.encounters, src.patients, default_dates())


def number_pregnancies(spark: SparkSession, location: str) -> DataFrame:
    return _episodes(spark, location).select(
        "data_snapshot", "id_gestacao", "id_paciente", "numero_gestacao", "data_inicio"
    )


def effective_end(spark: SparkSession, location: str) -> DataFrame:
    return _episodes(spark, location).select(
        "data_snapshot", "id_gestacao", "data_inicio", "data_fim", "data_fim_efetiva", "dpp"
    )


def classify_phase(spark: SparkSession, location: str) -> DataFrame:
    return _episodes(spark, location).select(
        "data_snapshot", "id_gestacao", "fase_atual", "trimestre_atual_gestacao",
        "ig_atual_semanas", "ig_final_semanas",
    )


def active_cohort(spark: SparkSession, location: str) -> DataFrame:
    return P.active_cohort(_episodes(spark, location)).select(
        "data_snapshot", "id_gestacao", "id_paciente", "numero_gestacao", "data_inicio",
        "data_fim_efetiva", "fase_atual",
    )


def team_asof(spark: SparkSession, location: str) -> DataFrame:
    src = load_sources(spark, location)
    cohort = P.active_cohort(P.classified_episodes(src.encounters, src.patients, default_dates()))
    return P.team_asof(cohort, src.patients)


# ---------------------------------------------------------------- history helpers


def _history(spark: SparkSession, location: str, stages, again: bool = False) -> tuple:
    """Build the given stages for the default dates; return (sources, dates, history folder).

    Reports take what the stored history holds if it comes from the same inputs. The jobs
    whose purpose is the write build ``again``.
    """
    from gestar.plans.history import build_history, inputs_fingerprint
    from gestar.sources.storage import history_location

    src = load_sources(spark, location)
    dates = default_dates()
    hist = history_location(spark, location)
    build_history(src, dates, hist, stages=stages, resume=not again, fingerprint=inputs_fingerprint(spark, location))
    return src, dates, hist


def _cohort(spark: SparkSession, location: str):
    from gestar.sources.readers import read_snapshot

    src, dates, hist = _history(spark, location, ("gestacoes",))
    return src, dates, hist, read_snapshot(spark, hist, "gestacoes", dates)


def _cohort_and_visits(spark: SparkSession, location: str):
    from gestar.sources.readers import read_snapshot

    src, dates, hist = _history(spark, location, ("gestacoes", "atendimentos"))
    return (src, dates, hist, read_snapshot(spark, hist, "gestacoes", dates),
            read_snapshot(spark, hist, "atendimentos", dates))


def pregnancy_snapshot(spark: SparkSession, location: str) -> DataFrame:
    from gestar.sources.readers import read_snapshot

    _, dates, hist = _history(spark, location, ("gestacoes",), again=True)
    return read_snapshot(spark, hist, "gestacoes", dates)


# ---------------------------------------------------------------- stage two


def primary_care_encounters(spark: SparkSession, location: str) -> DataFrame:
    from gestar.operators import visits as V

    return V.primary_care_encounters(read_source(spark, "episodio_assistencial", location))


def encounter_prescriptions(spark: SparkSession, location: str) -> DataFrame:
    from gestar.operators import visits as V

    return V.encounter_prescriptions(read_source(spark, "episodio_assistencial", location))


def assign_visits(spark: SparkSession, location: str) -> DataFrame:
    from gestar.operators import visits as V

    src, dates, _, cohort = _cohort(spark, location)
    return V.assign_visits(cohort, V.visits_near(src.encounters, dates)).select(
        "data_snapshot", "id_gestacao", "id_hci", "data_consulta", "ig_consulta", "trimestre_consulta"
    )


def baseline_weight(spark: SparkSession, location: str) -> DataFrame:
    from gestar.operators import visits as V

    src, dates, _, cohort = _cohort(spark, location)
    return V.baseline_weight(cohort, V.weighings_near(src.encounters, dates))


def modal_height(spark: SparkSession, location: str) -> DataFrame:
    from gestar.operators import visits as V

    src, _, _, cohort = _cohort(spark, location)
    return V.modal_height(cohort, src.encounters)


def baseline_bmi(spark: SparkSession, location: str) -> DataFrame:
    from gestar.operators import visits as V

    src, dates, _, cohort = _cohort(spark, location)
    return V.visit_baselines(cohort, src.encounters, dates=dates)


def visit_progress(spark: SparkSession, location: str) -> DataFrame:
    from gestar.operators import visits as V

    src, dates, _, cohort = _cohort(spark, location)
    return V.measured_visits(cohort, src.encounters, dates=dates).select(
        "data_snapshot", "id_gestacao", "numero_consulta", "id_hci", "ganho_peso_acumulado", "imc_consulta"
    )


def visit_snapshot(spark: SparkSession, location: str) -> DataFrame:
    from gestar.sources.readers import read_snapshot

    _, dates, hist = _history(spark, location, ("gestacoes", "atendimentos"), again=True)
    return read_snapshot(spark, hist, "atendimentos", dates)


# ---------------------------------------------------------------- stage three


def _features(spark: SparkSession, location: str):
    from gestar.operators.timeline import Features
    from gestar.sources.storage import WorkTables

    src, dates, hist, cohort, visits = _cohort_and_visits(spark, location)
    return Features(cohort, visits, src, dates=dates, cut=WorkTables(spark, "features").cut)


def condition_history(spark: SparkSession, location: str) -> DataFrame:
    from gestar.operators.features.conditions import condition_history as run

    return run(read_source(spark, "episodio_assistencial", location))


def risk_categories(spark: SparkSession, location: str) -> DataFrame:
    return _features(spark, location).categories


def patient_profile(spark: SparkSession, location: str) -> DataFrame:
    from gestar.operators.features.patients import patient_profile as run

    return run(read_source(spark, "paciente", location), default_dates())


def main_care_unit(spark: SparkSession, location: str) -> DataFrame:
    return _features(spark, location).main_unit


def registration_unit(spark: SparkSession, location: str) -> DataFrame:
    return _features(spark, location).registration


def health_card_list(spark: SparkSession, location: str) -> DataFrame:
    from gestar.operators.features.patients import health_card_list as run

    return run(read_source(spark, "paciente", location))


def team_change(spark: SparkSession, location: str) -> DataFrame:
    return _features(spark, location).team_change


def delivery_events(spark: SparkSession, location: str) -> DataFrame:
    from gestar.operators.features.deliveries import delivery_events as run

    return run(read_source(spark, "episodio_assistencial", location))


def nearest_delivery(spark: SparkSession, location: str) -> DataFrame:
    return _features(spark, location).delivery


def visit_recency(spark: SparkSession, location: str) -> DataFrame:
    return _features(spark, location).recency


def supplement_flags(spark: SparkSession, location: str) -> DataFrame:
    return _features(spark, location).supplements


def home_visit_summary(spark: SparkSession, location: str) -> DataFrame:
    return _features(spark, location).home_visits


def peak_bp(spark: SparkSession, location: str) -> DataFrame:
    return _features(spark, location).peak


def condition_flags(spark: SparkSession, location: str) -> DataFrame:
    return _features(spark, location).flags


def classify_bp(spark: SparkSession, location: str) -> DataFrame:
    from gestar.operators.features.visit_features import classify_bp as run

    return run(_features(spark, location).visits)


def bp_control(spark: SparkSession, location: str) -> DataFrame:
    return _features(spark, location).control


def last_bp(spark: SparkSession, location: str) -> DataFrame:
    return _features(spark, location).last


def antihypertensive_flags(spark: SparkSession, location: str) -> DataFrame:
    return _features(spark, location).drug_flags


def antihypertensive_safety(spark: SparkSession, location: str) -> DataFrame:
    return _features(spark, location).safety


def antidiabetics(spark: SparkSession, location: str) -> DataFrame:
    return _features(spark, location).antidiabetics


def htn_referral_sisreg(spark: SparkSession, location: str) -> DataFrame:
    return _features(spark, location).sisreg


def htn_referral_ser(spark: SparkSession, location: str) -> DataFrame:
    return _features(spark, location).ser


def htn_referral_summary(spark: SparkSession, location: str) -> DataFrame:
    return _features(spark, location).referral_summary


def aspirin_prescriptions(spark: SparkSession, location: str) -> DataFrame:
    return _features(spark, location).aspirin


def obesity(spark: SparkSession, location: str) -> DataFrame:
    return _features(spark, location).obesity


def prenatal_form_markers(spark: SparkSession, location: str) -> DataFrame:
    return _features(spark, location).forms


def bp_device_dispensing(spark: SparkSession, location: str) -> DataFrame:
    return _features(spark, location).devices


def category_flags(spark: SparkSession, location: str) -> DataFrame:
    return _features(spark, location).category_flags


def hypertension_profile(spark: SparkSession, location: str) -> DataFrame:
    from gestar.operators.features import risk

    return risk.hypertension_profile(_features(spark, location).risk_inputs)


def preeclampsia_factors(spark: SparkSession, location: str) -> DataFrame:
    from gestar.operators.features import risk

    return risk.preeclampsia_factors(_features(spark, location).risk_inputs)


def risk_scores(spark: SparkSession, location: str) -> DataFrame:
    from gestar.operators.features import risk

    return risk.risk_scores(_features(spark, location).risk_inputs)


def aspirin_adequacy(spark: SparkSession, location: str) -> DataFrame:
    from gestar.operators.features import risk

    return risk.aspirin_adequacy(_features(spark, location).risk_inputs)


def programme_area(spark: SparkSession, location: str) -> DataFrame:
    from gestar.operators.features.patients import patient_profile as profile, programme_area as run

    return run(profile(read_source(spark, "paciente", location), default_dates()),
               read_source(spark, "estabelecimento", location))


def high_risk_requests(spark: SparkSession, location: str) -> DataFrame:
    from gestar.operators.features.referrals import high_risk_requests as run

    f = _features(spark, location)
    return run(f.preg, f.profile, f.src.requests)


def last_emergency_visit(spark: SparkSession, location: str) -> DataFrame:
    return _features(spark, location).emergency


def referral_details(spark: SparkSession, location: str) -> DataFrame:
    return _features(spark, location).referral_details


def timeline_snapshot(spark: SparkSession, location: str) -> DataFrame:
    from gestar.sources.readers import read_snapshot

    _, dates, hist = _history(spark, location, ("gestacoes", "atendimentos", "linha_tempo"), again=True)
    return read_snapshot(spark, hist, "linha_tempo", dates)


# ---------------------------------------------------------------- history and reports


def _all_tables(spark: SparkSession, location: str):
    """The three history tables with every date they hold, and their folder."""
    from gestar.sources.readers import read_snapshot

    hist = _history(spark, location, ("gestacoes", "atendimentos", "linha_tempo"))[2]
    return *[read_snapshot(spark, hist, table) for table in ("gestacoes", "atendimentos", "linha_tempo")], hist


def _whole(spark: SparkSession, location: str, table: str) -> DataFrame:
    """A history table with every date it holds."""
    from gestar.sources.readers import read_snapshot

    return read_snapshot(spark, _history(spark, location, (table,))[2], table)


def _timeline(spark: SparkSession, location: str) -> DataFrame:
    """The whole timeline history."""
    from gestar.sources.readers import read_snapshot

    return read_snapshot(spark, _all_tables(spark, location)[3], "linha_tempo")


def history_dates(spark: SparkSession, location: str) -> DataFrame:
    """The snapshot dates of a build for each way of choosing them: ``modo`` and ``data_snapshot``.

    The explicit list is that of the snapshots for which home visits are known.
    """
    from gestar.plans.dates import MODES, history_dates as run

    known = read_source(spark, "visitas_acs_gestacao_historico", location).where("data_snapshot IS NOT NULL")
    explicit = known.select(F.lit("explicita").alias("modo"), "data_snapshot").distinct()
    rows = [(name, d) for name, mode in MODES.items() for d in run(mode)]
    return explicit.union(spark.createDataFrame(rows, "modo string, data_snapshot date"))


def build_history(spark: SparkSession, location: str) -> DataFrame:
    from gestar.plans.history import build_history as run
    from gestar.sources.storage import history_location

    return run(load_sources(spark, location), default_dates(), history_location(spark, location))


def read_history_snapshot(spark: SparkSession, location: str) -> DataFrame:
    """The cohort history at the quarter ends, plus one date the history does not hold."""
    from gestar.plans.dates import history_dates
    from gestar.sources.readers import read_snapshot

    _, dates, hist = _history(spark, location, ("gestacoes",))
    wanted = history_dates("explicit", dates=[d for d in dates if d.month in (3, 6, 9, 12)] + [date(2026, 3, 31)])
    return read_snapshot(spark, hist, "gestacoes", wanted)


def dashboard_indicators(spark: SparkSession, location: str) -> DataFrame:
    from gestar.operators.reports import dashboard_indicators as run

    return run(_all_tables(spark, location)[2])


def export_dashboard(spark: SparkSession, location: str) -> DataFrame:
    from gestar.operators.reports import dashboard_indicators as run
    from gestar.sources.sinks import export_dashboard as export

    _, _, timeline, hist = _all_tables(spark, location)
    return export(run(timeline), f"{hist}/dashboard")


def export_history_table(spark: SparkSession, location: str) -> DataFrame:
    from gestar.sources import schemas
    from gestar.sources.readers import read_snapshot
    from gestar.sources.sinks import export_table

    hist = _all_tables(spark, location)[3]
    export_table(read_snapshot(spark, hist, "gestacoes"), f"{hist}/exportacao_gestacoes")
    return spark.read.schema(schemas.struct(schemas.COHORT)).json(f"{hist}/exportacao_gestacoes")


def phase_counts(spark: SparkSession, location: str) -> DataFrame:
    from gestar.operators.reports import phase_counts as run

    return run(_whole(spark, location, "gestacoes"))


def visit_adequacy(spark: SparkSession, location: str) -> DataFrame:
    from gestar.operators.reports import visit_adequacy as run

    return run(_all_tables(spark, location)[2])


def visit_coverage(spark: SparkSession, location: str) -> DataFrame:
    from gestar.operators.reports import visit_coverage as run

    _, visits, timeline, _ = _all_tables(spark, location)
    return run(timeline, visits)


def list_snapshots(spark: SparkSession, location: str) -> DataFrame:
    from gestar.operators.reports import list_snapshots as run

    return run(_whole(spark, location, "gestacoes"))


def snapshot_consistency(spark: SparkSession, location: str) -> DataFrame:
    from gestar.operators.reports import snapshot_consistency as run
    from gestar.sources.readers import read_snapshot

    *_, hist = _all_tables(spark, location)
    return run(*[read_snapshot(spark, hist, table) for table in ("gestacoes", "atendimentos", "linha_tempo")])


def care_alerts(spark: SparkSession, location: str) -> DataFrame:
    """Worklist: every ongoing pregnancy that needs action, and since when."""
    from gestar.operators.monitoring import care_alerts as run

    return run(_timeline(spark, location))


def unit_scorecard(spark: SparkSession, location: str) -> DataFrame:
    """Prenatal care compared between clinics, programme areas and the network."""
    from gestar.operators.monitoring import unit_scorecard as run

    return run(_timeline(spark, location))


def cohort_flow(spark: SparkSession, location: str) -> DataFrame:
    """How patients enter, move through and leave care from one snapshot to the next."""
    from gestar.operators.monitoring import cohort_flow as run

    return run(_whole(spark, location, "gestacoes"))


def pregnancy_conditions(spark: SparkSession, location: str) -> DataFrame:
    """Known conditions of each ongoing pregnancy by code family."""
    from gestar.operators.monitoring import pregnancy_conditions as run

    return run(_cohort(spark, location)[3], condition_history(spark, location))


def pregnancy_drugs(spark: SparkSession, location: str) -> DataFrame:
    """Monitored drugs prescribed in each ongoing pregnancy."""
    from gestar.operators.monitoring import pregnancy_drugs as run

    return run(_cohort_and_visits(spark, location)[4])


def postpartum_followup(spark: SparkSession, location: str) -> DataFrame:
    """Care that each puerperal patient has had since the pregnancy ended."""
    from gestar.operators import visits as V
    from gestar.operators.monitoring import postpartum_followup as run

    src, dates, _, cohort = _cohort(spark, location)
    return run(cohort, V.visits_near(src.encounters, dates), condition_history(spark, location))


def update_history(spark: SparkSession, location: str, arrival: date = date(2025, 10, 1)) -> DataFrame:
    """What the three history tables gain and lose when the encounters dated from ``arrival`` on come in."""
    from dataclasses import replace

    from gestar.plans.updates import update_history as run
    from gestar.sources.storage import history_location

    src, hist = load_sources(spark, location), f"{history_location(spark, location)}-atualizado"
    known = src.encounters.where(F.col("entrada_data").isNull() | (F.col("entrada_data") < F.lit(arrival)))
    run(replace(src, encounters=known), default_dates(), hist)
    return run(src, default_dates(), hist)


def source_audit(spark: SparkSession, location: str) -> DataFrame:
    """Checks of dates and links in the source tables; failing rows go to a quarantine table beside the history."""
    from gestar.operators.audit import source_audit as run
    from gestar.sources.storage import history_location

    return run(load_sources(spark, location), f"{history_location(spark, location)}/quarentena")


def pregnancy_register(spark: SparkSession, location: str) -> DataFrame:
    """One lasting record per pregnancy over all years."""
    from gestar.operators.register import pregnancy_register as run

    return run(read_source(spark, "episodio_assistencial", location), read_source(spark, "paciente", location))


def lasting_pregnancy_ids(spark: SparkSession, location: str) -> DataFrame:
    """The id under which each row of the cohort history can be followed over all dates."""
    from gestar.operators import register as R

    src, _, _, cohort = _cohort(spark, location)
    return R.lasting_pregnancy_ids(cohort, R.event_runs(src.encounters, src.patients))


def link_patient_records(spark: SparkSession, location: str) -> DataFrame:
    """Identifiers of patient records and referral requests, grouped by person."""
    from gestar.operators.identity import link_patient_records as run
    from gestar.sources.storage import history_location

    return run(read_source(spark, "paciente", location), read_source(spark, "solicitacoes", location),
               f"{history_location(spark, location)}/vinculos")


def time_to_first_care(spark: SparkSession, location: str) -> DataFrame:
    """How soon pregnancies get their first visit and first aspirin, by programme area."""
    from gestar.operators.waiting_times import time_to_first_care as run

    return run(*[read_source(spark, table, location) for table in ("episodio_assistencial", "paciente", "estabelecimento")])


def history_summaries(spark: SparkSession, location: str) -> DataFrame:
    """Store a small summary per date and area, and answer for each year from the stored summaries."""
    from gestar.operators import summaries as S
    from gestar.sources.storage import history_location

    stored = f"{history_location(spark, location)}/resumos"
    S.write_summaries(_timeline(spark, location), stored)
    return S.yearly_summary(S.read_summaries(spark, stored))


def care_calendar(spark: SparkSession, location: str) -> DataFrame:
    """Due weeks that each ongoing pregnancy has kept and missed, and its extra visits."""
    from gestar.operators.care_calendar import care_calendar as run

    return run(*_cohort_and_visits(spark, location)[3:])


def clinic_shifts(spark: SparkSession, location: str) -> DataFrame:
    """When a clinic's prenatal care changed level for good, and by how much."""
    from gestar.operators.shifts import clinic_shifts as run

    return run(unit_scorecard(spark, location))


def research_extract(spark: SparkSession, location: str) -> DataFrame:
    """Timeline rows for researchers, without identifiers and without groups of few patients."""
    from gestar.operators import research as R
    from gestar.sources.storage import history_location

    stored = f"{history_location(spark, location)}/pesquisa"
    R.write_research_extract(_timeline(spark, location), stored)
    return R.read_research_extract(spark, stored)


def timeline_as_known(spark: SparkSession, location: str) -> DataFrame:
    """Ongoing pregnancies and their conditions on each date, from what had been recorded by then."""
    from gestar.operators.as_known import timeline_as_known as run

    return run(read_source(spark, "episodio_assistencial", location), read_source(spark, "paciente", location), default_dates())


def _encounter_files(spark: SparkSession, location: str) -> tuple[str, str | None]:
    """A stream reads folders: that of the part files, or that of the single file, by its name."""
    from gestar.sources.readers import table_path
    from gestar.sources.storage import is_folder

    path = table_path(spark, location, "episodio_assistencial")
    return (path, None) if is_folder(spark, path) else tuple(path.rsplit("/", 1))


def stream_condition_history(spark: SparkSession, location: str) -> DataFrame:
    """Run the condition stream over the encounter files of ``location`` and return the table."""
    from gestar.sources.storage import history_location
    from gestar.streaming.conditions import read_condition_table, start_condition_stream

    hist = history_location(spark, location)
    folder, glob = _encounter_files(spark, location)
    start_condition_stream(spark, folder, f"{hist}/condicoes", f"{hist}/_checkpoint_condicoes", file_glob=glob).awaitTermination()
    return read_condition_table(spark, f"{hist}/condicoes")


def pressure_alerts(spark: SparkSession, location: str) -> DataFrame:
    """Run the alert stream over the encounter files of ``location`` and return the alerts that stand."""
    from gestar.sources.storage import history_location
    from gestar.streaming.pressure import read_pressure_alerts, start_pressure_alerts

    hist = history_location(spark, location)
    folder, glob = _encounter_files(spark, location)
    start_pressure_alerts(spark, folder, f"{hist}/pressao", f"{hist}/_checkpoint_pressao", file_glob=glob).awaitTermination()
    return read_pressure_alerts(spark, f"{hist}/pressao")
