"""Stage three: the 114-column timeline of each ongoing pregnancy per snapshot date.

``Features`` builds every feature frame from the cohort, the visits and the
side tables; the timeline is a chain of left joins on
(data_snapshot, id_gestacao) over frames that are each one row per
pregnancy. Every join of a stage keeps a sort buffer in each running task, so
related features are joined and stored first, a few at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gestar.functions import sunday_weeks
from gestar.operators.features import K, pregnancies
from gestar.operators.features import care, conditions, deliveries, patients, referrals, risk
from gestar.operators.features import visit_features as vf
from gestar.operators.temporal import dated_near
from gestar.rules import DEFAULT_RULES, Rules
from gestar.sources import schemas
from gestar.sources.readers import Sources
from gestar.sources.storage import checkpointed


class Features:
    """All stage-three feature frames of one cohort, each keyed by (data_snapshot, id_gestacao).

    ``dates``, the snapshot dates of the cohort, bound the encounters that are read. A single
    feature is one plan; ``cut`` stores the steps of ``wide``, which joins them all.
    """

    def __init__(self, cohort: DataFrame, visits: DataFrame, sources: Sources, rules: Rules = DEFAULT_RULES,
                 as_of: Column | None = None, dates: Sequence[date] | None = None,
                 cut: Callable[[DataFrame], DataFrame] = checkpointed):
        self.cohort = cohort
        self.visits = visits
        self.src = sources
        self.rules = rules
        self.as_of = as_of
        self.dates = dates
        self.cut = cut

    @cached_property
    def preg(self) -> DataFrame:
        return pregnancies(self.cohort)

    @cached_property
    def agg(self) -> DataFrame:
        return vf.visit_aggregates(self.visits, self.rules)

    @cached_property
    def profile(self) -> DataFrame:
        return patients.pregnancy_profile(self.preg, self.src.patients)

    @cached_property
    def conditions(self) -> DataFrame:
        return conditions.condition_history(self.src.encounters)

    @cached_property
    def flags(self) -> DataFrame:
        return conditions.condition_flags(self.preg, self.conditions)

    @cached_property
    def categories(self) -> DataFrame:
        near = dated_near(self.src.encounters, "entrada_data", self.dates, self.rules.start_lookback_days)
        return conditions.risk_categories(self.preg, near, self.src.risk_codes, self.rules)

    @cached_property
    def category_flags(self) -> DataFrame:
        return conditions.category_flags(self.preg, self.categories, self.rules)

    @cached_property
    def recency(self) -> DataFrame:
        return vf.visit_recency(self.preg, self.agg, self.rules)

    @cached_property
    def supplements(self) -> DataFrame:
        return vf.supplement_flags(self.preg, self.agg)

    @cached_property
    def peak(self) -> DataFrame:
        return vf.peak_bp(self.agg)

    @cached_property
    def control(self) -> DataFrame:
        return vf.bp_control(self.agg)

    @cached_property
    def last(self) -> DataFrame:
        return vf.last_bp(self.agg)

    @cached_property
    def drug_flags(self) -> DataFrame:
        return vf.antihypertensive_flags(self.agg, self.rules)

    @cached_property
    def safety(self) -> DataFrame:
        return vf.antihypertensive_safety(self.drug_flags, self.rules)

    @cached_property
    def antidiabetics(self) -> DataFrame:
        return vf.antidiabetics(self.preg, self.agg)

    @cached_property
    def aspirin(self) -> DataFrame:
        return vf.aspirin_prescriptions(self.agg)

    @cached_property
    def obesity(self) -> DataFrame:
        return vf.obesity(self.preg, self.visits.select(*K, "imc_inicio"))

    @cached_property
    def home_visits(self) -> DataFrame:
        return care.home_visit_summary(self.preg, self.src.home_visits)

    @cached_property
    def forms(self) -> DataFrame:
        return care.prenatal_form_markers(self.preg, self.profile, self.src.bridge, self.src.forms, self.rules)

    @cached_property
    def devices(self) -> DataFrame:
        return care.bp_device_dispensing(self.preg, self.profile, self.src.stock, self.rules)

    @cached_property
    def emergency(self) -> DataFrame:
        return care.last_emergency_visit(self.preg, self.src.emergencies)

    @cached_property
    def sisreg(self) -> DataFrame:
        return referrals.htn_referral_sisreg(self.preg, self.profile, self.src.referrals, self.rules)

    @cached_property
    def ser(self) -> DataFrame:
        return referrals.htn_referral_ser(self.preg, self.profile, self.src.referrals, self.as_of, self.rules)

    @cached_property
    def referral_summary(self) -> DataFrame:
        return referrals.htn_referral_summary(self.sisreg, self.ser)

    @cached_property
    def referral_details(self) -> DataFrame:
        return referrals.referral_details(self.preg, self.src.referrals)

    @cached_property
    def deliveries(self) -> DataFrame:
        near = dated_near(self.src.encounters, "entrada_data", self.dates, self.rules.start_lookback_days,
                          self.rules.due_days + self.rules.delivery_tolerance_days)
        return deliveries.delivery_events(near, self.rules)

    @cached_property
    def delivery(self) -> DataFrame:
        return deliveries.nearest_delivery(self.preg, self.deliveries, self.rules)

    @cached_property
    def team_change(self) -> DataFrame:
        return patients.team_change(self.preg, self.src.patients)

    @cached_property
    def unit_counts(self) -> DataFrame:
        return patients.unit_visit_counts(self.preg, self.profile, self.visits)

    @cached_property
    def main_unit(self) -> DataFrame:
        return patients.main_care_unit(self.unit_counts)

    @cached_property
    def registration(self) -> DataFrame:
        return patients.registration_unit(self.preg, self.profile, self.src.registrations, self.unit_counts)

    @cached_property
    def cards(self) -> DataFrame:
        return patients.health_card_list(self.src.patients)

    @cached_property
    def area(self) -> DataFrame:
        return patients.facility_area(self.src.facilities)

    @cached_property
    def wide(self) -> DataFrame:
        """The per-pregnancy feature table (see ``feature_table``)."""
        return feature_table(self)

    @cached_property
    def risk_inputs(self) -> DataFrame:
        """What the risk features need of ``wide``: nothing else is worked out or stored."""
        self.profile = self.cut(self.profile)
        reported = self.cut(
            self.profile.select(*K, "idade_atual")
            .join(self.forms, K, "left")
            .join(self.devices, K, "left")
            .join(self.referral_summary, K, "left")
        )
        return diagnosed_pregnancies(self).join(reported, K, "left")


def diagnosed_pregnancies(f: Features) -> DataFrame:
    """The ongoing pregnancies with the features of their visits, conditions and risk categories."""
    p = f.preg.select(
        *K, "id_paciente", "numero_gestacao", "data_inicio", "data_fim", "data_fim_efetiva", "dpp", "fase_atual",
        "trimestre_atual_gestacao", "ig_atual_semanas", "equipe_nome", "clinica_nome",
    )
    diagnosed = vf.visit_features(p, f.agg, f.rules).join(f.flags, K, "left").join(f.categories, K, "left")
    return conditions.with_category_flags(diagnosed, f.rules).withColumnRenamed("gemelar_cat", "gravidez_gemelar_cat")


def feature_table(f: Features) -> DataFrame:
    """Every leaf feature joined once onto the ongoing pregnancies: one row per pregnancy.

    Each joined frame is already one row per (data_snapshot, id_gestacao) (or
    per patient), so this is a chain of key-to-key left joins; the risk
    features are then pure projections over it (``risk.with_risk``).
    """
    f.profile = f.cut(f.profile)  # six features need it
    f.unit_counts = f.cut(f.unit_counts)  # the registration needs it twice
    keys = f.preg.select(*K)
    people = f.cut(
        f.profile.drop("cns", *patients.WINDOW_COLUMNS)
        .join(f.cards.select("id_paciente", "cns_lista"), "id_paciente", "left")
        .join(f.area.withColumnRenamed("id_cnes", "_cnes"), F.col("id_cnes") == F.col("_cnes"), "left").drop("_cnes")
        .join(f.registration.select("data_snapshot", "id_paciente", "unidade_cadastro", "unidade_atendimento"),
              ["data_snapshot", "id_paciente"], "left")
        .drop("id_paciente")
        .join(f.team_change, K, "left")
    )
    cared = f.cut(
        f.home_visits
        .join(f.forms, K, "left")
        .join(f.devices, K, "left")
        .join(f.emergency, K, "left")
    )
    referred = f.cut(
        keys.join(f.referral_summary, K, "left")
        .join(f.referral_details, K, "left")
        .join(f.delivery, K, "left")
    )
    return diagnosed_pregnancies(f).join(people, K, "left").join(cared, K, "left").join(referred, K, "left")


def timeline_snapshot(cohort: DataFrame, visits: DataFrame, sources: Sources, rules: Rules = DEFAULT_RULES,
                      as_of: Column | None = None, dates: Sequence[date] | None = None,
                      cut: Callable[[DataFrame], DataFrame] = checkpointed) -> DataFrame:
    """One timeline row per pregnancy in gestation and snapshot date, 114 columns in order."""
    wide = risk.with_risk(Features(cohort, visits, sources, rules, as_of, dates, cut).wide, rules)
    gestation = F.col("fase_atual") == "Gestação"
    closed = F.col("fase_atual").isin("Encerrada", "Puerpério") & F.col("data_fim_efetiva").isNotNull()
    out = wide.withColumns(
        {
            "cns_string": F.col("cns_lista"),
            "idade_gestante": F.col("idade_atual"),
            "trimestre": F.col("trimestre_atual_gestacao"),
            "IG_atual_semanas": F.when(gestation, sunday_weeks("data_inicio", "data_snapshot")),
            "IG_final_semanas": F.when(closed, sunday_weeks("data_inicio", "data_fim_efetiva")),
            "data_primeiro_encaminhamento_has": F.to_date("data_primeiro_encaminhamento_has"),
            "deve_encaminhar": F.col("encaminhamento_alto_risco"),
            "cid_alto_risco": F.col("cids_risco"),
            "max_pressao_sistolica": F.col("maior_pa_sistolica"),
            "max_pressao_diastolica": F.col("maior_pa_diastolica"),
            "data_max_pa": F.col("data_maior_pa"),
            "dias_desde_ultima_visita_acs": F.col("dias_desde_ultima_visita"),
            "mudanca_equipe_durante_pn": F.coalesce(F.col("mudanca_equipe"), F.lit(0)).cast("long"),
        }
    )
    return out.select(*schemas.columns(schemas.TIMELINE))
