"""Stage two: prenatal primary-care visits of each ongoing pregnancy.

Visits are SOAP encounters of the main vendor, by one of the listed
specialties, with at least one active diagnosis. Each visit inside
[start, END] of a pregnancy of the same patient is attached to it, with its
gestational week and trimester, the pregnancy's baseline weight (nearest the
start), modal height, baseline BMI, weight gain and BMI at the visit.

Encounter-level work (filters, code lists, prescription text) is array-local
and needs no shuffle. Pregnancies meet the days on which their patient has
visits or measurements, and only then the visits of those days, so a patient id
with a large share of all encounters joins as no more rows than there are days.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gestar.functions import round_half_up, sunday_weeks
from gestar.operators.pregnancies import PHASE_GESTATION
from gestar.operators.temporal import dated_near, day_join
from gestar.rules import DEFAULT_RULES, Rules

K = ["data_snapshot", "id_gestacao"]
BASELINES = ["peso_inicio", "altura_inicio", "imc_inicio", "classificacao_imc_inicio"]


def ongoing(cohort: DataFrame) -> DataFrame:
    """Pregnancies in gestation, with END = coalesce(data_fim_efetiva, data_snapshot)."""
    return cohort.where(F.col("fase_atual") == PHASE_GESTATION).withColumn(
        "fim_janela", F.coalesce(F.col("data_fim_efetiva"), F.col("data_snapshot"))
    )


def _soap_of_vendor(rules: Rules):
    return (F.col("subtipo") == F.lit(rules.visit_subtype)) & (
        F.lower(F.col("prontuario.fornecedor")) == F.lit(rules.visit_vendor)
    )


def _prescription_text() -> F.Column:
    names = F.array_compact(F.transform(F.col("prescricoes"), lambda p: p["nome"]))
    return F.when(F.size(names) > 0, F.array_join(names, ", "))


def primary_care_visits(encounters: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Primary-care encounters with every field a visit row needs (array-local, no shuffle)."""
    def is_active(c):
        return c["situacao"] == F.lit("ATIVO")

    active_ids = F.array_sort(
        F.array_compact(F.transform(F.filter(F.col("condicoes"), is_active), lambda c: c["id"]))
    )
    keep = (
        _soap_of_vendor(rules)
        & F.col("profissional_saude_responsavel.especialidade").isin(list(rules.visit_specialties))
        & F.exists(F.col("condicoes"), is_active)
    )
    return encounters.where(keep).select(
        "id_hci",
        F.col("paciente.id_paciente").alias("id_paciente"),
        "entrada_data",
        F.when(F.size(active_ids) > 0, F.array_join(active_ids, ", ")).alias("cid_string"),
        F.col("estabelecimento.nome").alias("estabelecimento"),
        F.col("profissional_saude_responsavel.nome").alias("profissional_nome"),
        F.col("profissional_saude_responsavel.especialidade").alias("profissional_categoria"),
        F.col("medidas.peso").alias("peso"),
        F.col("medidas.pressao_sistolica").alias("pressao_sistolica"),
        F.col("medidas.pressao_diastolica").alias("pressao_diastolica"),
        F.col("motivo_atendimento").alias("descricao_s"),
        F.col("desfecho_atendimento").alias("desfecho"),
        _prescription_text().alias("prescricoes"),
    )


def primary_care_encounters(encounters: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """SOAP encounters of the main vendor, listed specialty, with an active diagnosis;
    ``cid_string`` lists the active codes sorted, duplicates kept."""
    return primary_care_visits(encounters, rules).select("id_hci", "id_paciente", "entrada_data", "cid_string")


def encounter_prescriptions(encounters: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Prescription names of each SOAP encounter of the main vendor, in list order."""
    return encounters.where(_soap_of_vendor(rules)).select("id_hci", _prescription_text().alias("prescricoes"))


def assign_visits(cohort: DataFrame, visits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Attach each visit dated in [start, END] to every ongoing pregnancy of the patient.

    ``numero_consulta`` numbers a pregnancy's visits by date (ties by ``id_hci``): those of the
    days before are counted before the visits join, and only one day's visits are sorted together.
    Visits carry the baselines of ``baseline_bmi`` that ``cohort`` holds.
    """
    known = [c for c in BASELINES if c in cohort.columns]
    preg = ongoing(cohort).select(*K, "id_paciente", "data_inicio", "fim_janela", "fase_atual", *known)
    v = visits.where(F.col("id_paciente").isNotNull() & F.col("entrada_data").isNotNull())
    day = ["id_paciente", "entrada_data"]
    days = day_join(preg, v.groupBy(*day).agg(F.count(F.lit(1)).alias("_n")), "id_paciente",
                    F.col("data_inicio"), F.col("fim_janela"), "entrada_data")
    earlier = Window.partitionBy(*K, "id_paciente").orderBy("entrada_data").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_antes", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    v = v.withColumn("_no_dia", F.row_number().over(Window.partitionBy(*day).orderBy("id_hci")))
    joined = days.join(v, day, "inner").withColumn(
        "numero_consulta", (F.col("_antes") + F.col("_no_dia")).cast("long")).drop("_antes", "_no_dia")
    weeks = sunday_weeks("data_inicio", "entrada_data")
    return (
        joined.withColumn("data_consulta", F.col("entrada_data"))
        .withColumn("ig_consulta", weeks)
        .withColumn(
            "trimestre_consulta",
            F.when(weeks <= 13, F.lit(1)).when(weeks <= 27, F.lit(2)).otherwise(F.lit(3)).cast("long"),
        )
    )


def baseline_weight(cohort: DataFrame, encounters: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Recorded weight nearest the start within [start-180, start+84], from any encounter;
    ties go to the earlier date, then the smallest ``id_hci``."""
    daily = (
        encounters.where(F.col("medidas.peso").isNotNull() & F.col("paciente.id_paciente").isNotNull())
        .select(
            F.col("paciente.id_paciente").alias("id_paciente"),
            "entrada_data",
            F.struct("id_hci", F.col("medidas.peso").alias("peso")).alias("w"),
        )
        .groupBy("id_paciente", "entrada_data")
        .agg(F.min("w").alias("w"))
    )
    preg = ongoing(cohort).select(*K, "id_paciente", "data_inicio")
    joined = day_join(
        preg, daily, "id_paciente",
        F.date_sub("data_inicio", rules.weight_before_days), F.date_add("data_inicio", rules.weight_after_days),
        "entrada_data",
    )
    dist = F.abs(F.datediff("entrada_data", "data_inicio"))
    best = joined.groupBy(*K, "id_paciente").agg(F.min(F.struct(dist.alias("d"), "entrada_data", "w")).alias("b"))
    return best.select(
        *K, F.col("b.w.peso").alias("peso_inicio"), F.col("b.entrada_data").alias("data_peso_inicio")
    )


def modal_height(cohort: DataFrame, encounters: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Most frequent height in [start-365, END]; without one there, over all history.

    Ties go to the higher all-time count, then the lower height. Heights are counted per
    (patient, height, day) before they join.
    """
    heights = encounters.where(
        F.col("medidas.altura").isNotNull() & F.col("paciente.id_paciente").isNotNull()
    ).select(F.col("paciente.id_paciente").alias("id_paciente"), F.col("medidas.altura").alias("altura"),
             "entrada_data")
    per_day = heights.groupBy("id_paciente", "altura", "entrada_data").agg(F.count(F.lit(1)).alias("n"))
    per_day = per_day.repartition("id_paciente").withColumn(
        "n_all", F.sum("n").over(Window.partitionBy("id_paciente", "altura")))
    history = per_day.groupBy("id_paciente").agg(
        F.max(F.struct("n_all", (-F.col("altura")).alias("neg"))).alias("b")
    ).select("id_paciente", (-F.col("b.neg")).alias("altura_historico"))
    preg = ongoing(cohort).select(*K, "id_paciente", "data_inicio", "fim_janela").join(history, "id_paciente")
    key = [*K, "id_paciente", "altura_historico"]
    counted = day_join(
        preg, per_day, "id_paciente", F.date_sub("data_inicio", rules.height_lookback_days), F.col("fim_janela"),
        "entrada_data", how="left",
    ).groupBy(*key, "altura", "n_all").agg(F.sum("n").alias("n_win"))
    best = F.max(F.when(F.col("altura").isNotNull(), F.struct("n_win", "n_all", (-F.col("altura")).alias("neg"))))
    return counted.groupBy(*key).agg(best.alias("b")).select(
        *K, F.coalesce(-F.col("b.neg"), F.col("altura_historico")).alias("altura_cm"))


def _bmi(kg: F.Column, metres: F.Column) -> F.Column:
    usable = metres.isNotNull() & (metres != 0) & kg.isNotNull()
    return F.when(usable, round_half_up(F.try_divide(kg, metres * metres), 1))


def bmi_class(bmi: F.Column) -> F.Column:
    return (
        F.when(bmi.isNull(), F.lit(None).cast("string"))
        .when(bmi < 18, F.lit("Baixo peso"))
        .when(bmi < 25, F.lit("Eutrófico"))
        .when(bmi < 30, F.lit("Sobrepeso"))
        .otherwise(F.lit("Obesidade"))
    )


def baseline_bmi(weight: DataFrame, height: DataFrame) -> DataFrame:
    """Baseline BMI rounded half-up to 1 decimal and its class; needs both a weight and a
    height (no height drops the weight too). A zero height gives NULL BMI and class."""
    j = weight.join(height, K, "inner").withColumn("altura_inicio", F.col("altura_cm") / F.lit(100.0))
    imc = _bmi(F.col("peso_inicio"), F.col("altura_inicio"))
    return j.select(*K, "peso_inicio", "altura_inicio", imc.alias("imc_inicio"), bmi_class(imc).alias("classificacao_imc_inicio"))


def visit_progress(assigned: DataFrame) -> DataFrame:
    """Weight gain over the baseline (unrounded) of each numbered visit, and BMI at the visit with
    the baseline height, rounded half-up to 1 decimal."""
    return assigned.withColumn("ganho_peso_acumulado", F.col("peso") - F.col("peso_inicio")).withColumn(
        "imc_consulta", _bmi(F.col("peso"), F.col("altura_inicio"))
    )


VISIT_COLUMNS = [
    "data_snapshot", "id_gestacao", "id_paciente", "data_consulta", "numero_consulta", "ig_consulta",
    "trimestre_consulta", "fase_atual", "peso_inicio", "altura_inicio", "imc_inicio",
    "classificacao_imc_inicio", "peso", "imc_consulta", "ganho_peso_acumulado", "pressao_sistolica",
    "pressao_diastolica", "descricao_s", "cid_string", "desfecho", "prescricoes", "estabelecimento",
    "profissional_nome", "profissional_categoria",
]


def visits_near(encounters: DataFrame, dates: Sequence[date] | None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Primary-care encounters that a pregnancy ongoing on one of ``dates`` can have."""
    return primary_care_visits(dated_near(encounters, "entrada_data", dates, rules.start_lookback_days), rules)


def weighings_near(encounters: DataFrame, dates: Sequence[date] | None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Encounters near enough to the start of such a pregnancy to give its baseline weight."""
    return dated_near(encounters, "entrada_data", dates, rules.start_lookback_days + rules.weight_before_days,
                      rules.weight_after_days)


def visit_baselines(cohort: DataFrame, encounters: DataFrame, rules: Rules = DEFAULT_RULES,
                    dates: Sequence[date] | None = None) -> DataFrame:
    """Baseline weight, height and BMI. ``dates``, the snapshot dates of ``cohort``, bound what is
    read for the weight; the height may come from any time."""
    weight = baseline_weight(cohort, weighings_near(encounters, dates, rules), rules)
    return baseline_bmi(weight, modal_height(cohort, encounters, rules))


def measured_visits(cohort: DataFrame, encounters: DataFrame, rules: Rules = DEFAULT_RULES,
                    dates: Sequence[date] | None = None) -> DataFrame:
    """Every assigned visit with its pregnancy's baselines and its progress.

    Baselines join the pregnancies, not their visits, whose long texts would have to be moved for it."""
    known = cohort.join(visit_baselines(cohort, encounters, rules, dates), K, "left")
    return visit_progress(assign_visits(known, visits_near(encounters, dates, rules), rules))


def visit_snapshot(cohort: DataFrame, encounters: DataFrame, rules: Rules = DEFAULT_RULES,
                   dates: Sequence[date] | None = None) -> DataFrame:
    """Prenatal visits of every ongoing pregnancy with baselines: the 24-column table.

    ``dates``, the snapshot dates of ``cohort``, bound the encounters that are read."""
    return measured_visits(cohort, encounters, rules, dates).select(*VISIT_COLUMNS)
