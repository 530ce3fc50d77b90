"""Features computed from the prenatal visits of each pregnancy.

``visit_aggregates`` reads the visits once and computes, per pregnancy,
everything the recency, supplement, blood-pressure, drug, aspirin and BMI
features need; the public operators are projections of it, and
``visit_features`` gives all of their columns from one join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gestar.functions import join_sorted_distinct, yes_no
from gestar.operators.features import K
from gestar.rules import DEFAULT_RULES, Rules


def _drug_flag_name(drug: str) -> str:
    return "tem_" + drug.lower()


def _reading(rules: Rules) -> dict[str, Column]:
    s, d = F.col("pressao_sistolica"), F.col("pressao_diastolica")
    complete = s.isNotNull() & d.isNotNull()
    return {
        "complete": complete,
        "raised": complete & ((s >= rules.bp_raised_sys) | (d >= rules.bp_raised_dia)),
        "severe": complete & ((s > rules.bp_severe_sys) | (d > rules.bp_severe_dia)),
        "controlled": complete & (s < rules.bp_raised_sys) & (d < rules.bp_raised_dia),
    }


def classify_bp(visits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every complete reading (both pressures present) with its raised, severe and controlled flags."""
    r = _reading(rules)
    return visits.where(r["complete"]).select(
        *K, "numero_consulta", "data_consulta", "pressao_sistolica", "pressao_diastolica",
        r["raised"].cast("long").alias("pa_alterada"),
        r["severe"].cast("long").alias("pa_grave"),
        r["controlled"].cast("long").alias("pa_controlada"),
    )


def _first_match(text: Column, names: tuple[str, ...]) -> Column:
    expr = F.when(text.contains(names[0]), F.lit(names[0]))
    for n in names[1:]:
        expr = expr.when(text.contains(n), F.lit(n))
    return expr


def visit_aggregates(visits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per pregnancy with visits: every visit-based feature in a single aggregate."""
    rx = F.col("prescricoes")
    up = F.upper(rx)
    low = F.lower(rx)
    r = _reading(rules)
    drugs = rules.safe_antihypertensives + rules.contraindicated_antihypertensives
    aspirin = up.contains(rules.aspirin_name)
    aggs = [
        F.count(F.lit(1)).alias("n_consultas"),
        F.max("data_consulta").alias("ultima_consulta"),
        F.max(low.rlike(rules.folic_pattern)).alias("folico"),
        F.max(low.rlike(rules.calcium_pattern)).alias("calcio"),
        F.max(F.when(r["complete"], F.struct("pressao_sistolica", "pressao_diastolica", "data_consulta"))).alias("pico"),
        F.count_if(r["complete"]).alias("n_medicoes"),
        F.count_if(r["raised"]).alias("n_alteradas"),
        F.max(F.when(r["complete"], r["severe"].cast("long"))).alias("grave"),
        F.count_if(r["controlled"]).alias("n_controladas"),
        F.max(F.when(r["complete"], F.struct(
            "numero_consulta", "pressao_sistolica", "pressao_diastolica", "data_consulta",
            r["controlled"].cast("long").alias("controlada"),
        ))).alias("ultima"),
        *[F.max(up.contains(d).cast("long")).alias(_drug_flag_name(d)) for d in drugs],
        F.count(rx).alias("n_com_prescricao"),
        F.max(F.when(rx.isNotNull(), _first_match(up, rules.antidiabetics).isNotNull().cast("long"))).alias("antidiab"),
        F.collect_set(_first_match(up, rules.antidiabetics)).alias("antidiab_lista"),
        F.max(aspirin.cast("long")).alias("aas"),
        F.min(F.when(aspirin, F.col("data_consulta"))).alias("aas_primeira"),
        F.max(F.when(aspirin, F.col("data_consulta"))).alias("aas_ultima"),
        F.max("imc_inicio").alias("imc_max"),
    ]
    return visits.groupBy(*K).agg(*aggs)


def _recency(rules: Rules) -> list[Column]:
    days = F.datediff("data_snapshot", "ultima_consulta").cast("long")
    return [
        F.coalesce(F.col("n_consultas"), F.lit(0)).cast("long").alias("total_consultas_prenatal"),
        days.alias("dias_desde_ultima_consulta"),
        yes_no(days >= rules.recency_days).alias("mais_de_30_sem_atd"),
    ]


def visit_recency(preg: DataFrame, agg: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Visit count (0 without visits), days since the last visit, and 'sim' at >= 30 days."""
    return preg.select(*K).join(agg, K, "left").select(*K, *_recency(rules))


def _supplements() -> list[Column]:
    return [yes_no(F.col("folico")).alias("prescricao_acido_folico"),
            yes_no(F.col("calcio")).alias("prescricao_carbonato_calcio")]


def supplement_flags(preg: DataFrame, agg: DataFrame) -> DataFrame:
    """Folic acid and calcium prescribed at any visit ('sim'/'não')."""
    return preg.select(*K).join(agg, K, "left").select(*K, *_supplements())


def _peak() -> list[Column]:
    return [
        F.col("pico.pressao_sistolica").alias("maior_pa_sistolica"),
        F.col("pico.pressao_diastolica").alias("maior_pa_diastolica"),
        F.col("pico.data_consulta").alias("data_maior_pa"),
    ]


def peak_bp(agg: DataFrame) -> DataFrame:
    """Highest complete reading: systolic, then diastolic, then the later date."""
    return agg.where(F.col("pico").isNotNull()).select(*K, *_peak())


def _percent(part: Column, whole: Column, digits: int) -> Column:
    """Exact half-up ``100 * part / whole`` for non-negative counts; NULL when ``whole`` is 0."""
    scale = 10 ** digits
    return F.when(
        whole > 0, F.floor((F.lit(200 * scale) * part + whole) / (F.lit(2) * whole)) / F.lit(float(scale))
    )


def _control() -> list[Column]:
    measured = F.col("n_medicoes") > 0
    return [
        F.when(measured, F.col("n_alteradas")).cast("long").alias("qtd_pas_alteradas"),
        F.col("grave").cast("long").alias("teve_pa_grave"),
        F.when(measured, F.col("n_medicoes")).cast("long").alias("total_medicoes_pa"),
        _percent(F.col("n_controladas"), F.col("n_medicoes"), 1).alias("percentual_pa_controlada"),
    ]


def bp_control(agg: DataFrame) -> DataFrame:
    """Raised count, any severe, total readings and percent controlled (1 decimal)."""
    return agg.where(F.col("n_medicoes") > 0).select(*K, *_control())


def _last() -> list[Column]:
    return [
        F.col("ultima.pressao_sistolica").alias("ultima_pa_sistolica"),
        F.col("ultima.pressao_diastolica").alias("ultima_pa_diastolica"),
        F.col("ultima.data_consulta").alias("data_ultima_pa"),
        F.col("ultima.controlada").alias("ultima_pa_controlada"),
    ]


def last_bp(agg: DataFrame) -> DataFrame:
    """The complete reading with the highest visit number, and whether it was controlled."""
    return agg.where(F.col("ultima").isNotNull()).select(*K, *_last())


def _drug_flags(rules: Rules) -> list[Column]:
    drugs = rules.safe_antihypertensives + rules.contraindicated_antihypertensives
    flags = [F.coalesce(F.col(_drug_flag_name(d)), F.lit(0)).cast("long") for d in drugs]
    return [*[f.alias(_drug_flag_name(d)) for f, d in zip(flags, drugs)],
            F.greatest(*flags).alias("tem_anti_hipertensivo")]


def antihypertensive_flags(agg: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One 0/1 flag per antihypertensive (upper-case substring of the prescriptions) and any."""
    return agg.select(*K, *_drug_flags(rules))


def _safety(rules: Rules) -> list[Column]:
    def first(names: tuple[str, ...]) -> Column:
        expr = F.when(F.col(_drug_flag_name(names[0])) == 1, F.lit(names[0]))
        for n in names[1:]:
            expr = expr.when(F.col(_drug_flag_name(n)) == 1, F.lit(n))
        return expr

    def any_of(names: tuple[str, ...]) -> Column:
        return F.greatest(*[F.col(_drug_flag_name(d)) for d in names])

    safe, bad = rules.safe_antihypertensives, rules.contraindicated_antihypertensives
    return [
        any_of(safe).alias("tem_anti_hipertensivo_seguro"),
        any_of(bad).alias("tem_anti_hipertensivo_contraindicado"),
        first(safe).alias("anti_hipertensivos_seguros"),
        first(bad).alias("anti_hipertensivos_contraindicados"),
    ]


def antihypertensive_safety(flags: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Safe and contraindicated classes, and the first flagged drug of each class."""
    return flags.select(*K, *_safety(rules))


def _antidiabetics() -> list[Column]:
    return [F.col("antidiab").cast("long").alias("tem_antidiabetico"),
            join_sorted_distinct(F.coalesce(F.col("antidiab_lista"), F.array())).alias("antidiabeticos_lista")]


def antidiabetics(preg: DataFrame, agg: DataFrame) -> DataFrame:
    """Any antidiabetic (NULL when no visit has prescriptions) and the sorted distinct first
    matches per visit."""
    return preg.select(*K).join(agg, K, "left").select(*K, *_antidiabetics())


def _aspirin() -> list[Column]:
    return [
        F.coalesce(F.col("aas"), F.lit(0)).cast("long").alias("tem_prescricao_aas"),
        F.col("aas_primeira").alias("data_primeira_prescricao_aas"),
        F.col("aas_ultima").alias("data_ultima_prescricao_aas"),
    ]


def aspirin_prescriptions(agg: DataFrame) -> DataFrame:
    """Aspirin prescribed at any visit, with the first and last such visit."""
    return agg.select(*K, *_aspirin())


def _obesity() -> list[Column]:
    return [F.col("imc_inicio"), F.coalesce((F.col("imc_inicio") >= 30).cast("long"), F.lit(0)).alias("obesidade")]


def obesity(preg: DataFrame, current: DataFrame) -> DataFrame:
    """Highest baseline BMI among the pregnancy's visits and a flag at >= 30 (default 0).

    ``current`` holds (data_snapshot, id_gestacao, imc_inicio) visit rows.
    """
    best = current.groupBy(*K).agg(F.max("imc_inicio").alias("imc_inicio"))
    return preg.select(*K).join(best, K, "left").select(*K, *_obesity())


def visit_features(preg: DataFrame, agg: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``preg`` with the columns of all operators above, as left joins of their results would give them.

    What a pregnancy without visits has as NULL is worked out before the join, what it has as a
    default after it."""
    visited = agg.select(
        *K, *_peak(), *_control(), *_last(), *_drug_flags(rules), *_aspirin(), F.col("imc_max").alias("imc_inicio"),
        "n_consultas", "ultima_consulta", "folico", "calcio", "antidiab", "antidiab_lista",
    )
    visited = visited.select("*", *_safety(rules))
    raw = ["n_consultas", "ultima_consulta", "folico", "calcio", "antidiab", "antidiab_lista", "imc_inicio"]
    ready = [c for c in visited.columns if c not in K + raw]
    return preg.join(visited, K, "left").select(
        *preg.columns, *ready, *_recency(rules), *_supplements(), *_antidiabetics(), *_obesity())
