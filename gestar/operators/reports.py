"""Reports over the history tables: dashboard indicators, counts and consistency checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gestar.operators.pregnancies import PHASE_GESTATION, PHASE_PUERPERIUM
from gestar.rules import DEFAULT_RULES, Rules


def percent(part: Column, whole: Column, digits: int = 2) -> Column:
    """``round(100 * part / whole, digits)`` half-up, exact for non-negative counts; NULL on 0."""
    scale = 10 ** digits
    return F.when(
        whole > 0, F.floor((F.lit(200 * scale) * part + whole) / (F.lit(2) * whole)) / F.lit(float(scale))
    )


def dashboard_indicators(timeline: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per snapshot, eight counts and seven percentages of ongoing pregnancies.

    The flag that makes a hypertensive patient "medicated" is ``rules.medicated_htn_flag``.
    """
    g = F.col("fase_atual") == PHASE_GESTATION
    htn = g & (F.col("hipertensao_total") == 1)
    dm = g & (F.col("diabetes_total") == 1)
    agg = timeline.groupBy("data_snapshot").agg(
        F.count_if(g).alias("total_gestantes_ativas"),
        F.count_if(g & (F.col("prescricao_acido_folico") == "sim")).alias("gestantes_acido_folico"),
        F.count_if(g & (F.col("prescricao_carbonato_calcio") == "sim")).alias("gestantes_carbonato_calcio"),
        F.count_if(htn).alias("gestantes_hipertensao"),
        F.count_if(dm).alias("gestantes_diabetes"),
        F.count_if(g & (F.col("sifilis") == 1)).alias("gestantes_sifilis"),
        F.count_if(htn & (F.col(rules.medicated_htn_flag) == 1)).alias("hipertensas_com_medicacao"),
        F.count_if(dm & (F.col("tem_antidiabetico") == 1)).alias("diabeticas_com_medicacao"),
    )
    t = F.col("total_gestantes_ativas")
    return agg.select(
        "data_snapshot",
        *[F.col(c).cast("long").alias(c) for c in (
            "total_gestantes_ativas", "gestantes_acido_folico", "gestantes_carbonato_calcio", "gestantes_hipertensao",
            "gestantes_diabetes", "gestantes_sifilis", "hipertensas_com_medicacao", "diabeticas_com_medicacao")],
        percent(F.col("gestantes_acido_folico"), t).alias("perc_acido_folico"),
        percent(F.col("gestantes_carbonato_calcio"), t).alias("perc_carbonato_calcio"),
        percent(F.col("gestantes_hipertensao"), t).alias("perc_hipertensao"),
        percent(F.col("gestantes_diabetes"), t).alias("perc_diabetes"),
        percent(F.col("gestantes_sifilis"), t).alias("perc_sifilis"),
        percent(F.col("hipertensas_com_medicacao"), F.col("gestantes_hipertensao")).alias("perc_hipertensas_medicadas"),
        percent(F.col("diabeticas_com_medicacao"), F.col("gestantes_diabetes")).alias("perc_diabeticas_medicadas"),
    )


def phase_counts(history: DataFrame) -> DataFrame:
    """Per snapshot: rows, pregnant and puerperal, newest first."""
    return history.groupBy("data_snapshot").agg(
        F.count(F.lit(1)).cast("long").alias("total"),
        F.count_if(F.col("fase_atual") == PHASE_GESTATION).cast("long").alias("gestantes"),
        F.count_if(F.col("fase_atual") == PHASE_PUERPERIUM).cast("long").alias("puerperas"),
    ).orderBy(F.col("data_snapshot").desc())


def visit_adequacy(timeline: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per snapshot: ongoing pregnancies, those with six or more visits, and their share."""
    g = F.col("fase_atual") == PHASE_GESTATION
    agg = timeline.groupBy("data_snapshot").agg(
        F.count_if(g).cast("long").alias("ativas"),
        F.count_if(g & (F.col("total_consultas_prenatal") >= rules.visits_adequate)).cast("long").alias("com_6_ou_mais"),
    )
    return agg.withColumn("percentual", percent(F.col("com_6_ou_mais"), F.col("ativas")))


def visit_coverage(timeline: DataFrame, visits: DataFrame) -> DataFrame:
    """Per timeline snapshot: distinct pregnancies, and those with a visit on the same snapshot."""
    keys = ["data_snapshot", "id_gestacao"]
    seen = visits.select(*keys).distinct().withColumn("_v", F.lit(1))
    j = timeline.select(*keys).distinct().join(seen, keys, "left")
    return j.groupBy("data_snapshot").agg(
        F.count_distinct("id_gestacao").cast("long").alias("gestacoes"),
        F.count_distinct(F.when(F.col("_v") == 1, F.col("id_gestacao"))).cast("long").alias("gestacoes_com_consulta"),
    )


def list_snapshots(history: DataFrame) -> DataFrame:
    """Distinct snapshot dates, newest first."""
    return history.select("data_snapshot").distinct().orderBy(F.col("data_snapshot").desc())


def snapshot_consistency(cohort: DataFrame, visits: DataFrame, timeline: DataFrame) -> DataFrame:
    """Dates present in at least one but fewer than three history tables, with their names."""
    tagged = (
        cohort.select("data_snapshot").distinct().withColumn("tabela", F.lit("gestacoes"))
        .unionByName(visits.select("data_snapshot").distinct().withColumn("tabela", F.lit("atendimentos")))
        .unionByName(timeline.select("data_snapshot").distinct().withColumn("tabela", F.lit("linha_tempo")))
    )
    agg = tagged.groupBy("data_snapshot").agg(
        F.count_distinct("tabela").cast("long").alias("n_tabelas"),
        F.array_join(F.array_sort(F.collect_set("tabela")), ", ").alias("tabelas"),
    )
    return agg.where(F.col("n_tabelas") < 3)
