"""Care-side features: home visits, prenatal forms, blood-pressure monitors, emergencies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gestar.functions import yes_no
from gestar.operators.features import K, with_person
from gestar.operators.temporal import asc, day_join, desc, top_per_group
from gestar.rules import DEFAULT_RULES, Rules


def home_visit_summary(preg: DataFrame, home_visits: DataFrame) -> DataFrame:
    """Community health worker visits of the same snapshot and pregnancy: count (repeats
    counted, 0 when none), last date and days since it."""
    agg = home_visits.groupBy(*K).agg(F.count(F.lit(1)).alias("n"), F.max("entrada_data").alias("ultima"))
    j = preg.select(*K).join(agg, K, "left")
    return j.select(
        *K,
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("total_visitas_acs"),
        F.col("ultima").alias("data_ultima_visita"),
        F.datediff("data_snapshot", "ultima").cast("long").alias("dias_desde_ultima_visita"),
    )


def prenatal_form_markers(preg: DataFrame, profile: DataFrame, bridge: DataFrame, forms: DataFrame,
                          rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Four 0/1 markers from prenatal forms linked cpf -> chart -> form, any date.

    Forms are reduced to one row of markers per chart before the cpf link, and to
    one row per cpf before meeting the cohort.
    """
    pre = "agraval_risco_prenatal_"
    marks = {
        "hist_pre_eclampsia": F.col(pre + "histo_obstet_anterior") == rules.form_pre_eclampsia,
        "gestacao_multipla_prenatal": F.col(pre + "gravidez_actual") == rules.form_multiple,
        "has_cronica_prenatal": F.col(pre + "gravidez_actual") == rules.form_hypertension,
        "nuliparidade_prenatal": F.col(pre + "histo_reprod") == rules.form_nulliparity,
    }
    links = bridge.where(F.col("patient_cpf").isNotNull() & (F.col("patient_cpf") != "")
                         & F.col("id_prontuario_global").isNotNull()).distinct()
    per_chart = (
        forms.where(F.col("id_prontuario_global").isNotNull())
        .groupBy("id_prontuario_global")
        .agg(*[F.max(c.cast("long")).alias(n) for n, c in marks.items()])
    )
    per_cpf = (
        links.join(per_chart, "id_prontuario_global", "inner")
        .groupBy(F.col("patient_cpf").alias("cpf"))
        .agg(*[F.max(n).alias(n) for n in marks])
    )
    j = with_person(preg, profile, ["data_inicio", "fim_janela"]).join(per_cpf, "cpf", "left")
    return j.select(*K, *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in marks])


def bp_device_dispensing(preg: DataFrame, profile: DataFrame, stock: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Blood-pressure monitors dispensed to the patient's cpf in [start, END]: flag, first
    date and number of rows (repeats included)."""
    daily = (
        stock.where(F.col("id_material").isin(list(rules.bp_device_materials))
                    & F.col("consumo_paciente_cpf").isNotNull() & (F.col("consumo_paciente_cpf") != ""))
        .select(F.col("consumo_paciente_cpf").alias("cpf"), F.to_date("data_hora_evento").alias("dia"))
        .groupBy("cpf", "dia").agg(F.count(F.lit(1)).alias("n"))
    )
    p = with_person(preg, profile, ["data_inicio", "fim_janela"]).where(F.col("cpf").isNotNull() & (F.col("cpf") != ""))
    j = day_join(p, daily, "cpf", F.col("data_inicio"), F.col("fim_janela"), "dia")
    agg = j.groupBy(*K).agg(F.min("dia").alias("primeira"), F.sum("n").alias("n"))
    out = preg.select(*K).join(agg, K, "left")
    return out.select(
        *K,
        F.when(F.col("n") > 0, F.lit(1)).otherwise(F.lit(0)).cast("long").alias("tem_aparelho_pa_dispensado"),
        F.col("primeira").alias("data_primeira_dispensacao_pa"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("qtd_dispensacoes_pa"),
    )


def last_emergency_visit(preg: DataFrame, emergencies: DataFrame) -> DataFrame:
    """Latest emergency visit of the same snapshot and pregnancy in [start, END_DUE]; ties by
    reason, then facility. ``Urg_Emrg`` says whether there was one."""
    p = preg.select(*K, "data_inicio", "fim_prevista")
    # Within one day the choice is by reason, then facility, so each day keeps one row
    # before the join; the window test depends on the day alone.
    daily = top_per_group(
        emergencies.select(*K, "data_consulta", "motivo_atendimento", "nome_estabelecimento")
        .where(F.col("data_consulta").isNotNull()),
        [*K, "data_consulta"], [asc("motivo_atendimento"), asc("nome_estabelecimento")],
    )
    j = p.join(daily, K, "inner").where(
        (F.col("data_consulta") >= F.col("data_inicio")) & (F.col("data_consulta") <= F.col("fim_prevista"))
    )
    best = top_per_group(j, K, [desc("data_consulta"), asc("motivo_atendimento"), asc("nome_estabelecimento")])
    out = preg.select(*K).join(best.select(*K, "data_consulta", "motivo_atendimento", "nome_estabelecimento"), K, "left")
    return out.select(
        *K,
        yes_no(F.col("data_consulta").isNotNull()).alias("Urg_Emrg"),
        F.col("data_consulta").alias("ue_data_consulta"),
        F.col("motivo_atendimento").alias("ue_motivo_atendimento"),
        F.col("nome_estabelecimento").alias("ue_nome_estabelecimento"),
    )
