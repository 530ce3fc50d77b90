"""Worklists and comparisons that care teams draw from the history tables.

Each function takes whole history tables (all dates they hold) or one cohort,
and answers a question of the people who run the programme: who needs action,
which clinics lag behind, how patients move through care, which conditions and
drugs a pregnancy has, and who is followed up after it ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gestar.functions import join_sorted_distinct, without_accents
from gestar.operators.features import K, pregnancies, windows
from gestar.operators.features.conditions import condition_flags
from gestar.operators.pregnancies import PHASE_GESTATION, PHASE_PUERPERIUM
from gestar.operators.reports import percent
from gestar.operators.temporal import interval_join
from gestar.rules import DEFAULT_RULES, Rules

OUTSIDE = "Fora"


def _alerts() -> dict[str, Column]:
    must_refer = F.array_contains(F.split("deve_encaminhar", "; "), "Sim")
    return {
        "sem_consulta": F.col("total_consultas_prenatal") == 0,
        "consulta_atrasada": F.col("mais_de_30_sem_atd") == "sim",
        "pa_grave": F.col("teve_pa_grave") == 1,
        "hipertensao_sem_diagnostico": F.col("provavel_hipertensa_sem_diagnostico") == 1,
        "medicamento_contraindicado": F.col("tem_anti_hipertensivo_contraindicado") == 1,
        "iniciar_aas": F.col("adequacao_aas_pe") == "Na janela e não prescrito - DEVE INICIAR PRESCRIÇÃO",
        "encaminhar": must_refer & ~F.col("houve_encaminhamento").eqNullSafe("Sim"),
    }


def care_alerts(timeline: DataFrame) -> DataFrame:
    """One row per pregnancy and alert that holds on a snapshot date.

    ``desde`` is the first date of the unbroken run of snapshots, ending at this one, on which
    the patient has had the alert. Runs are found per patient and alert over distinct dates, so
    the rows of a group never exceed the number of snapshots.
    """
    names = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in _alerts().items()]))
    rows = timeline.withColumn("_alertas", names).select(
        *K, "id_paciente", "area_programatica", "clinica_nome", "equipe_nome",
        F.size("_alertas").cast("long").alias("total_alertas"), F.explode("_alertas").alias("alerta"),
    )
    # Numbered snapshot dates: consecutive ones keep the same distance to a running count.
    dates = timeline.select("data_snapshot").distinct().withColumn(
        "_n", F.row_number().over(Window.orderBy("data_snapshot")))
    who = ["id_paciente", "alerta"]
    days = rows.select(*who, "data_snapshot").distinct().join(dates, "data_snapshot")
    run = F.col("_n") - F.row_number().over(Window.partitionBy(*who).orderBy("data_snapshot"))
    since = days.withColumn("_run", run).select(
        *who, "data_snapshot", F.min("data_snapshot").over(Window.partitionBy(*who, "_run")).alias("desde"))
    return rows.join(since, [*who, "data_snapshot"]).select(
        *K, "alerta", "id_paciente", "area_programatica", "clinica_nome", "equipe_nome", "total_alertas", "desde")


def unit_scorecard(timeline: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Care measures of ongoing pregnancies per clinic, per programme area and for the network.

    ``nivel`` tells a total from a group whose name is missing. ``posicao`` ranks the clinics of
    an area by their share of pregnancies with enough visits.
    """
    visits = F.col("total_consultas_prenatal")
    area, clinic = F.col("area_programatica"), F.col("clinica_nome")
    day = F.col("data_snapshot")
    n = F.count(F.lit(1))
    sets = timeline.where(F.col("fase_atual") == PHASE_GESTATION).groupingSets(
        [[day, area, clinic], [day, area], [day]], day, area, clinic)
    out = sets.agg(
        F.when(F.grouping("area_programatica") == 1, F.lit("rede"))
        .when(F.grouping("clinica_nome") == 1, F.lit("area")).otherwise(F.lit("clinica")).alias("nivel"),
        n.alias("gestantes"),
        F.avg(visits).alias("media_consultas"),
        percent(F.count_if(visits >= rules.visits_adequate), n).alias("perc_6_ou_mais"),
        percent(F.count_if(F.col("mais_de_30_sem_atd") == "sim"), n).alias("perc_atrasadas"),
        percent(F.count_if(visits == 0), n).alias("perc_sem_consulta"),
    )
    place = F.rank().over(Window.partitionBy("data_snapshot", "nivel", "area_programatica")
                          .orderBy(F.col("perc_6_ou_mais").desc()))
    return out.select(
        "data_snapshot", "nivel", "area_programatica", "clinica_nome", "gestantes", "media_consultas",
        "perc_6_ou_mais", "perc_atrasadas", "perc_sem_consulta",
        F.when(F.col("nivel") == "clinica", place.cast("long")).alias("posicao"))


def cohort_flow(cohort: DataFrame) -> DataFrame:
    """Patients by their state on a snapshot date and on the one before it.

    A patient in several pregnancies counts once, gestation before puerperium. The first date
    of the history has nothing before it and gives no row.
    """
    dates = cohort.select("data_snapshot").distinct()
    ordered = Window.orderBy("data_snapshot")
    dates = dates.select("data_snapshot", F.lead("data_snapshot").over(ordered).alias("_seguinte"),
                         F.lag("data_snapshot").over(ordered).alias("data_anterior"))
    pregnant = F.max(F.col("fase_atual") == PHASE_GESTATION)
    states = cohort.groupBy("data_snapshot", "id_paciente").agg(
        F.when(pregnant, F.lit(PHASE_GESTATION)).otherwise(F.lit(PHASE_PUERPERIUM)).alias("estado"))
    none = F.lit(None).cast("string")
    now = states.select("data_snapshot", "id_paciente", none.alias("antes"), F.col("estado").alias("agora"))
    before = states.join(dates, "data_snapshot").where(F.col("_seguinte").isNotNull()).select(
        F.col("_seguinte").alias("data_snapshot"), "id_paciente", F.col("estado").alias("antes"), none.alias("agora"))
    moves = now.unionByName(before).groupBy("data_snapshot", "id_paciente").agg(
        F.coalesce(F.max("antes"), F.lit(OUTSIDE)).alias("estado_anterior"),
        F.coalesce(F.max("agora"), F.lit(OUTSIDE)).alias("estado_atual"))
    counts = moves.groupBy("data_snapshot", "estado_anterior", "estado_atual").agg(
        F.count(F.lit(1)).alias("pacientes"))
    return counts.join(dates.where(F.col("data_anterior").isNotNull()), "data_snapshot").select(
        "data_snapshot", "estado_anterior", "estado_atual", "data_anterior", "pacientes")


# Code families of each condition, as patterns for the start of a code without dots.
CONDITION_FAMILIES = {
    "diabetes_previo": "E1[0-4]|O24[0-3]",
    "diabetes_gestacional": "O244",
    "diabetes_nao_especificado": "O249",
    "hipertensao_previa": "I1[0-5]|O10",
    "preeclampsia": "O11|O14",
    "hipertensao_nao_especificada": "O16",
    "hiv": "B2[0-4]|Z21",
    "sifilis": "A5[1-3]",
    "tuberculose": "A1[5-9]",
    "doenca_autoimune": "M32|D686",
    "reproducao_assistida": "Z31[2389]",
}


def pregnancy_conditions(cohort: DataFrame, conditions: DataFrame) -> DataFrame:
    """Known conditions of each ongoing pregnancy by code family, subcodes included.

    Codes are read in upper case without dots or white space. A patient's diagnoses are first
    reduced to one row per condition and day, which bounds what joins with its pregnancies.
    """
    code = F.upper(F.regexp_replace("cid", r"(?U)[\s.]+", ""))
    family = F.coalesce(*[F.when(F.col("cid").rlike(f"^(?:{pattern})"), F.lit(name))
                          for name, pattern in CONDITION_FAMILIES.items()])
    days = (
        conditions.where(F.col("id_paciente").isNotNull() & F.col("data_diagnostico").isNotNull())
        .withColumn("cid", code).withColumn("condicao", family).where(F.col("condicao").isNotNull())
        .groupBy("id_paciente", "condicao", "data_diagnostico").agg(F.collect_set("cid").alias("_cids"))
    )
    preg = pregnancies(cohort)
    day = F.col("data_diagnostico")
    found = preg.select(*K, "id_paciente", "data_inicio", "fim_janela").join(days, "id_paciente").where(
        day <= F.col("fim_janela"))
    return found.groupBy(*K, "condicao").agg(
        join_sorted_distinct(F.flatten(F.collect_set("_cids"))).alias("cids"),
        F.min(day).alias("primeira_data"), F.max(day).alias("ultima_data"),
        F.min(F.when(day >= F.col("data_inicio"), day)).alias("primeira_na_gestacao"))


def pregnancy_drugs(visits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each monitored drug prescribed in a pregnancy, with its class, its dates, the gestational
    week of first use and the list of all drugs of that class found there."""
    classes = {"seguro": rules.safe_antihypertensives, "contraindicado": rules.contraindicated_antihypertensives,
               "antidiabetico": rules.antidiabetics, "aas": (rules.aspirin_name,)}
    listed = [(kind, drug) for kind, drugs in classes.items() for drug in drugs]
    found = F.array_compact(F.array(*[
        F.when(F.col("_texto").contains(drug),
               F.struct(F.lit(i).alias("ordem"), F.lit(drug).alias("medicamento"), F.lit(kind).alias("classe")))
        for i, (kind, drug) in enumerate(listed)]))
    per_drug = (
        visits.where(F.col("prescricoes").isNotNull()).withColumn("_texto", without_accents("prescricoes"))
        .select(*K, "data_consulta", "ig_consulta", F.explode(found).alias("m"))
        .groupBy(*K, "m").agg(
            F.count(F.lit(1)).alias("n_consultas"), F.min("data_consulta").alias("primeira_data"),
            F.max("data_consulta").alias("ultima_data"), F.min("ig_consulta").alias("ig_primeira"))
        .select("*", "m.*")
    )
    together = F.array_sort(F.collect_list(F.struct("ordem", "medicamento")).over(Window.partitionBy(*K, "classe")))
    return per_drug.select(
        *K, "medicamento", "classe", "n_consultas", "primeira_data", "ultima_data", "ig_primeira",
        F.array_join(together["medicamento"], "; ").alias("lista_classe"))


def postpartum_followup(cohort: DataFrame, visits: DataFrame, conditions: DataFrame,
                        rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Care of each puerperal patient: visits since the pregnancy ended, the latest complete
    blood pressure among them, and whether hypertension or diabetes is known.

    ``visits`` are primary-care encounters. One dated on the day of the end belongs to the pregnancy.
    """
    preg = windows(cohort.where(F.col("fase_atual") == PHASE_PUERPERIUM))
    seen = visits.select("id_hci", "id_paciente", "entrada_data", "pressao_sistolica", "pressao_diastolica")
    joined = interval_join(
        preg.select(*K, "id_paciente", "data_inicio", "data_fim"), seen.where("id_paciente IS NOT NULL"),
        "id_paciente", F.col("data_inicio"), F.col("data_snapshot"), "entrada_data", rules.bucket_days)
    day = F.col("entrada_data")
    after = day > F.col("data_fim")
    measured = after & F.col("pressao_sistolica").isNotNull() & F.col("pressao_diastolica").isNotNull()
    counts = joined.groupBy(*K).agg(
        F.count_if(~after).alias("n_antes"), F.count_if(after).alias("n_depois"),
        F.min(F.when(after, day)).alias("data_primeira_consulta"),
        F.min(F.when(measured, F.struct((-F.unix_date(day)).alias("recente"), "id_hci", "pressao_sistolica",
                                        "pressao_diastolica", "entrada_data"))).alias("pa"))
    flags = condition_flags(preg, conditions).select(*K, "hipertensao_total", "diabetes_total")
    return preg.join(counts, K, "left").join(flags, K, "left").select(
        *K, "id_paciente", "equipe_nome", "clinica_nome", "tipo_desfecho", "data_inicio", "data_fim",
        F.datediff("data_snapshot", "data_fim").cast("long").alias("dias_pos_parto"),
        F.coalesce("n_antes", F.lit(0)).cast("long").alias("total_consultas_prenatal"),
        F.coalesce("n_depois", F.lit(0)).cast("long").alias("total_consultas_puerperio"),
        "data_primeira_consulta",
        F.datediff("data_primeira_consulta", "data_fim").cast("long").alias("dias_ate_primeira_consulta"),
        F.col("pa.pressao_sistolica").alias("ultima_pa_sistolica"),
        F.col("pa.pressao_diastolica").alias("ultima_pa_diastolica"), F.col("pa.entrada_data").alias("data_ultima_pa"),
        "hipertensao_total", "diabetes_total")
