"""A lasting record of each pregnancy over all years, and ids that stay the same on all snapshots.

A snapshot looks back 340 days and numbers the pregnancies it finds, so the same
pregnancy may start elsewhere or bear another number a month later. Here a
pregnancy is a patient's whole run of pregnancy diagnoses, split where two days
lie 60 or more days apart, and its id is made of the patient and the run's first
day. Any snapshot's start date is a day of exactly one run.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gestar.operators import pregnancies as P
from gestar.operators.temporal import first_match, interval_join
from gestar.operators.visits import primary_care_encounters
from gestar.rules import DEFAULT_RULES, Rules

#: Diagnoses and visits after this day don't count.
REFERENCE_DAY = date(2025, 12, 31)


def event_runs(encounters: DataFrame, patients: DataFrame, until: date = REFERENCE_DAY, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every day with a pregnancy diagnosis of a known patient and the first day of its run:
    ``id_paciente``, ``data_evento``, ``primeiro_evento`` and ``id_duradouro``."""
    days = P.start_conditions(encounters, rules).where(F.col("data_evento") <= F.lit(until)).select("id_paciente", "data_evento").distinct()
    by_day = Window.partitionBy("id_paciente").orderBy("data_evento")
    gap = F.datediff("data_evento", F.lag("data_evento").over(by_day))
    opens = F.when(gap.isNull() | (gap >= rules.session_gap_days), F.col("data_evento"))
    runs = P.of_known_patients(days, patients).withColumn("_opens", opens).withColumn("primeiro_evento", F.max("_opens").over(by_day)).drop("_opens")
    return runs.withColumn("id_duradouro", F.concat_ws("-", "id_paciente", F.date_format("primeiro_evento", "yyyy-MM-dd")))


def pregnancy_courses(encounters: DataFrame, patients: DataFrame, until: date = REFERENCE_DAY, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per pregnancy: first and last event, outcome, state on the day ``until`` and ``ultimo_dia``, the last day on which its visits count."""
    key = ["id_duradouro", "id_paciente", "primeiro_evento", "data_inicio"]
    runs = event_runs(encounters, patients, until, rules).groupBy("id_duradouro", "id_paciente", "primeiro_evento").agg(F.max("data_evento").alias("data_inicio"))
    outcomes = P.outcome_conditions(encounters, rules).groupBy("id_paciente", "data_desfecho").agg(F.min(F.struct("cid", "tipo_desfecho")).alias("o"))
    latest = F.least(F.date_add("data_inicio", rules.outcome_max_days), F.lit(until))
    ended = first_match(
        interval_join(runs, outcomes, "id_paciente", F.date_add("data_inicio", 1), latest, "data_desfecho", rules.bucket_days, how="left"),
        key, ["data_desfecho"], ["o"], "data_desfecho", "b",
    ).select(*key, F.col("b.data_desfecho").alias("data_fim"), F.col("b.o.tipo_desfecho").alias("tipo_desfecho"), F.col("b.o.cid").alias("cid_desfecho"))

    closes = F.date_add("data_inicio", rules.auto_close_days)
    last_start = F.max("data_inicio").over(Window.partitionBy("id_paciente", "data_fim"))
    state = (F.when(F.col("data_fim").isNotNull(), "com desfecho").when(closes <= F.lit(until), "sem desfecho").otherwise("em curso"))
    return ended.withColumns({
        "desfecho_repetido": (F.col("data_fim").isNotNull() & (last_start > F.col("data_inicio"))).cast("long"),
        "situacao": state, "ultimo_dia": F.coalesce("data_fim", F.least(closes, F.lit(until)))})


def pregnancy_register(encounters: DataFrame, patients: DataFrame, until: date = REFERENCE_DAY, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per pregnancy: first and last event, outcome, state on the day ``until`` and prenatal visits.

    The outcome is the earliest one 1 to 320 days after the last event. Visits count
    from the first event to the outcome or, without one, as long as the pregnancy can
    last; pregnancies that overlap share them. Visits and outcomes are reduced to one
    row per patient and day first, which bounds the joins for a patient id that many
    people share.
    """
    ended = pregnancy_courses(encounters, patients, until, rules)
    visits = primary_care_encounters(encounters, rules).groupBy("id_paciente", "entrada_data").agg(F.count("*").alias("n"))
    seen = interval_join(ended, visits, "id_paciente", F.col("primeiro_evento"), F.col("ultimo_dia"), "entrada_data", rules.bucket_days, how="left")
    return seen.groupBy(*ended.columns).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("total_consultas"), F.min("entrada_data").alias("data_primeira_consulta"),
    ).select("id_duradouro", "id_paciente", "primeiro_evento", "data_inicio", "data_fim", "tipo_desfecho", "cid_desfecho", "desfecho_repetido",
             "situacao", "total_consultas", "data_primeira_consulta")


def lasting_pregnancy_ids(cohort: DataFrame, runs: DataFrame) -> DataFrame:
    """The lasting id of every row of the cohort history, and its place among the dates that show this pregnancy.

    ``runs`` are the ``event_runs`` of the same encounters. Each start is looked up as a day, so no range is searched."""
    found = cohort.select("data_snapshot", "id_gestacao", "id_paciente", F.col("data_inicio").alias("data_evento")).join(runs, ["id_paciente", "data_evento"])
    dates = Window.partitionBy("id_duradouro")
    return found.select(
        "data_snapshot", "id_gestacao", "id_paciente", "id_duradouro", "primeiro_evento",
        F.dense_rank().over(dates.orderBy("data_snapshot")).cast("long").alias("ordem"),
        F.size(F.collect_set("data_snapshot").over(dates)).cast("long").alias("n_datas"))
