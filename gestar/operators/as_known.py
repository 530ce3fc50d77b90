"""The timeline as it was known on each snapshot date.

Encounters arrive late and carry diagnoses dated long before them. A snapshot
built today therefore shows conditions, starts and outcomes that nobody could
see on its date. Here every record has two times: the day it speaks of and the
day of the encounter that brought it. A date's rows are made only of encounters
up to that date, so they are those that a build on that very day would have
given. This is what an alert or a risk model has to be judged by.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gestar.functions import join_sorted_distinct
from gestar.operators import pregnancies as P
from gestar.operators.features import K, pregnancies
from gestar.operators.features.conditions import FLAG_NAMES, condition_flags, condition_history, in_rule_window, rule_tags, with_totals
from gestar.operators.temporal import day_join, fan_out_snapshots, first_match
from gestar.operators.visits import primary_care_encounters
from gestar.rules import DEFAULT_RULES, Rules


def diagnosis_versions(conditions: DataFrame) -> DataFrame:
    """What the records said of each diagnosis, and from when until when they said it.

    ``conditions`` is a condition history with ``entrada_data``. A diagnosis is a patient's
    code and diagnosis date; it is known from the first encounter that reports it, and its
    status holds from ``conhecido_de`` up to the day before ``conhecido_ate`` (NULL: still).
    Of two statuses reported on one day, active wins. Reports without a date are left out.
    """
    diagnosis = ["id_paciente", "cid", "data_diagnostico"]
    days = (
        conditions.where("id_paciente IS NOT NULL AND data_diagnostico IS NOT NULL AND entrada_data IS NOT NULL")
        .groupBy(*diagnosis, F.col("entrada_data").alias("conhecido_de")).agg(F.min("situacao").alias("situacao"))
    )
    by_day = Window.partitionBy(*diagnosis).orderBy("conhecido_de")
    changes = days.withColumn("_antes", F.lag("situacao").over(by_day)).where(~F.col("_antes").eqNullSafe(F.col("situacao")))
    return changes.drop("_antes").withColumn("conhecido_ate", F.lead("conhecido_de").over(by_day))


def known_episodes(encounters: DataFrame, patients: DataFrame, dates: Sequence[date], rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Numbered pregnancies with end and phase on each date, from the encounters up to that date."""
    came = ["entrada_data"]
    events = P.start_conditions(encounters, rules, came).groupBy("id_paciente", "data_evento", *came).agg(
        F.min(F.struct("id_hci", "cpf")).alias("e")).select("id_paciente", "data_evento", *came, "e.*")
    events = fan_out_snapshots(P.of_known_patients(events, patients), "data_evento", dates, rules.start_lookback_days)
    starts = P.dedupe_starts(events.where(F.col("entrada_data") <= F.col("data_snapshot")), rules).drop("grupo")

    outcomes = P.outcome_conditions(encounters, rules, came).groupBy("id_paciente", "data_desfecho", *came).agg(
        F.min(F.struct("cid", "tipo_desfecho")).alias("o"))
    latest = F.least(F.date_add("data_inicio", rules.outcome_max_days), F.col("data_snapshot"))
    reached = day_join(starts, outcomes, "id_paciente", F.date_add("data_inicio", 1), latest, "data_desfecho", how="left")
    known = reached.withColumn("_visto", F.when(F.col("entrada_data") <= F.col("data_snapshot"), F.col("data_desfecho")))
    ends = first_match(known, starts.columns, ["data_desfecho"], ["o"], "_visto", "b").select(
        *starts.columns, F.col("b.data_desfecho").alias("data_fim"), F.col("b.o.tipo_desfecho").alias("tipo_desfecho"), F.col("b.o.cid").alias("cid_desfecho"))
    return P.classify_phase(P.effective_end(P.number_pregnancies(ends), rules), rules)


def known_flags(preg: DataFrame, versions: DataFrame) -> DataFrame:
    """The condition flags of each pregnancy from what was known on its snapshot date, with
    ``condicoes_ativas``, those of them that then had an active diagnosis."""
    tagged = versions.select("id_paciente", "data_diagnostico", "situacao", "conhecido_de", "conhecido_ate", F.explode(rule_tags()).alias("regra")).distinct()
    day, until = F.col("data_snapshot"), F.col("conhecido_ate")
    valid = (F.col("conhecido_de") <= day) & (until.isNull() | (day < until))
    p = preg.select(*K, F.col("id_paciente").alias("_quem"), "data_inicio", "fim_prevista")
    found = p.join(tagged, (F.col("_quem") == F.col("id_paciente")) & valid & in_rule_window()).groupBy(*K).agg(
        *[F.max((F.col("regra") == name).cast("long")).alias(name) for name in FLAG_NAMES],
        join_sorted_distinct(F.collect_set(F.when(F.col("situacao") == "ATIVO", F.col("regra")))).alias("condicoes_ativas"))
    return with_totals(preg.select(*K).join(found, K, "left").na.fill(0, list(FLAG_NAMES)))


def timeline_as_known(encounters: DataFrame, patients: DataFrame, dates: Sequence[date], rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per date and pregnancy that was then known to be ongoing.

    It has the start, due date, weeks and visits of the pregnancy, its condition flags and
    ``condicoes_ativas`` as known on the date. ``conhecidas_depois`` lists the flags that
    today's records give the same pregnancy and that no encounter had yet reported.
    Encounters without a date were never known on any; they only count in that last column.
    """
    then = encounters.where(F.col("entrada_data") <= F.lit(max(dates)))
    preg = pregnancies(known_episodes(then, patients, dates, rules))
    flags = known_flags(preg, diagnosis_versions(condition_history(then, ["entrada_data"])))
    today = condition_flags(preg, condition_history(encounters)).select(*K, *[F.col(name).alias(f"_{name}") for name in FLAG_NAMES])
    visits = primary_care_encounters(then, rules).groupBy("id_paciente", "entrada_data").agg(F.count("*").alias("n"))
    seen = day_join(preg.select(*K, "id_paciente", "data_inicio", "fim_janela"), visits, "id_paciente",
                    F.col("data_inicio"), F.col("fim_janela"), "entrada_data")
    seen = seen.groupBy(*K).agg(F.sum("n").alias("n"), F.max("entrada_data").alias("data_ultima_consulta"))
    later = F.array(*[F.when((F.col(f"_{name}") == 1) & (F.col(name) == 0), F.lit(name)) for name in FLAG_NAMES])
    return preg.join(seen, K, "left").join(flags, K).join(today, K).select(
        *K, "id_paciente", "data_inicio", "dpp", "ig_atual_semanas", F.col("trimestre_atual_gestacao").alias("trimestre"),
        F.coalesce("n", F.lit(0)).cast("long").alias("total_consultas"), "data_ultima_consulta",
        *FLAG_NAMES, "diabetes_total", "hipertensao_total", "condicoes_ativas", join_sorted_distinct(later).alias("conhecidas_depois"))
