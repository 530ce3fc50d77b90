"""How soon pregnancies get their first prenatal visit and their first aspirin.

A pregnancy that is still open, or ended before the event, has waited at least as
long as it was observed. The share still waiting is therefore estimated from those
at risk in each week (Kaplan-Meier), not from the pregnancies that had the event.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gestar.functions import without_accents
from gestar.operators.features.patients import facility_area
from gestar.operators.pregnancies import patient_record
from gestar.operators.register import REFERENCE_DAY, pregnancy_courses
from gestar.operators.temporal import interval_join
from gestar.operators.visits import primary_care_visits
from gestar.rules import DEFAULT_RULES, Rules


def first_care(encounters: DataFrame, patients: DataFrame, until: date = REFERENCE_DAY, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each pregnancy of the register with the days of its first visit (``consulta``) and of its first visit with aspirin (``aas``)."""
    courses = pregnancy_courses(encounters, patients, until, rules).select("id_duradouro", "id_paciente", "primeiro_evento", "ultimo_dia")
    aspirin = without_accents("prescricoes").contains(rules.aspirin_name)
    days = primary_care_visits(encounters, rules).groupBy("id_paciente", "entrada_data").agg(F.max(F.coalesce(aspirin, F.lit(False))).alias("com_aas"))
    seen = interval_join(courses, days, "id_paciente", F.col("primeiro_evento"), F.col("ultimo_dia"), "entrada_data", rules.bucket_days, how="left")
    return seen.groupBy(*courses.columns).agg(F.min("entrada_data").alias("consulta"), F.min(F.when(F.col("com_aas"), F.col("entrada_data"))).alias("aas"))


def waiting_curve(waits: DataFrame, by: list[str]) -> DataFrame:
    """The share still without the event after each week, for each group of ``by``.

    ``waits`` has ``semana``, the week of the event or of the end of observation, and
    ``ocorreu``, whether the event took place. Rows are counted per week first, so a
    window holds one row per week.
    """
    weeks = waits.groupBy(*by, "semana").agg(F.count("*").alias("todos"), F.count_if("ocorreu").alias("eventos"))
    still = F.sum("todos").over(Window.partitionBy(*by).orderBy(F.col("semana").desc()))
    share = F.product(1 - F.col("eventos") / F.col("em_risco")).over(Window.partitionBy(*by).orderBy("semana"))
    return weeks.withColumn("em_risco", still).withColumn("proporcao_sem", share).where("eventos > 0").select(
        *by, "semana", "em_risco", "eventos", "proporcao_sem")


def time_to_first_care(encounters: DataFrame, patients: DataFrame, facilities: DataFrame, until: date = REFERENCE_DAY,
                       rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Waiting curves of the first visit and the first aspirin per programme area; patients without an area are a group of their own.

    Weeks are whole ones since the pregnancy's first event."""
    areas = patient_record(patients).select("id_paciente", "id_cnes").join(facility_area(facilities), "id_cnes", "left")
    care = first_care(encounters, patients, until, rules).join(areas, "id_paciente", "left")
    events = F.explode(F.array(*[F.struct(F.lit(name).alias("evento"), F.col(name).alias("dia")) for name in ("consulta", "aas")]))
    week = F.floor(F.datediff(F.coalesce("e.dia", "ultimo_dia"), "primeiro_evento") / 7)
    waits = care.withColumn("e", events).select("area_programatica", "e.evento", week.alias("semana"), F.col("e.dia").isNotNull().alias("ocorreu"))
    return waiting_curve(waits, ["area_programatica", "evento"])
