"""Visits of each ongoing pregnancy held against the weeks in which visits were due."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gestar.operators.pregnancies import PHASE_GESTATION

#: Every 4 weeks until week 28, every 2 until 36, then weekly.
DUE_WEEKS = (*range(8, 29, 4), *range(30, 37, 2), *range(37, 42))

_K = ["data_snapshot", "id_gestacao"]
#: What a kept week is worth; more than all differences of weeks together.
_KEPT = 1000


def _alignment(due: Column, weeks: Column, reach: int) -> Column:
    """``_KEPT`` for each due week kept minus the differences in weeks, at its best.

    Both lists ascend, so some best choice never crosses: a fold over the visits keeps,
    for each due week, the best result that uses no later due week.
    """
    def with_visit(best: Column, week: Column) -> Column:
        def ends_at(day: Column, i: Column) -> Column:
            off = F.abs(week - day)
            return F.greatest(F.get(best, i), F.when(off <= reach, F.coalesce(F.get(best, i - 1), F.lit(0)) + _KEPT - off))

        return F.aggregate(F.transform(due, ends_at), F.array().cast("array<bigint>"),
                           lambda done, x: F.array_append(done, F.greatest(x, F.try_element_at(done, F.lit(-1)))))

    best = F.aggregate(weeks, F.transform(due, lambda _: F.lit(0).cast("long")), with_visit)
    return F.coalesce(F.try_element_at(best, F.lit(-1)), F.lit(0))


def care_calendar(cohort: DataFrame, visits: DataFrame, due_weeks: Sequence[int] = DUE_WEEKS, reach: int = 2) -> DataFrame:
    """Due weeks kept and missed, and visits beyond them, for each pregnancy in gestation.

    A due week is kept by one visit at most ``reach`` weeks away, and a visit keeps one due
    week. As many as possible are kept, with the smallest sum of differences
    (``desvio_semanas``). Visits are counted per week first, and no more of a week are
    aligned than there are due weeks within its reach; so a pregnancy's list stays short
    whatever its number of visits.
    """
    if reach * len(due_weeks) >= _KEPT:
        raise ValueError("too many due weeks for this reach")
    per_week = visits.groupBy(*_K, "ig_consulta").agg(F.count("*").alias("n"))
    near = F.size(F.filter(F.array(*map(F.lit, due_weeks)), lambda w: F.abs(w - F.col("ig_consulta")) <= reach))
    repeats = F.array_repeat(F.col("ig_consulta"), F.least("n", near).cast("int"))
    seen = per_week.groupBy(*_K).agg(F.sum("n").alias("visitas"), F.array_sort(F.flatten(F.collect_list(repeats))).alias("_semanas"))
    due = F.filter(F.array(*[F.lit(w).cast("long") for w in sorted(due_weeks)]), lambda w: w <= F.col("ig_atual_semanas"))
    result = cohort.where(F.col("fase_atual") == PHASE_GESTATION).select(*_K, "id_paciente", due.alias("_devidas")).join(seen, _K, "left").select(
        *_K, "id_paciente", F.size("_devidas").cast("long").alias("devidas"), F.coalesce("visitas", F.lit(0)).alias("visitas"),
        F.coalesce(_alignment(F.col("_devidas"), F.col("_semanas"), reach), F.lit(0)).alias("_valor"))
    kept = F.ceil(F.col("_valor") / _KEPT)
    return result.withColumn("cumpridas", kept).select(
        *_K, "id_paciente", "devidas", "cumpridas", (F.col("devidas") - F.col("cumpridas")).alias("perdidas"),
        (F.col("visitas") - F.col("cumpridas")).alias("extras"), (F.col("cumpridas") * _KEPT - F.col("_valor")).alias("desvio_semanas"))
