"""Small mergeable summaries of the timeline history.

A summary covers one snapshot date and one programme area. It holds the number of
rows, a HyperLogLog sketch of the patients and how many rows have each number of
visits. Any set of summaries adds up to the summary of their union: the sketch counts
a patient once however many dates or areas hold it, and quantiles of visits are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A sketch takes at most 16 kB and errs by 0.8 % (standard error).
SKETCH_BITS = 14


def summarise(timeline: DataFrame) -> DataFrame:
    """One summary per snapshot date and area, NULL being an area of its own.

    Rows are counted per number of visits first, so the list of a summary has one entry
    per distinct number. A row without a patient or without a number of visits counts in
    ``linhas`` only."""
    key, visits = ["data_snapshot", "area_programatica"], "total_consultas_prenatal"
    parts = timeline.groupBy(*key, visits).agg(F.count("*").alias("n"), F.hll_sketch_agg("id_paciente", SKETCH_BITS).alias("s"))
    counted = F.when(F.col(visits).isNotNull(), F.struct(F.col(visits).alias("consultas"), F.col("n").alias("linhas")))
    return parts.groupBy(*key).agg(
        F.sum("n").alias("linhas"), F.hll_union_agg("s").alias("pacientes"), F.collect_list(counted).alias("consultas"))


def write_summaries(timeline: DataFrame, location: str) -> None:
    """Store the summaries of the dates in ``timeline``; those of other dates stay untouched."""
    summarise(timeline).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("data_snapshot").parquet(location)


def read_summaries(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(
        "area_programatica string, linhas bigint, pacientes binary, consultas array<struct<consultas: bigint, linhas: bigint>>, data_snapshot date"
    ).parquet(location)


def combine(summaries: DataFrame, by: list[str | Column]) -> DataFrame:
    """Rows, distinct patients and the median and 0.9 quantile of visits for each group of ``by``, from summaries alone."""
    rows = summaries.select(*by, "linhas", "pacientes", "consultas")
    names = rows.columns[:len(by)]
    totals = rows.groupBy(*names).agg(F.sum("linhas").alias("linhas"), F.hll_sketch_estimate(F.hll_union_agg("pacientes")).alias("pacientes"))
    values = rows.select(*names, F.inline("consultas").alias("v", "n")).groupBy(*names, "v").agg(F.sum("n").alias("n"))
    group = Window.partitionBy(*names)
    upto, total = F.sum("n").over(group.orderBy("v")), F.sum("n").over(group)
    # The smallest value that reaches the share q, in whole numbers: no share is rounded.
    quantiles = values.withColumns({"_ate": upto, "_n": total}).groupBy(*names).agg(*[
        F.min(F.when(F.col("_ate") * 10 >= F.col("_n") * tenths, F.col("v"))).cast("double").alias(name)
        for name, tenths in (("mediana_consultas", 5), ("p90_consultas", 9))])
    same = [totals[c].eqNullSafe(quantiles[c]) for c in names]
    return totals.join(quantiles, same, "left").select(*[totals[c] for c in names], "linhas", "pacientes", "mediana_consultas", "p90_consultas")


def yearly_summary(summaries: DataFrame) -> DataFrame:
    """Each calendar year per programme area (``nivel`` 'area') and for the whole network ('rede')."""
    levels = F.array(F.struct(F.lit("area").alias("nivel"), F.col("area_programatica").alias("area")),
                     F.struct(F.lit("rede").alias("nivel"), F.lit(None).cast("string").alias("area")))
    each = summaries.withColumn("_nivel", F.explode(levels))
    return combine(each, [F.year("data_snapshot").cast("long").alias("ano"), F.col("_nivel.nivel").alias("nivel"), F.col("_nivel.area").alias("area_programatica")])
