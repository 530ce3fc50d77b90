"""Timeline extract for research: no identifiers, and nobody in a group of few patients.

On each date, rows are grouped by age band, race, programme area and trimester. Groups of
at least ``least`` patients are published as they are. What remains is grouped again by
fewer columns, one level after the other, and what then remains is withheld.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

GROUPING = ("faixa_etaria", "raca", "area_programatica", "trimestre")
#: The columns that each level still groups by.
LEVELS = (GROUPING, ("faixa_etaria", "area_programatica", "trimestre"), ("faixa_etaria", "trimestre"), ("faixa_etaria",))
MEASURES = ("total_consultas_prenatal", "mais_de_30_sem_atd", "hipertensao_total", "diabetes_total", "sifilis", "hiv", "adequacao_aas_pe")


def group_levels(timeline: DataFrame, least: int = 5) -> DataFrame:
    """``nivel`` of each group of a date: the first level on which it is published, or NULL if it is withheld.

    At most ``least`` patients of a group are looked at, which tells whether it is large
    enough; later levels only merge groups that hold fewer, never the rows.
    """
    key = ["data_snapshot", *GROUPING]
    place = F.row_number().over(Window.partitionBy(*key).orderBy("id_paciente"))
    some = timeline.select(*key, "id_paciente").distinct().withColumn("_n", place).where(F.col("_n") <= least + 1)
    # collect_set leaves out a missing patient id, which may take one place.
    groups = some.groupBy(*key).agg(F.collect_set("id_paciente").alias("_quem")).withColumn("nivel", F.lit(None).cast("long"))
    for level, columns in enumerate(LEVELS):
        open_ = F.col("nivel").isNull()
        together = Window.partitionBy("data_snapshot", *columns, open_)
        patients = F.size(F.array_distinct(F.flatten(F.collect_set("_quem").over(together))))
        groups = groups.withColumn("nivel", F.when(open_ & (patients >= least), F.lit(level)).otherwise(F.col("nivel")).cast("long"))
    return groups.drop("_quem")


def write_research_extract(timeline: DataFrame, location: str, least: int = 5) -> None:
    """Write the extract to ``location``/extrato and the rows published and withheld per date to ``location``/retidas."""
    levels = group_levels(timeline, least).withColumnsRenamed({c: f"_{c}" for c in ("data_snapshot", *GROUPING)})
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ("data_snapshot", *GROUPING)]
    rows = timeline.select("data_snapshot", *GROUPING, *MEASURES).join(levels, same)
    shown = [F.when(F.col("nivel").isin([i for i, columns in enumerate(LEVELS) if c in columns]), F.col(c)).alias(c) for c in GROUPING]
    rows.where("nivel IS NOT NULL").select("data_snapshot", "nivel", *shown, *MEASURES).write.mode("overwrite").parquet(f"{location}/extrato")
    rows.groupBy("data_snapshot").agg(F.count("nivel").alias("publicadas"), F.count_if(F.col("nivel").isNull()).alias("retidas")).write.mode(
        "overwrite").parquet(f"{location}/retidas")


def read_research_extract(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(f"{location}/extrato")
