"""Writers: date-partitioned history tables and JSON exports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from gestar.sources import schemas
from gestar.sources.storage import list_files, path_exists, release, rename


def write_snapshot(df: DataFrame, location: str, table: str, dates: list[date]) -> dict[date, int]:
    """Replace the requested snapshot dates of a history table with ``df``.

    Rows are written partitioned by ``data_snapshot`` and sorted by patient and
    phase within each file, so readers prune by date and skip row groups by
    patient. Only the requested dates change: other partitions stay as they were,
    and a rerun never duplicates a date. A requested date with no rows is
    replaced by an empty partition. Rows per date are observed during the same
    write, so the plan runs once. Returns rows written per requested date.
    """
    ddl = schemas.HISTORY_SCHEMAS[table]
    cols = schemas.columns(ddl)
    path = f"{location.rstrip('/')}/{table}"
    dates = sorted(set(dates))
    obs = Observation(f"rows_{table}")
    per_date = [F.count_if(F.col("data_snapshot") == F.lit(d)).alias(d.isoformat()) for d in dates]
    out = (
        df.select(*cols)
        .where(F.col("data_snapshot").isin(dates))
        .hint("rebalance", "data_snapshot")
        .sortWithinPartitions("data_snapshot", "id_paciente", "fase_atual")
        # Last, because Spark drops stages that turn out to have no rows, and what they observed with them.
        .observe(obs, F.count(F.lit(1)).alias("total"), *per_date)
    )
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("data_snapshot")
        .parquet(path)
    )
    metrics = obs.get
    written = {d: int(metrics.get(d.isoformat(), 0) or 0) for d in dates}
    empty_schema = schemas.struct(ddl)
    spark = df.sparkSession
    for d, n in written.items():
        part = f"{path}/data_snapshot={d.isoformat()}"
        if n == 0 and path_exists(spark, part):
            # Overwrite the stale partition with an empty one: the date now holds no rows.
            empty = spark.createDataFrame([], empty_schema).drop("data_snapshot")
            empty.write.mode("overwrite").parquet(part)
    release(spark)
    return written


def export_table(df: DataFrame, path: str) -> None:
    """Write every row as one JSON object per line; dates as YYYY-MM-DD, NULLs omitted."""
    df.write.mode("overwrite").option("dateFormat", "yyyy-MM-dd").json(path)


def export_dashboard(indicators: DataFrame, folder: str, file_name: str = "dashboard_data.json") -> DataFrame:
    """Write the indicator series as one JSON array file, newest snapshot first.

    Every value, the date included, is written as a string (a missing one as null) and the keys of each
    object are in alphabetical order. The series has one row per snapshot date,
    so it is gathered into a single array inside one small aggregate task. The
    file is ``<folder>/<file_name>``; a rerun replaces the folder. Returns the
    written objects, read back from the file, as rows of strings.
    """
    names = sorted(indicators.columns)
    as_text = indicators.select(
        *[
            (F.date_format(F.col(c), "yyyy-MM-dd") if c == "data_snapshot" else F.col(c).cast("string")).alias(c)
            for c in names
        ]
    )
    doc = as_text.agg(
        F.to_json(F.sort_array(F.collect_list(F.struct(*names)), asc=False), {"ignoreNullFields": "false"}).alias("value")
    )
    doc.coalesce(1).write.mode("overwrite").text(folder)
    spark = indicators.sparkSession
    parts = list_files(spark, folder, suffix=".txt")
    target = f"{folder.rstrip('/')}/{file_name}"
    if len(parts) != 1 or not rename(spark, f"{folder.rstrip('/')}/{parts[0]}", target):
        raise RuntimeError(f"expected one written part file in {folder}, found {parts}")
    return read_dashboard(spark, target, names)


def read_dashboard(spark, path: str, names: list[str]) -> DataFrame:
    """Read a dashboard JSON array file back as rows of strings."""
    elem = "struct<" + ", ".join(f"`{n}`: string" for n in names) + ">"
    text = spark.read.text(path, wholetext=True)
    return text.select(F.explode(F.from_json("value", f"array<{elem}>")).alias("r")).select("r.*")
