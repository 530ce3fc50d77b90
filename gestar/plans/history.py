"""History builds: the three snapshot tables for many dates in one set-based run.

Each stage is one plan over all dates of a chunk. Its result is written to a
table partitioned by ``data_snapshot`` and the next stage reads it back, so
lineage is cut at every stage and a lost executor only recomputes the current
stage. A progress table records, per date, the rows each stage wrote; with
``resume=True`` dates already complete are skipped, and a rerun of a date
replaces its partitions instead of appending. When a stage fails, the later
stages of that chunk hold no rows for its dates and the dates count as not
built, so a resumed build starts them again.
"""

from __future__ import annotations

from datetime import date, datetime, timezone
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType

from gestar.operators import pregnancies as P
from gestar.operators import visits as V
from gestar.rules import DEFAULT_RULES, Rules
from gestar.sources.readers import Sources, read_snapshot
from gestar.sources.sinks import write_snapshot
from gestar.sources.storage import WorkTables, path_exists

STAGES = ("gestacoes", "atendimentos", "linha_tempo")

PROGRESS_SCHEMA = StructType([
    StructField("data_snapshot", DateType()),
    StructField("n_gestacoes", LongType()),
    StructField("n_atendimentos", LongType()),
    StructField("n_linha_tempo", LongType()),
    StructField("concluido_em", TimestampType()),
    StructField("impressao", StringType()),
])


def build_cohort(sources: Sources, dates: Sequence[date], location: str, rules: Rules = DEFAULT_RULES) -> dict:
    df = P.pregnancy_snapshot(sources.encounters, sources.patients, dates, rules)
    return write_snapshot(df, location, "gestacoes", list(dates))


def build_visits(sources: Sources, dates: Sequence[date], location: str, rules: Rules = DEFAULT_RULES) -> dict:
    spark = sources.encounters.sparkSession
    cohort = read_snapshot(spark, location, "gestacoes", list(dates))
    df = V.visit_snapshot(cohort, sources.encounters, rules, dates)
    return write_snapshot(df, location, "atendimentos", list(dates))


def build_timeline(sources: Sources, dates: Sequence[date], location: str, rules: Rules = DEFAULT_RULES) -> dict:
    from gestar.operators import timeline as T

    spark = sources.encounters.sparkSession
    cohort = read_snapshot(spark, location, "gestacoes", list(dates))
    visits = read_snapshot(spark, location, "atendimentos", list(dates))
    work = WorkTables(spark, "timeline")
    try:
        df = T.timeline_snapshot(cohort, visits, sources, rules, dates=dates, cut=work.cut)
        return write_snapshot(df, location, "linha_tempo", list(dates))
    finally:
        work.close()


_BUILDERS = {"gestacoes": build_cohort, "atendimentos": build_visits, "linha_tempo": build_timeline}


def _progress_path(location: str) -> str:
    return f"{location.rstrip('/')}/_progresso"


def completed_dates(spark: SparkSession, location: str, stages: Sequence[str],
                    fingerprint: str | None = None) -> set[date]:
    """Dates whose progress row shows every one of ``stages`` written (from inputs with
    the given fingerprint, when one is given)."""
    path = _progress_path(location)
    if not path_exists(spark, path):
        return set()
    prog = spark.read.schema(PROGRESS_SCHEMA).parquet(path)
    cond = F.lit(True) if fingerprint is None else (F.col("impressao") == fingerprint)
    for s in stages:
        cond = cond & F.col(f"n_{s}").isNotNull()
    return {r["data_snapshot"] for r in prog.where(cond).select("data_snapshot").distinct().collect()}


def _record(spark: SparkSession, location: str, rows: list[tuple]) -> None:
    """Replace the progress rows of the dates in ``rows``."""
    (
        spark.createDataFrame(rows, PROGRESS_SCHEMA).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("data_snapshot").parquet(_progress_path(location))
    )


def build_history(
    sources: Sources,
    dates: Sequence[date],
    location: str,
    stages: Sequence[str] = STAGES,
    rules: Rules = DEFAULT_RULES,
    chunk_size: int | None = None,
    resume: bool = False,
    fingerprint: str | None = None,
) -> DataFrame:
    """Build the requested stages for ``dates`` and return rows written per date.

    ``chunk_size`` bounds how many dates one plan fans out to; by default all
    dates go in one chunk. Skipped stages report NULL. With ``resume`` the
    dates already built are skipped; a ``fingerprint`` of the inputs (see
    ``inputs_fingerprint``) restricts that to dates built from the same inputs.
    The returned frame is the progress table at the requested dates.
    """
    spark = sources.encounters.sparkSession
    unknown = [s for s in stages if s not in STAGES]
    if unknown:
        raise ValueError(f"unknown stages {unknown}; choose from {STAGES}")
    todo = sorted(set(dates))
    if resume:
        done = completed_dates(spark, location, stages, fingerprint)
        todo = [d for d in todo if d not in done]
    size = chunk_size or max(len(todo), 1)
    for i in range(0, len(todo), size):
        chunk = todo[i:i + size]
        # From here until the chunk is complete, its dates count as not built, and no later
        # table shows rows that an earlier stage no longer stands for.
        _record(spark, location, [(d, None, None, None, None, None) for d in chunk])
        first = min((STAGES.index(s) for s in stages), default=len(STAGES))
        for later in STAGES[first + 1:]:
            old = read_snapshot(spark, location, later, chunk)
            stale = [r["data_snapshot"] for r in old.select("data_snapshot").distinct().collect()]
            if stale:
                write_snapshot(old.limit(0), location, later, stale)
        counts: dict[str, dict] = {}
        for stage in STAGES:
            if stage in stages:
                counts[stage] = _BUILDERS[stage](sources, chunk, location, rules)
        stamp = datetime.now(timezone.utc).replace(tzinfo=None)
        rows = [
            (d, *[counts[s][d] if s in counts else None for s in STAGES], stamp, fingerprint)
            for d in chunk
        ]
        _record(spark, location, rows)
    prog_path = _progress_path(location)
    if not path_exists(spark, prog_path):
        return spark.createDataFrame([], PROGRESS_SCHEMA).drop("concluido_em", "impressao")
    return (
        spark.read.schema(PROGRESS_SCHEMA).parquet(prog_path)
        .where(F.col("data_snapshot").isin(sorted(set(dates))))
        .select("data_snapshot", "n_gestacoes", "n_atendimentos", "n_linha_tempo")
    )


def inputs_fingerprint(spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES) -> str:
    """Digest of the source files of ``location``, the rules and this package's code."""
    import hashlib
    from pathlib import Path

    from gestar.sources import schemas
    from gestar.sources.readers import table_path
    from gestar.sources.storage import files_fingerprint

    names = list(schemas.SOURCE_SCHEMAS)
    h = hashlib.sha1(files_fingerprint(spark, [table_path(spark, location, n) for n in names]).encode())
    h.update(repr(rules).encode())
    for f in sorted(Path(__file__).resolve().parents[1].rglob("*.py")):
        h.update(f.read_bytes())
    return h.hexdigest()
