"""Bring stored histories up to date by recomputing only the patients whose records changed.

Beside the history lies a digest of each patient's encounters and patient records.
An update compares it with the sources of today, builds all three tables for the
patients that differ, and merges them into the dates they touch. The digests are
stored last: an update that was stopped runs again and ends in the same tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import fields, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gestar.plans.history import STAGES, build_history, completed_dates
from gestar.rules import DEFAULT_RULES, Rules
from gestar.sources.readers import Sources, read_snapshot
from gestar.sources.sinks import write_snapshot
from gestar.sources.storage import WorkTables, path_exists

DIGEST = "id_paciente string, linhas long, soma decimal(38,0)"


def _digest(df: DataFrame, patient: F.Column) -> DataFrame:
    """Rows and a sum of row hashes for each patient; the order of the rows doesn't matter."""
    row = F.xxhash64(*df.columns)
    return df.groupBy(patient.alias("id_paciente")).agg(F.count("*").alias("linhas"), F.sum(row.cast("decimal(38,0)")).alias("soma"))


def patient_digests(sources: Sources) -> DataFrame:
    """One row per patient id. The row without an id stands for everything that is tied to no single
    patient id: a change there, as in the referrals, may concern anyone."""
    own = [_digest(sources.encounters, F.col("paciente.id_paciente")), _digest(sources.patients, F.col("dados.id_paciente"))]
    rest = [_digest(getattr(sources, f.name), F.lit(None).cast("string")) for f in fields(sources) if f.name not in ("encounters", "patients")]
    all_ = own[0].where("id_paciente IS NOT NULL").union(own[1])
    # Equal sums from different tables must not cancel out.
    for i, df in enumerate(rest, 2):
        all_ = all_.union(df.withColumn("soma", F.col("soma") * i))
    return all_.groupBy("id_paciente").agg(F.sum("linhas").alias("linhas"), F.sum("soma").cast("decimal(38,0)").alias("soma"))


def _changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per date: rows that came, rows that went and the patients among them; all columns are compared, NULLs as equal."""
    both = old.withColumn("_n", F.lit(-1)).union(new.withColumn("_n", F.lit(1)))
    rows = both.groupBy(*old.columns).agg(F.sum("_n").alias("_n")).where("_n != 0")
    return rows.groupBy("data_snapshot").agg(
        F.sum(F.greatest("_n", F.lit(0))).alias("linhas_novas"), F.sum(F.greatest(-F.col("_n"), F.lit(0))).alias("linhas_retiradas"),
        F.count_distinct("id_paciente").alias("pacientes_alterados"))


def update_history(sources: Sources, dates: Sequence[date], location: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Update every date that the history holds, add those of ``dates`` that it lacks, and report both.

    One row per date and table: ``linhas`` after the update, ``linhas_novas``,
    ``linhas_retiradas`` (a changed row counts in both) and ``pacientes_alterados``.
    Afterwards each table equals a full build from ``sources``. A history without
    digests is built anew. Updates of one history must not run at the same time.
    """
    spark = sources.encounters.sparkSession
    stored = f"{location.rstrip('/')}/_pacientes"
    work = WorkTables(spark, "update")
    try:
        now = work.keep(patient_digests(sources), "digests")
        held = sorted(completed_dates(spark, location, STAGES)) if path_exists(spark, stored) else []
        missing = sorted(set(dates) - set(held))
        report: list[tuple] = []
        if held:
            before = spark.read.schema(DIGEST).parquet(stored)
            same = now.join(before, [now[c].eqNullSafe(before[c]) for c in now.columns], "left_semi")
            ids = now.select("id_paciente").union(before.select("id_paciente")).distinct()
            changed = work.keep(ids.join(same, ids["id_paciente"].eqNullSafe(same["id_paciente"]), "left_anti"), "changed")
            if not changed.where("id_paciente IS NULL").isEmpty():
                changed = ids
            report = _merge(sources, changed.where("id_paciente IS NOT NULL"), held, location, rules, work)
        if missing:
            build_history(sources, missing, location, rules=rules)
            for table in STAGES:
                new = read_snapshot(spark, location, table, missing)
                counts = {r.data_snapshot: r for r in new.groupBy("data_snapshot").agg(F.count("*").alias("n"), F.count_distinct("id_paciente").alias("p")).collect()}
                report += [(d, table, counts[d].n, counts[d].n, 0, counts[d].p) if d in counts else (d, table, 0, 0, 0, 0) for d in missing]
        now.write.mode("overwrite").parquet(stored)
        return spark.createDataFrame(report, "data_snapshot date, tabela string, linhas long, linhas_novas long, linhas_retiradas long, pacientes_alterados long")
    finally:
        work.close()


def _merge(sources: Sources, changed: DataFrame, dates: list[date], location: str, rules: Rules, work: WorkTables) -> list[tuple]:
    """Rebuild the changed patients at ``dates`` and put their rows in place of the old ones."""
    spark, staging = changed.sparkSession, f"{work.folder}/history"
    if not changed.isEmpty():
        part = replace(sources, encounters=sources.encounters.join(changed, F.col("paciente.id_paciente") == changed["id_paciente"], "left_semi"),
                       patients=sources.patients.join(changed, F.col("dados.id_paciente") == changed["id_paciente"], "left_semi"))
        build_history(part, dates, staging, rules=rules)
    report = []
    for table in STAGES:
        old, new = read_snapshot(spark, location, table, dates), read_snapshot(spark, staging, table, dates)
        count = {r.data_snapshot: r["count"] for r in old.groupBy("data_snapshot").count().collect()}
        diff = {r.data_snapshot: r for r in _changes(old.join(changed, "id_paciente", "left_semi").select(old.columns), new).collect()}
        if diff:
            # Only dates that differ are written, from a copy, since their files are read and replaced.
            touched = F.col("data_snapshot").isin(list(diff))
            merged = old.join(changed, "id_paciente", "left_anti").select(old.columns).union(new).where(touched)
            count |= write_snapshot(work.keep(merged, table), location, table, list(diff))
        report += [(d, table, count.get(d, 0), *(diff[d][1:] if d in diff else (0, 0, 0))) for d in dates]
    return report
