"""Checks of the source tables before a history is built.

Each source table is read once. The checks count what they examine and what
fails while the failing rows, each with the name of its check, are written to a
quarantine table of the same columns; the source tables stay as they are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from gestar.functions import diagnosis_date
from gestar.sources.readers import Sources


@dataclass(frozen=True)
class Check:
    """A named check: per row, how many items it examines and how many of them fail."""

    name: str
    examined: Column
    failed: Column


def _filled(key: Column | str) -> Column:
    key = F.col(key) if isinstance(key, str) else key
    return key.isNotNull() & (key != "")


def _one(when: Column) -> Column:
    return F.coalesce(when, F.lit(False)).cast("long")


def _missing(name: str, key: Column | str, found: str) -> Check:
    """A check of one link: a filled ``key`` for which the lookup column ``found`` is NULL."""
    return Check(name, _one(_filled(key)), _one(_filled(key) & F.col(found).isNull()))


def _keys(df: DataFrame, found: str, **keys: str) -> DataFrame:
    """Distinct keys of a lookup table under new names, with ``found`` = 1."""
    named = [F.col(source).alias(name) for name, source in keys.items()]
    return df.select(*named).where(" AND ".join(f"{name} IS NOT NULL" for name in keys)).distinct().withColumn(found, F.lit(1))


def run_checks(rows: DataFrame, columns: list[str], checks: list[Check], quarantine: str) -> list[tuple[str, int, int]]:
    """Write the failing rows of ``rows`` to the folder ``quarantine`` and return (check, examined, failed) for each check.

    The totals are observed during that same write. A row that fails two checks is written twice."""
    totals = Observation()
    failures = F.array_compact(F.array(*[F.when(c.failed > 0, F.lit(c.name)) for c in checks]))
    sums = [F.coalesce(F.sum(x), F.lit(0)).alias(f"{kind}{i}") for i, c in enumerate(checks) for kind, x in (("e", c.examined), ("f", c.failed))]
    failing = rows.observe(totals, *sums).select(F.explode(failures).alias("verificacao"), *columns)
    failing.write.mode("overwrite").parquet(quarantine)
    found = totals.get
    return [(c.name, found[f"e{i}"], found[f"f{i}"]) for i, c in enumerate(checks)]


def source_audit(sources: Sources, quarantine: str) -> DataFrame:
    """``verificacao``, ``linhas`` (items examined) and ``falhas`` (those that fail), one row per check.

    NULL and blank keys are not examined, and keys match as they are written.
    ``<quarantine>/<table>`` holds the failing rows of each source table.
    """
    known = sources.patients.select("cpf", F.col("dados.id_paciente").alias("id"))
    enc = sources.encounters
    pid, cpf = F.col("paciente.id_paciente"), F.col("paciente_cpf")
    dated = F.filter("condicoes", lambda c: _filled(c["data_diagnostico"]))
    invalid = F.filter(dated, lambda c: diagnosis_date(c["data_diagnostico"]).isNull())
    encounters = (
        enc.join(_keys(known, "_id_known", _id="id"), pid == F.col("_id"), "left")
        .join(_keys(known, "_cpf_known", _cpf="cpf"), cpf == F.col("_cpf"), "left")
        .join(_keys(known, "_pair_known", _c="cpf", _i="id"), (cpf == F.col("_c")) & (pid == F.col("_i")), "left")
    )
    both = _filled(cpf) & _filled(pid)
    out = run_checks(encounters, enc.columns, [
        Check("encontro_sem_data", F.lit(1), _one(F.col("entrada_data").isNull())),
        _missing("encontro_paciente_desconhecido", pid, "_id_known"),
        Check("encontro_cpf_de_outro", _one(both), _one(both & F.col("_cpf_known").isNotNull() & F.col("_pair_known").isNull())),
        Check("diagnostico_data_invalida", F.greatest(F.size(dated), F.lit(0)).cast("long"), F.greatest(F.size(invalid), F.lit(0)).cast("long")),
    ], f"{quarantine}/episodio_assistencial")

    teams = sources.patients.withColumn("equipe", F.explode("equipe_saude_familia"))
    clinic = F.col("equipe.clinica_familia.id_cnes")
    out += run_checks(teams.join(_keys(sources.facilities, "_known", _cnes="id_cnes"), clinic == F.col("_cnes"), "left"), teams.columns,
                      [_missing("clinica_desconhecida", clinic, "_known")], f"{quarantine}/paciente")
    for name, rows, key, lookup, lookup_key, table in (
        ("cadastro_sem_paciente", sources.registrations, "cpf", known, "cpf", "cadastro"),
        ("formulario_sem_vinculo", sources.forms, "id_prontuario_global", sources.bridge, "id_prontuario_global", "pre_natal"),
    ):
        linked = rows.join(_keys(lookup, "_known", _key=lookup_key), F.col(key) == F.col("_key"), "left")
        out += run_checks(linked, rows.columns, [_missing(name, key, "_known")], f"{quarantine}/{table}")
    return enc.sparkSession.createDataFrame(out, "verificacao string, linhas long, falhas long")
