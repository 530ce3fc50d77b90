"""Scans of the source tables and of the history tables.

Every source is read with its declared schema after its file schema has been
checked against it, so a missing or mistyped column fails the job instead of
turning into NULLs.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from gestar.sources import schemas
from gestar.sources.storage import path_exists


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or stores it with another type."""


def _compatible(actual: DataType, declared: DataType) -> bool:
    if isinstance(declared, StructType):
        if not isinstance(actual, StructType):
            return False
        found = {f.name: f.dataType for f in actual.fields}
        return all(f.name in found and _compatible(found[f.name], f.dataType) for f in declared.fields)
    if isinstance(declared, ArrayType):
        return isinstance(actual, ArrayType) and _compatible(actual.elementType, declared.elementType)
    return actual == declared


def table_path(spark: SparkSession, location: str, name: str) -> str:
    """``<location>/<name>.parquet`` when present, else the folder ``<location>/<name>``."""
    base = location.rstrip("/")
    with_suffix = f"{base}/{name}.parquet"
    return with_suffix if path_exists(spark, with_suffix) else f"{base}/{name}"


def read_source(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Read one source table with its declared (nested) schema; a missing table fails the job."""
    declared = schemas.struct(schemas.SOURCE_SCHEMAS[name])
    path = table_path(spark, location, name)
    if not path_exists(spark, path):
        raise FileNotFoundError(f"source table {name!r} not found under {location}")
    actual = spark.read.parquet(path).schema  # footer only
    missing = [f.name for f in declared.fields if f.name not in actual.fieldNames()]
    wrong = [
        f.name for f in declared.fields
        if f.name in actual.fieldNames() and not _compatible(actual[f.name].dataType, f.dataType)
    ]
    if missing or wrong:
        raise SchemaMismatch(f"{name}: missing columns {missing}, mistyped columns {wrong}")
    return spark.read.schema(declared).parquet(path)


@dataclass
class Sources:
    """The source tables of one snapshot build."""

    encounters: DataFrame
    patients: DataFrame
    risk_codes: DataFrame
    facilities: DataFrame
    registrations: DataFrame
    bridge: DataFrame
    forms: DataFrame
    stock: DataFrame
    requests: DataFrame
    referrals: DataFrame
    home_visits: DataFrame
    emergencies: DataFrame


_FIELDS = {
    "encounters": "episodio_assistencial",
    "patients": "paciente",
    "risk_codes": "cids_risco_gestacional",
    "facilities": "estabelecimento",
    "registrations": "cadastro",
    "bridge": "acto",
    "forms": "pre_natal",
    "stock": "movimento",
    "requests": "solicitacoes",
    "referrals": "encaminhamentos",
    "home_visits": "visitas_acs_gestacao_historico",
    "emergencies": "consultas_emergenciais_historico",
}


def load_sources(spark: SparkSession, location: str) -> Sources:
    """Read every source table of a folder with its declared schema."""
    return Sources(**{field: read_source(spark, name, location) for field, name in _FIELDS.items()})


def scan_sources(spark: SparkSession, location: str, validate: bool = True) -> DataFrame:
    """Row count of every source table; optionally checks that ``id_hci`` is a non-null key.

    All counts come from one job: the per-table counts are unioned before the action.
    """
    parts = []
    for name in schemas.SOURCE_SCHEMAS:
        df = read_source(spark, name, location)
        parts.append(df.agg(F.count(F.lit(1)).alias("linhas")).select(F.lit(name).alias("tabela"), "linhas"))
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    if validate:
        enc = read_source(spark, "episodio_assistencial", location)
        check = enc.agg(
            F.count(F.lit(1)).alias("n"),
            F.count("id_hci").alias("filled"),
            F.count_distinct("id_hci").alias("distinct"),
        ).first()
        if check["filled"] != check["n"] or check["distinct"] != check["n"]:
            raise SchemaMismatch(
                f"episodio_assistencial.id_hci must be non-null and unique: {check['n']} rows, "
                f"{check['filled']} filled, {check['distinct']} distinct"
            )
    return counts.select("tabela", F.col("linhas").cast("long"))


def read_snapshot(
    spark: SparkSession, location: str, table: str, dates: list[date] | None = None
) -> DataFrame:
    """Read a history table (``gestacoes``, ``atendimentos`` or ``linha_tempo``) at given dates.

    The date filter is on the partition column, so only those folders are listed and read.
    """
    ddl = schemas.HISTORY_SCHEMAS[table]
    declared = schemas.struct(ddl)
    path = f"{location.rstrip('/')}/{table}"
    if not path_exists(spark, path):
        df = spark.createDataFrame([], declared)
    else:
        df = spark.read.schema(declared).parquet(path)
    if dates is not None:
        df = df.where(F.col("data_snapshot").isin(list(dates)))
    return df.select(*declared.fieldNames())
