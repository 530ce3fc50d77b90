"""Live alerts on raised blood pressure in prenatal visits.

Encounters are read as a stream. Each batch adds its visits to a table and then
judges anew the patients that it concerns: those with a new visit, and those whose
30 days without a return ended as the calendar moved on, though no record of theirs
came. A batch writes all alerts that these patients now have, in a folder of its own
number; a patient's newest batch holds what counts. So late visits add the alerts
they prove and withdraw those they disprove, and a batch that runs again after a
stop only writes the same folder again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gestar.operators.pregnancies import is_start_condition
from gestar.operators.visits import primary_care_visits
from gestar.rules import DEFAULT_RULES, Rules
from gestar.sources import schemas
from gestar.sources.storage import path_exists

VISIT = "id_hci string, id_paciente string, entrada_data date, pressao_sistolica double, pressao_diastolica double, alterada boolean"
ALERT = "id_hci string, alerta string, id_paciente string, data_alerta date, pressao_sistolica double, pressao_diastolica double"
CLOCK = "ultima_data date"

#: A raised reading repeats an earlier one at most so many days old; a patient should return within so many days.
REPEAT_DAYS, RETURN_DAYS = 294, 30


def pressure_visits(encounters: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Dated primary-care visits of known patients, ``alterada`` where a pregnant patient's pressure was raised."""
    pregnant = encounters.where(F.exists("condicoes", lambda c: is_start_condition(c, rules))).select("id_hci", F.lit(True).alias("gestante"))
    raised = (F.col("pressao_sistolica") >= rules.bp_raised_sys) | (F.col("pressao_diastolica") >= rules.bp_raised_dia)
    complete = F.col("pressao_sistolica").isNotNull() & F.col("pressao_diastolica").isNotNull()
    visits = primary_care_visits(encounters, rules).where("id_paciente IS NOT NULL AND entrada_data IS NOT NULL").join(pregnant, "id_hci", "left")
    return visits.select("id_hci", "id_paciente", "entrada_data", "pressao_sistolica", "pressao_diastolica",
                         (complete & raised & F.col("gestante").isNotNull()).alias("alterada"))


def pressure_alerts(visits: DataFrame, latest: F.Column) -> DataFrame:
    """The alerts that ``visits`` (all of each patient) give while ``latest`` is the newest day known.

    Days are compared, not visits, so that a patient id that many people share stays bounded."""
    days = visits.groupBy("id_paciente", "entrada_data").agg(F.max("alterada").alias("dia_alterado"))
    by_day = Window.partitionBy("id_paciente").orderBy("entrada_data")
    before = F.max(F.when(F.col("dia_alterado"), F.col("entrada_data"))).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    due = F.date_add("entrada_data", RETURN_DAYS)
    back = F.lead("entrada_data").over(by_day)
    days = days.withColumns({"repetida": F.datediff("entrada_data", before) <= REPEAT_DAYS, "sem_retorno": (due <= latest) & (back.isNull() | (back > due))})
    alerts = F.array_compact(F.array(
        F.when(F.col("repetida"), F.struct(F.lit("pa_alterada_repetida").alias("alerta"), F.col("entrada_data").alias("data_alerta"))),
        F.when(F.col("sem_retorno"), F.struct(F.lit("sem_retorno").alias("alerta"), due.alias("data_alerta")))))
    found = visits.where("alterada").join(days.where("dia_alterado"), ["id_paciente", "entrada_data"])
    return found.withColumn("a", F.explode(alerts)).select(
        "id_hci", "a.alerta", "id_paciente", "a.data_alerta", "pressao_sistolica", "pressao_diastolica")


def _table(spark: SparkSession, path: str, ddl: str, before: int | None = None) -> DataFrame:
    """A table written batch by batch; with ``before``, only what earlier batches wrote."""
    schema = schemas.struct(f"{ddl}, lote long")
    df = spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
    return df if before is None else df.where(F.col("lote") < before)


def start_pressure_alerts(spark: SparkSession, encounters_folder: str, tables: str, checkpoint: str, file_glob: str | None = None,
                          available_now: bool = True, max_files_per_trigger: int | None = None, rules: Rules = DEFAULT_RULES):
    """Start the stream over the encounter files of a folder; its tables lie under ``tables``. See ``read_pressure_alerts``."""
    reader = spark.readStream.schema(schemas.struct(schemas.SOURCE_SCHEMAS["episodio_assistencial"]))
    for option, value in (("pathGlobFilter", file_glob), ("maxFilesPerTrigger", max_files_per_trigger)):
        if value:
            reader = reader.option(option, value)

    def update(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession

        def put(df: DataFrame, table: str) -> None:
            df.write.mode("overwrite").parquet(f"{tables}/{table}/lote={number}")

        old = _table(session, f"{tables}/relogio", CLOCK, number).agg(F.max("ultima_data")).first()[0]
        put(batch.agg(F.max("entrada_data").alias("ultima_data")), "relogio")
        put(pressure_visits(batch, rules), "visitas")
        latest = _table(session, f"{tables}/relogio", CLOCK, number + 1).agg(F.max("ultima_data")).first()[0]
        visits = _table(session, f"{tables}/visitas", VISIT, number + 1)
        due = F.date_add("entrada_data", RETURN_DAYS)
        passed = F.col("alterada") & (due <= F.lit(latest)) & (F.lit(old).isNull() | (due > F.lit(old)))
        concerned = visits.where((F.col("lote") == number) | passed).select("id_paciente").distinct()
        alerts = pressure_alerts(visits.join(concerned, "id_paciente", "left_semi"), F.lit(latest))
        # A row without an encounter says that the patient was judged, also where no alert is left.
        put(alerts.unionByName(concerned, allowMissingColumns=True), "alertas")

    writer = reader.parquet(encounters_folder).writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_pressure_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """One row per raised reading and alert that stands now: repeated within 294 days, or no visit in the next 30."""
    rows = _table(spark, f"{tables}/alertas", ALERT)
    newest = rows.groupBy("id_paciente").agg(F.max("lote").alias("lote"))
    return rows.join(newest, ["id_paciente", "lote"]).where("id_hci IS NOT NULL").select(*schemas.columns(ALERT))
