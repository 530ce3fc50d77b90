"""Keep the dated diagnosis history current from a stream of encounters.

New encounter files arriving in the source folder are read as a stream,
flattened to diagnosis rows with the same rule as the batch
``condition_history``, and appended to a Parquet condition table. The file
sink and its checkpoint make the append exactly-once: after a stop or a lost
executor the query restarts from the checkpoint and no file is counted twice.
Late and out-of-order encounters are just more rows: the history has no
time window, so no watermark is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gestar.operators.features.conditions import condition_history
from gestar.sources import schemas


def start_condition_stream(spark: SparkSession, encounters_folder: str, table_path: str, checkpoint_path: str,
                           file_glob: str | None = None, available_now: bool = True,
                           max_files_per_trigger: int | None = None):
    """Start the stream over the encounter files of ``encounters_folder`` (optionally only
    names matching ``file_glob``); with ``available_now`` it processes what is there and stops."""
    reader = spark.readStream.schema(schemas.struct(schemas.SOURCE_SCHEMAS["episodio_assistencial"]))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    encounters = reader.parquet(encounters_folder)
    rows = condition_history(encounters)
    writer = (
        rows.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_condition_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The condition table as written by the stream (only committed files are read)."""
    return spark.read.parquet(table_path)
