"""From raw documents to packed training windows, in five stages."""

from pyspark.sql import DataFrame, SparkSession

from gestar.llm.exact_dedup import without_duplicates
from gestar.llm.language import with_language
from gestar.llm.mixing import mixed_rows
from gestar.llm.packing import packed_rows
from gestar.llm.simhash import without_near_duplicates
from gestar.sources.storage import WorkTables

#: Each stage takes (spark, docs, folder). All but the last return the columns of ``docs``.
STAGES = [
    ("language", lambda spark, docs, folder: with_language(docs)),
    ("exact_duplicates", lambda spark, docs, folder: without_duplicates(docs)),
    ("near_duplicates", lambda spark, docs, folder: without_near_duplicates(docs)),
    ("mixing", lambda spark, docs, folder: mixed_rows(docs)),
    ("packing", lambda spark, docs, folder: packed_rows(docs)),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents of ``sf_dir``; each works on what the one before it has written."""
    work = WorkTables(spark, "corpus-pipeline")
    docs, last = spark.read.parquet(f"{sf_dir}/documents.parquet"), None
    for name, stage in STAGES:
        with WorkTables.step():
            docs = work.keep(stage(spark, docs, sf_dir), name)
        if last:
            work.drop(last)
        last = name
    return docs
