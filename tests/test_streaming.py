"""The condition stream appends each encounter file once, across restarts."""

import tempfile
from collections import Counter

from pyspark.sql import functions as F

from gestar.operators.features.conditions import condition_history
from gestar.sources.readers import read_source
from gestar.streaming.conditions import read_condition_table, start_condition_stream


def _multiset(df):
    return Counter(tuple(r) for r in df.collect())


def test_stream_restarts_without_duplicates(spark, small_dir):
    enc = read_source(spark, "episodio_assistencial", small_dir)
    inbox = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Late rows: the second file holds older encounters than the first.
    enc.where(F.year("entrada_data") >= 2023).write.mode("append").parquet(f"{inbox}/part1")
    q = start_condition_stream(spark, f"{inbox}/part1", f"{out}/table", f"{out}/ck")
    q.awaitTermination()
    q = start_condition_stream(spark, f"{inbox}/part1", f"{out}/table", f"{out}/ck")
    q.awaitTermination()
    first = read_condition_table(spark, f"{out}/table")
    assert _multiset(first) == _multiset(condition_history(enc.where(F.year("entrada_data") >= 2023)))
    rest = enc.where((F.year("entrada_data") < 2023) | F.col("entrada_data").isNull())
    rest.write.mode("append").parquet(f"{inbox}/part1")
    q = start_condition_stream(spark, f"{inbox}/part1", f"{out}/table", f"{out}/ck")
    q.awaitTermination()
    assert _multiset(read_condition_table(spark, f"{out}/table")) == _multiset(condition_history(enc))
