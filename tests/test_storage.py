"""What the steps of a long job leave behind."""

import time

from pyspark.sql import functions as F

from gestar.sources.storage import WorkTables


def test_finished_steps_leave_no_shuffle_files(spark):
    known = spark.sparkContext._jsc.sc().env().mapOutputTracker().shuffleStatuses
    work, before = WorkTables(spark, "steps"), known().size()
    for n in range(8):
        work.cut(spark.range(50).withColumn("k", F.col("id") % (n + 2)).groupBy("k").count())
    until = time.time() + 20
    while known().size() > before + 1 and time.time() < until:  # Spark removes them in the background
        time.sleep(0.2)
    work.close()
    assert known().size() <= before + 1  # the last step may still be reported on
