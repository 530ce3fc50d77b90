"""Exact top-k search by distributed histogram selection.

For a block of queries, every row is scored. Instead of moving scores, tasks
count them in a few ranges for each query; the summed counts tell which range
holds the k-th best score, and that range is counted again in finer steps until
it is a single value. One last pass keeps the rows that reach it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gestar.sources.storage import WorkTables

#: Scores held at once: queries of a block x candidates of a slice.
CELLS = 1 << 22


def _scores(batches: Iterator[pa.RecordBatch], ids: np.ndarray, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Candidate ids and their scores for each query, slice by slice; a query's own row scores least of all."""
    for batch in batches:
        step = max(1, CELLS // len(ids))
        for first in range(0, batch.num_rows, step):
            part = batch.slice(first, step)
            vectors = part.column("v").flatten().to_numpy().reshape(part.num_rows, -1).astype(np.float64)
            own = part.column("id").to_numpy()
            scores = (queries @ vectors.T).astype(np.int64)  # whole numbers below 2^53 are exact
            scores[ids[:, None] == own[None, :]] = np.iinfo(np.int64).min
            yield own, scores


def _count(ids, queries, low, width, bins, k):
    """Counts of each query's ranges from the top down, as far as this task's own k-th best; the whole table's cannot lie lower."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(ids), bins + 1), np.int64)
        for _, scores in _scores(batches, ids, queries):
            place = np.clip((scores - low[:, None]) // width[:, None], -1, bins)
            place[scores < low[:, None]] = -1
            rows, columns = np.nonzero(place >= 0)
            counts += np.bincount(rows * (bins + 1) + place[rows, columns], minlength=counts.size).reshape(counts.shape)
        above = np.cumsum(counts[:, ::-1], 1)[:, ::-1] - counts
        query, bin_ = np.nonzero((counts > 0) & (above < k))
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(bin_), pa.array(counts[query, bin_])], ["query", "bin", "n"])

    return each


def _best(ids, queries, least, k):
    """This task's k best rows of each query among those that reach its least score."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64)] * 3
        for own, scores in _scores(batches, ids, queries):
            query, place = np.nonzero(scores >= least[:, None])
            new = (query, own[place], scores[query, place])
            held = [np.concatenate(x) for x in zip(held, new)]
            order = np.lexsort((held[1], -held[2], held[0]))
            held = [x[order] for x in held]
            start = np.searchsorted(held[0], held[0])
            held = [x[np.arange(len(start)) - start < k] for x in held]
        yield pa.RecordBatch.from_arrays([pa.array(ids[held[0]]), pa.array(held[1]), pa.array(held[2])], ["query_id", "id", "score"])

    return each


def top_k(rows: DataFrame, is_query: Column, k: int = 5, block: int = 4096, bins: int = 64) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id`` and ``score`` of the ``k`` best rows for each query.

    ``rows`` has ``id`` (long, unique) and ``v`` (whole numbers as array<long>);
    the score is the inner product, which must stay below 2^53. Ties go to the
    smaller id; a query is no candidate of its own, and has fewer than k rows
    only where there are fewer. NULL ids or vectors take no part; a vector
    shorter than others, even an empty one, goes on with zeros. Queries are broadcast in blocks of
    ``block`` rows; any number of blocks is searched.
    """
    spark = rows.sparkSession
    work = WorkTables(spark, "top-k")
    rows = work.keep(rows.where("id IS NOT NULL AND v IS NOT NULL"), "rows")
    size, most, least = rows.agg(F.max(F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x))), F.max(F.size("v")), F.min(F.size("v"))).first()
    if most != least or most == 0:
        rows = rows.withColumn("v", F.concat("v", F.array_repeat(F.lit(0).cast("long"), F.lit(max(most, 1)) - F.size("v"))))
    queries = rows.where(is_query)
    found, last = [], None
    while True:
        some = (queries if last is None else queries.where(F.col("id") > last)).orderBy("id").limit(block).collect()
        if not some:
            break
        last = some[-1].id
        ids, vectors = np.array([r.id for r in some]), np.array([r.v for r in some], np.float64)
        # The k-th best score lies in [low, low + bins * width); need: how many of the range's scores are among the k.
        reach = np.ceil(np.linalg.norm(vectors, axis=1) * (size or 0.0)).astype(np.int64) + 1
        low, width = -reach, -(-2 * reach // bins) + 1
        while True:
            counts = np.zeros((len(ids), bins + 1), np.int64)
            for r in rows.mapInArrow(_count(ids, vectors, low, width, bins, k), "query long, bin long, n long").groupBy("query", "bin").agg(F.sum("n").alias("n")).collect():
                counts[r.query, r.bin] = r.n
            above = np.cumsum(counts[:, ::-1], 1)[:, ::-1]
            # The highest range down to which there are k scores, or the lowest if there are fewer in all.
            at = np.maximum((above >= k).sum(1) - 1, 0)
            low = low + at * width
            if (width == 1).all():
                break
            width = -(-width // bins)
        found.append(work.keep(rows.mapInArrow(_best(ids, vectors, low, k), "query_id long, id long, score long"), f"best-{len(found)}"))
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, id long, score long")
    best = spark.read.parquet(*[f"{work.folder}/best-{i}" for i in range(len(found))])
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors most like each fiftieth vector."""
    whole = F.transform("embedding", lambda x: F.floor(F.lit(256) * x.cast("double")))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").where(finite).select(F.col("vec_id").alias("id"), whole.alias("v"))
    return top_k(rows, F.col("id") % 50 == 0).withColumnRenamed("id", "vec_id")
