"""Exact duplicates: an extendible-hash index on shared files.

Every text gets a 64-bit key. A directory over the keys' leading bits doubles
until no bucket holds more distinct keys than its capacity. Each bucket, a
range of keys, belongs to one task, which reads its entries in key order,
chains texts that collide on a key and compares their bytes.

Copies within one batch of rows are merged before anything is shuffled, so a
text that a third of all rows share reaches its bucket once per batch.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gestar.sources.storage import WorkTables

#: The directory never grows beyond this depth (a million entries), so that it can be broadcast;
#: fuller buckets then just hold longer chains.
MAX_DEPTH = 20


def directory(counts: np.ndarray, capacity: int) -> tuple[int, np.ndarray]:
    """Global depth and the bucket of each prefix of that many bits.

    ``counts`` holds the number of keys under each of 2^d prefixes. A bucket
    over capacity is split on its next bit; the directory doubles when the
    split needs more bits than it has.
    """
    bits = int(math.log2(len(counts)))
    before = np.concatenate([[0], np.cumsum(counts)])
    open_, leaves = [(0, 0)], []
    while open_:
        prefix, depth = open_.pop()
        low, high = prefix << (bits - depth), (prefix + 1) << (bits - depth)
        if before[high] - before[low] > capacity and depth < bits:
            open_ += [(2 * prefix + 1, depth + 1), (2 * prefix, depth + 1)]
        else:
            leaves.append(depth)
    depth = max(leaves)
    return depth, np.repeat(np.arange(len(leaves)), [1 << (depth - d) for d in leaves])


def _local_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group equal texts of each batch; the row with the largest id carries the text and the group's size."""
    serial = TaskContext.get().partitionId() << 33
    for batch in batches:
        ids, texts = batch.column("id").to_pylist(), [t or "" for t in batch.column("text").to_pylist()]
        groups: dict[str, int] = {}
        local = [groups.setdefault(t, len(groups)) for t in texts]
        best, size = [-1] * len(groups), [0] * len(groups)
        for row, g in enumerate(local):
            size[g] += 1
            if best[g] < 0 or ids[row] is not None and (ids[best[g]] is None or ids[row] > ids[best[g]]):
                best[g] = row
        raw = [t.encode() for t in groups]
        sha = [hashlib.sha256(t).hexdigest() for t in raw]
        key = np.array([xxhash.xxh64_intdigest(t) for t in raw], np.uint64).view(np.int64)
        top = [best[g] == row for row, g in enumerate(local)]
        yield pa.RecordBatch.from_arrays([
            batch.column("rest"), batch.column("id"),
            pa.array([serial + g for g in local], pa.int64()), pa.array(top),
            pa.array([sha[g] for g in local]), pa.array(key[local]),
            pa.array([t if is_top else None for t, is_top in zip(texts, top)], pa.string()),
            pa.array([size[g] for g in local], pa.int64()),
        ], ["rest", "id", "group", "top", "sha", "key", "text", "size"])
        serial += len(groups)


_DECISION = "group long, keep_id long, group_size long, winner boolean"


def _by_text(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[tuple[str, list]]:
    """Each text with the entries that have it. Rows come in key order; the different texts of a key are chained and told apart by their bytes."""
    key, chains = None, {}
    for batch in batches:
        for k, text, *entry in zip(*(batch.column(c).to_pylist() for c in ("key", "text", *columns))):
            if k != key:
                yield from chains.items()
                key, chains = k, {}
            chains.setdefault(text, []).append(entry)  # equal only if all bytes are
    yield from chains.items()


def _chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What becomes of each group of equal texts."""
    out = []

    def flushed() -> pa.RecordBatch:
        columns = list(zip(*out)) or [()] * 4
        out.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.bool_()))],
            ["group", "keep_id", "group_size", "winner"])

    for _, entries in _by_text(batches, "id", "group", "size"):
        keep, total = max((i for i, _, _ in entries if i is not None), default=None), sum(n for _, _, n in entries)
        winner = next(g for i, g, _ in entries if i == keep)
        out += [(g, keep, total, g == winner) for _, g, _ in entries]
        if len(out) >= 10_000:
            yield flushed()
    yield flushed()


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The row that stays of each text."""
    types: list[pa.DataType] = []

    def typed() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            types[:] = batch.schema.field("rest").type, pa.string()
            yield batch

    rows, load = [], 0
    for text, entries in _by_text(typed(), "id", "rest"):
        rows.append((max(entries, key=lambda e: (e[0] is not None, e[0] or 0))[1], text))
        load += len(text)
        if len(rows) >= 10_000 or load >= 1 << 24:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["rest", "text"])
            rows, load = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["rest", "text"])


def _index(docs: DataFrame, id_col: str, text_col: str, capacity: int, work: WorkTables) -> tuple[DataFrame, DataFrame]:
    """All rows with their local groups, and one entry for each group, dealt to the tasks that own their buckets."""
    spark = docs.sparkSession
    # The whole row travels in one struct, so that no column of the table can clash with ours.
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    rows = docs.select(F.struct(*others).alias("rest"), F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType([rows.schema["rest"], *T.StructType.fromDDL(
        "id long, group long, top boolean, sha string, key long, text string, size long")])
    entries = work.keep(rows.mapInArrow(_local_groups, schema), "entries")

    keys = entries.where("top").select("key").distinct()
    n = keys.count()
    bits = min(MAX_DEPTH, max(1, math.ceil(math.log2(max(n, 1) / capacity + 1)) + 3))
    counts = np.zeros(1 << bits, np.int64)
    for prefix, count in keys.groupBy(F.shiftrightunsigned("key", 64 - bits)).count().collect():  # 2^bits rows at most
        counts[prefix] = count
    depth, buckets = directory(counts, capacity)
    if depth:
        lookup = spark.createDataFrame([(i, int(b)) for i, b in enumerate(buckets)], "prefix long, bucket long")
        placed = entries.where("top").withColumn("prefix", F.shiftrightunsigned("key", 64 - depth)).join(F.broadcast(lookup), "prefix")
    else:
        placed = entries.where("top").withColumn("bucket", F.lit(0).cast("long"))
    return entries, placed.select("bucket", "key", "text", "id", "group", "size", "rest").repartition("bucket").sortWithinPartitions("bucket", "key")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 2048) -> DataFrame:
    """One row per row of ``docs``: ``row`` (its columns but the text, as a struct), ``text``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when all their bytes are; NULL counts as empty. Of equal
    texts the row with the largest id is kept, and exactly one where ids repeat
    or are all NULL. ``text`` is set on every kept row. No rows give no rows.
    """
    work = WorkTables(docs.sparkSession, "exact-dedup")
    entries, owned = _index(docs, id_col, text_col, capacity, work)
    index = work.keep(owned.drop("rest").mapInArrow(_chains, _DECISION), "index")
    return entries.join(index, "group").select(
        F.col("rest").alias("row"), "text", "keep_id", "group_size",
        (F.col("top") & F.col("winner")).alias("kept"), F.col("sha").alias("text_sha256"))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, which copy of its text stays, and how many copies there are."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return exact_duplicates(docs).select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def without_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text no row with a larger id repeats. NULL texts come back as empty ones.

    The tasks that compare the texts also return the rows that stay, so each text moves once."""
    entries, owned = _index(docs, "doc_id", "text", 2048, WorkTables(docs.sparkSession, "exact-dedup"))
    kept = owned.mapInArrow(_kept, T.StructType([entries.schema["rest"], T.StructField("text", T.StringType())]))
    return kept.select(*[F.col("text") if c == "text" else F.col(f"rest.`{c}`").alias(c) for c in docs.columns])
