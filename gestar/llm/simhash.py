"""Near duplicates: SimHash fingerprints joined by covering locality-sensitive hashing.

Bit positions get vectors of ``radius + 1`` bits. Each non-zero vector v makes
one mask: the positions whose vector has an odd overlap with v. Up to
``radius`` differing positions never span the whole space, so some mask leaves
all of them out: every pair within the radius agrees under at least one mask,
and no pair is missed.

Rows that agree under a mask are linked by a search that visits each of them
once and emits a tree of links, never all pairs. Where too many agree, they are
split by further masks over the bits that their mask leaves out. A pair within
the radius differs in those bits only, so the guarantee holds for it again.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat
from uuid import uuid4

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gestar.llm.components import components
from gestar.sources.storage import WorkTables

SEED = 42


#: Fingerprints under one masked value above which they are split; linking as many that are unrelated takes about a second.
MOST_TOGETHER = 1 << 14


def covering_masks(radius: int, known: int = 0) -> list[int]:
    """2^(radius + 1) - 1 masks; each keeps the ``known`` bits and about half of the others."""
    size = (1 << (radius + 1)) - 1
    free = [i for i in range(64) if not known >> i & 1]
    vectors = [1 + i % size for i in range(len(free))]
    return [known | sum(1 << i for i, x in zip(free, vectors) if (x & v).bit_count() % 2) for v in range(1, size + 1)]


def fingerprint(text: str | None, shingle_words: int) -> int:
    """A bit is 1 if it is set in over half of the hashes of the text's word shingles; no word gives 0."""
    words = (text or "").encode().lower().split()  # of bytes: only A-Z are lowered, only ASCII white space splits
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 255):  # so many bits fit into one byte's count
        ones += np.unpackbits(hashes[start:start + 255].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.uint8)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``(id, fp)`` for each row; fp holds the 64 bits as a signed long."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(fps.view(np.int64))], ["id", "fp"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(each, "id long, fp long")


def link(fps: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Index pairs that connect all fingerprints within ``radius`` bits of each other, one less than each connected set has."""
    links, left = [], np.arange(len(fps))
    while len(left):
        front, left = left[:1], left[1:]
        while len(front) and len(left):
            reached = []
            for node in front:
                near = np.bitwise_count(fps[left] ^ fps[node]) <= radius
                links += [(int(node), int(x)) for x in left[near]]
                reached.append(left[near])
                left = left[~near]
            front = np.concatenate(reached)
    return links


def _links(radius: int, most: int | None):
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links ``a``-``b`` of rows sorted by mask and masked value. Of a value with over ``most``
        rows, the rows themselves: node ``a`` with its fingerprint and mask, and no ``b``."""
        def out(a: np.ndarray, b: np.ndarray | None, fp: np.ndarray | None = None, mask: np.ndarray | None = None) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.nulls(len(a), pa.int64()) if x is None else pa.array(x) for x in (a, b, fp, mask)], ["a", "b", "fp", "mask"])

        def linked(columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            mask, value, fp, node = columns
            cut = np.flatnonzero((np.diff(mask) != 0) | (np.diff(value) != 0)) + 1
            starts, ends = np.append(0, cut), np.append(cut, len(mask))
            found = []
            for s, e in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
                if most and e - s > most:
                    yield out(node[s:e], None, fp[s:e], mask[s:e])
                else:
                    found += [(node[s + i], node[s + j]) for i, j in link(fp[s:e].view(np.uint64), radius)]
            yield out(*np.array(found, np.int64).reshape(-1, 2).T)

        rest, overfull = [np.empty(0, np.int64)] * 4, None  # a value's rows may go on in the next batch
        for batch in batches:
            columns = [np.concatenate([r, c.to_numpy(zero_copy_only=False).astype(np.int64)]) for r, c in zip(rest, batch.columns)]
            if overfull:
                more = (columns[0] == overfull[0]) & (columns[1] == overfull[1])
                yield out(columns[3][more], None, columns[2][more], columns[0][more])
                columns = [c[~more] for c in columns]
            if len(columns[0]) == 0:
                continue
            last = np.flatnonzero((columns[0] != columns[0][-1]) | (columns[1] != columns[1][-1]))
            cut = last[-1] + 1 if len(last) else 0
            yield from linked([c[:cut] for c in columns])
            rest, overfull = [c[cut:] for c in columns], None
            if most and len(rest[0]) > most:
                overfull = rest[0][0], rest[1][0]
                yield from linked(rest)
                rest = [c[:0] for c in rest]
        yield from linked(rest)

    return each


def _near_pairs(nodes: DataFrame, radius: int, most: int, work: WorkTables) -> DataFrame:
    """Links ``a``-``b`` that connect all ``nodes(fp, node)`` within the radius of each other.

    Two splits leave at most 16 bits free for a radius of 3, so the last step needs no limit.
    """
    def signed(mask: int) -> int:
        return mask - (1 << 64) if mask >> 63 else mask

    masks, pairs = covering_masks(radius), None
    rows = nodes.select("fp", "node", F.explode(F.array(*[F.lit(signed(m)).cast("long") for m in masks])).alias("mask"))
    for step, limit in enumerate((most, most, None)):
        placed = rows.select("mask", F.col("fp").bitwiseAND(F.col("mask")).alias("value"), "fp", "node")
        placed = placed.repartition("mask", "value").sortWithinPartitions("mask", "value")
        found = work.keep(placed.mapInArrow(_links(radius, limit), "a long, b long, fp long, mask long"), f"links-{step}")
        new = found.where("b IS NOT NULL").select("a", "b")
        pairs = new if pairs is None else pairs.union(new)
        full = found.where("b IS NULL").select("fp", F.col("a").alias("node"), "mask")
        if full.isEmpty():
            break
        finer = [(m, f) for m in masks for f in covering_masks(radius, m)]
        table = nodes.sparkSession.createDataFrame([(signed(m), signed(f)) for m, f in finer], "mask long, finer long")
        rows, masks = full.join(F.broadcast(table), "mask").select("fp", "node", F.col("finer").alias("mask")), sorted({f for _, f in finer})
    return pairs


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, radius: int = 3,
                    most_together: int = MOST_TOGETHER) -> DataFrame:
    """``(id, fp, component_id)`` for each row.

    Rows link when their fingerprints differ in at most ``radius`` bits;
    component_id is the smallest id that links reach. NULL, empty and blank
    texts all have fingerprint 0 and link like any other. A row without an id
    keeps its fingerprint and takes its group's component; a group without any
    id has none.
    """
    work = WorkTables(docs.sparkSession, "near-duplicates")
    prints = work.keep(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    # Copies share a fingerprint; from here on each fingerprint is one node, named by its smallest id.
    nodes = work.keep(prints.groupBy("fp").agg(F.min("id").alias("node")), "nodes")
    roots = components(_near_pairs(nodes.where("node IS NOT NULL"), radius, most_together, work), work)
    named = nodes.join(roots, "node", "left").select("fp", F.coalesce("root", "node").alias("component_id"))
    return prints.join(named, "fp").select("id", "fp", "component_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of each document."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs``, that with the smallest doc_id, of each set of near duplicates. A row without an id is known by its text."""
    key = f"key-{uuid4().hex}"
    keyed = docs.withColumn(key, F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")))
    stays = near_duplicates(keyed, key).where("id = component_id").select(F.col("id").alias(key)).distinct()
    return keyed.join(stays, key, "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])
