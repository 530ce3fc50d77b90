"""Packing documents into training windows of one length by Karmarkar-Karp differencing.

Documents are cut at whole windows; what is left of each is packed. Multiway
differencing keeps partial partitions, each a list of window loads, and always
merges the two least balanced ones with opposing order: the fullest windows of
one meet the emptiest of the other. If the fullest window then exceeds the
capacity, one more window is allowed and the differencing runs again.

Packing happens within the partitions that Spark reads, in groups of bounded
size. Nothing is shuffled, a lost task packs the same way again, and each
group wastes less than a few windows.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gestar.llm.tokens import file_encoder, tokenizer_folder

#: Ends each document.
END_ID = 0


def difference(lengths: list[int], windows: int) -> list[list[int]]:
    """Split items into ``windows`` sets of nearly equal total length; returns the items of each set."""
    # An entry: imbalance (negative, for the heap), a serial number, the loads in rising order and the sets in that order.
    # Sets are chains (first, second) so that merging costs nothing; None is an empty set.
    heap = []
    for i, n in enumerate(lengths):
        loads = np.zeros(windows, np.int64)
        loads[-1] = n
        sets = np.full(windows, None, object)
        sets[-1] = i
        heap.append((-n, i, loads, sets))
    heapq.heapify(heap)
    serial = len(heap)
    while len(heap) > 1:
        (_, _, a, x), (_, _, b, y) = heapq.heappop(heap), heapq.heappop(heap)
        loads, sets = a + b[::-1], x.copy()
        for k, other in enumerate(y[::-1]):
            if other is not None:
                sets[k] = other if sets[k] is None else (sets[k], other)
        order = np.argsort(loads, kind="stable")
        loads, sets = loads[order], sets[order]
        heapq.heappush(heap, (int(loads[0] - loads[-1]), serial, loads, sets))
        serial += 1
    out = []
    for chain in heap[0][3] if heap else [None] * windows:
        items, todo = [], [] if chain is None else [chain]
        while todo:
            x = todo.pop()
            todo.extend(x) if isinstance(x, tuple) else items.append(x)
        out.append(items)
    return out


def fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """The items of each window; no window exceeds ``capacity``, which no item does either."""
    windows = -(-sum(lengths) // capacity)
    while True:
        sets = difference(lengths, windows)
        if all(sum(lengths[i] for i in s) <= capacity for s in sets):
            return [s for s in sets if s]
        windows += 1


def pieces_of(length: int, window: int) -> list[int]:
    """Whole windows, then halves of one, then the rest: short enough for windows to come out nearly full."""
    whole, rest = divmod(length, window)
    halves, rest = divmod(rest, max(1, window // 2))
    return [window] * whole + [max(1, window // 2)] * halves + [rest] * (rest > 0)


PIECES = T.StructType([*[T.StructField(c, T.LongType()) for c in ("start", "length", "doc_tokens", "sequence_id", "offset")],
                      T.StructField("ids", T.BinaryType())])


def _packer(folder: str, window: int, group_windows: int):
    names = ["rest", *PIECES.names]
    types = [pa.null(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        waiting: list[list] = []  # pieces shorter than a window
        load = 0

        def record(rows: list[list]) -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        def packed() -> pa.RecordBatch:
            nonlocal sequence
            for members in fit([row[2] for row in waiting], window):
                offset = 0
                for i in sorted(members):
                    waiting[i][4:6] = sequence, offset
                    offset += waiting[i][2]
                sequence += 1
            return record(waiting)

        for batch in batches:
            types[0] = batch.schema.field("rest").type
            for first in range(0, batch.num_rows, 2000):
                part = batch.slice(first, 2000)
                full = []
                texts = [t or "" for t in part.column("text").to_pylist()]
                for row, ids in zip(part.column("rest").to_pylist(), file_encoder(folder).encode_all(texts)):
                    ids, start = np.append(ids, np.uint32(END_ID)).astype("<u4"), 0
                    for length in pieces_of(len(ids), window):
                        piece = [row, start, length, len(ids), None, 0, ids[start:start + length].tobytes()]
                        start += length
                        if length == window:
                            piece[4] = sequence
                            sequence += 1
                            full.append(piece)
                        else:
                            waiting.append(piece)
                            load += length
                    if load >= group_windows * window:
                        yield packed()
                        waiting, load = [], 0
                yield record(full)
        if waiting:
            yield packed()

    return each


def pack(docs: DataFrame, text_col: str = "text", window: int = 1024, tokenizers: str | None = None, group_windows: int = 96) -> DataFrame:
    """One row for each piece of a document: ``row`` (the columns of ``docs`` but the text, as a struct), ``start``,
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` and ``ids`` (little-endian unsigned 32-bit).

    Each text's ids end with id 0, so NULL and empty texts are one token long.
    Strings of the tokenizer file's added tokens, such as <|endoftext|>, become those tokens.
    No sequence exceeds ``window`` tokens; offsets have no gaps. ``docs`` should
    be read from files, whose partitions stay the same when a task is repeated.
    """
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col])
    rows = docs.select(rest.alias("rest"), F.col(text_col).alias("text"))
    schema = T.StructType([rows.schema["rest"], *PIECES])
    each = _packer(tokenizer_folder(tokenizers), window, group_windows)
    return rows.mapInArrow(each, schema).withColumnRenamed("rest", "row")


def packed_rows(docs: DataFrame) -> DataFrame:
    """Pieces of the rows of ``docs`` with their ids (little-endian unsigned 32-bit)."""
    return pack(docs.select("doc_id", "text")).select("row.doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training windows, with a checksum of its ids."""
    pieces = packed_rows(spark.read.parquet(f"{folder}/documents.parquet"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
