"""Phrases whose words occur together far more often than chance, mined with Rabin-Karp fingerprints.

A task joins the texts of a block into one array of bytes. Prefix polynomials over
it give every word's fingerprint, and prefix polynomials over those give every
phrase's, each by one subtraction. Tasks count fingerprints; a shuffle adds the
counts up and keeps a pointer to one document that holds the phrase. Phrases whose
fingerprints collide differ in a second one, made of the words' own bytes.

A phrase can only be frequent if all phrases within it are, so each pass skips what
holds an infrequent shorter one. The skipping uses a bit table of fixed size: where
fingerprints share a bit, too much is counted, never too little. Only frequent
phrases ever exist as text: they are spelled from the documents pointed to.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gestar.sources.storage import WorkTables

#: Bits of the table of frequent fingerprints; its 2^27 bits take 16 MB. More bits skip more where a corpus has very many frequent phrases.
FILTER_BITS = 27
#: Bytes of text that a task counts at once.
BLOCK_BYTES = 1 << 22
#: Stands for the id of a row that has none.
NO_ID = -(1 << 63)

#: What a byte does: part of a word, white space between words, end of a piece.
IN_WORD, SPACE, END = 0, 1, 2
KIND = np.zeros(256, np.uint8)
KIND[[0x20, 0x09]] = SPACE
KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = END
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_draw = np.random.default_rng(7)
#: Each byte's value in the polynomials, whose odd base has an inverse modulo 2^64.
VALUES = _draw.integers(1, 1 << 63, 256, np.uint64)
BASE = int(_draw.integers(1 << 62, 1 << 63)) | 1


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class Polynomials:
    """Fingerprints of spans of a sequence, modulo 2^64."""

    def __init__(self, values: np.ndarray):
        self.prefix = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(BASE, len(values)), out=self.prefix[1:], dtype=np.uint64)
        self.back = powers(pow(BASE, -1, 1 << 64), len(values) + 1)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.prefix[ends] - self.prefix[starts]) * self.back[starts]


class Block:
    """The words of some texts."""

    def __init__(self, texts: list[str], salt: int):
        encoded = [t.encode() for t in texts]
        # Eight more bytes, so that eight can be read from any place.
        self.bytes = LOWER[np.frombuffer(b"\n".join([*encoded, bytes(8)]), np.uint8)]
        self.text_starts = np.cumsum([0, *[len(t) + 1 for t in encoded]])
        kind = KIND[self.bytes]
        kind[-8:] = END
        edges = np.flatnonzero(np.diff((kind == IN_WORD).view(np.int8), prepend=np.int8(0)))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.piece = np.cumsum(kind == END)[self.starts]
        words = Polynomials(VALUES[self.bytes]).spans(self.starts, self.ends)
        self.phrases = Polynomials(words ^ (words >> np.uint64(29)))
        self.others = Polynomials(self._own_bytes())
        self.salt = np.uint64(salt)

    def _own_bytes(self) -> np.ndarray:
        """A value for each word from its length and its first and last eight bytes."""
        eight = np.ndarray(len(self.bytes) - 7, "<u8", self.bytes, strides=(1,))
        length = self.ends - self.starts
        short = (8 * np.maximum(8 - length, 0)).astype(np.uint64)
        first = eight[self.starts] << short
        last = np.where(length > 8, eight[np.maximum(self.ends - 8, 0)], np.uint64(0))
        return (first * np.uint64(0xC2B2AE3D27D4EB4F) ^ last) * np.uint64(0x9E3779B97F4A7C15) + length.astype(np.uint64)

    def fingerprints(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and fingerprint of each phrase of ``size`` words."""
        first = np.arange(max(0, len(self.starts) - size + 1))
        first = first[self.piece[first] == self.piece[first + size - 1]]
        prints = self.phrases.spans(first, first + size)
        # The low bits of a polynomial modulo 2^64 depend on few bits of its values; mixing spreads all of them.
        prints = (prints ^ (prints >> np.uint64(32)) ^ self.salt) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(size)
        return first, prints ^ (prints >> np.uint64(31))

    def second(self, first: np.ndarray, size: int) -> np.ndarray:
        """The second fingerprint of phrases of ``size`` words: 32 bits, never 0."""
        return self.others.spans(first, first + size) >> np.uint64(32) | np.uint64(1)

    def starts_of(self, size: int, frequent: Frequent) -> np.ndarray:
        """Whether each word begins a phrase of ``size`` words that may be frequent."""
        good = np.zeros(len(self.starts), bool)
        first, prints = self.fingerprints(size)
        good[first] = frequent.has(prints)
        return good

    def text_of(self, first: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.text_starts, self.starts[first], side="right") - 1

    def spell(self, first: np.ndarray, size: int) -> list[str]:
        words = [[self.bytes[s:e].tobytes() for s, e in zip(self.starts[first + i], self.ends[first + i])] for i in range(size)]
        return [b" ".join(w).decode() for w in zip(*words)]


def runs(prints: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A place and the length of each run of equal pairs, once sorted. A pair may have several runs where fingerprints collide."""
    order = np.argsort(prints)
    p, o = prints[order], others[order]
    starts = np.flatnonzero(np.concatenate([np.ones(min(1, len(p)), bool), (p[1:] != p[:-1]) | (o[1:] != o[:-1])]))
    return order[starts], np.diff(starts, append=len(p))


class Frequent:
    """A table of bits in which those of all frequent fingerprints are set."""

    def __init__(self, bits: int = FILTER_BITS):
        self.table = np.zeros(1 << bits >> 3, np.uint8)

    def has(self, prints: np.ndarray) -> np.ndarray:
        slot = prints & np.uint64(8 * len(self.table) - 1)
        return self.table[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1 == 1

    def add(self, counts: DataFrame) -> None:
        """Set the bits of all ``fp``. The driver gathers bits, never fingerprints."""
        slot = F.col("fp").bitwiseAND(F.lit(8 * len(self.table) - 1)) + 1
        bits = counts.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
        for r in bits.toLocalIterator():
            start = (r.part - 1) * len(r.bits)
            mine = self.table[start:start + len(r.bits)]
            mine |= np.frombuffer(r.bits, np.uint8)[:len(mine)]


def _pieces(text: str, most: int) -> Iterator[str]:
    """A very long text in parts that end where a piece does."""
    while len(text) > most and (cut := max(text.rfind(chr(c), 0, most) for c in np.flatnonzero(KIND == END))) >= 0:
        yield text[:cut]
        text = text[cut + 1:]
    yield text


def _blocks(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[str, int, Block, np.ndarray]]:
    """Blocks of one language each, with its salt and the ids of their texts."""
    waiting: dict[tuple[str, int], tuple[list, list]] = {}
    load = 0

    def ready() -> Iterator[tuple[str, int, Block, np.ndarray]]:
        for (lang, salt), (texts, ids) in waiting.items():
            yield lang, salt, Block(texts, salt % (1 << 64)), np.array(ids, np.int64)

    for batch in batches:
        for i, lang, salt, text in zip(*(batch.column(c).to_pylist() for c in ("id", "lang", "salt")), batch.column("text")):
            for part in _pieces(text.as_py() or "", most):
                texts, ids = waiting.setdefault((lang, salt), ([], []))
                texts.append(part)
                ids.append(i)
                load += len(part)
                if load >= most:
                    yield from ready()
                    waiting.clear()
                    load = 0
    yield from ready()


COUNTED = "fp long, other long, n long, example long"


def _count(sizes: range, parts: int, frequent: Broadcast | None, block_bytes: int):
    """Counts of the phrases whose phrases of ``parts`` words may all be frequent; a row whose ``other`` is 0 counts a language's words."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, load = [], 0

        def record(*columns: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns], ["fp", "other", "n", "example"])

        def counted() -> pa.RecordBatch:
            prints, others, ids = map(np.concatenate, zip(*waiting))
            at, n = runs(prints, others)
            return record(prints[at], others[at], n, ids[at])

        for _, salt, block, ids in _blocks(batches, block_bytes):
            if not frequent:
                yield record(*np.array([[salt], [0], [len(block.starts)], ids[:1]], np.int64))
            good = block.starts_of(parts, frequent.value) if frequent else None
            for size in sizes:
                first, prints = block.fingerprints(size)
                if frequent:
                    may_be = np.logical_and.reduce([good[first + i] for i in range(size - parts + 1)])
                    first, prints = first[may_be], prints[may_be]
                waiting.append((prints, block.second(first, size), ids[block.text_of(first)]))
                load += len(first)
            if load >= block_bytes:
                yield counted()
                waiting, load = [], 0
        if waiting:
            yield counted()

    return each


def _spell(most_words: int, frequent: Broadcast, block_bytes: int):
    """The text of each phrase that may be frequent."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, _, block, _ in _blocks(batches, block_bytes):
            for size in range(1, most_words + 1):
                first, prints = block.fingerprints(size)
                may_be = frequent.value.has(prints)
                first, prints = first[may_be], prints[may_be]
                others = block.second(first, size)
                at, _ = runs(prints, others)
                columns = [prints[at].view(np.int64), others[at].view(np.int64), [lang] * len(at), np.full(len(at), size, np.int32), block.spell(first[at], size)]
                types = [pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["fp", "other", "lang", "words", "phrase"])

    return each


def frequent_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id", least: int = 100, most_words: int = 5,
                     block_bytes: int = BLOCK_BYTES, filter_bits: int = FILTER_BITS) -> DataFrame:
    """``lang``, ``words``, ``phrase``, ``n``, ``example`` and ``of`` of every phrase of up to ``most_words`` words that occurs ``least`` times in its language.

    ``example`` is the id of a row that holds it (NULL if such rows have none), ``of`` the number of all words of the language.
    A-Z are lower-cased; phrases don't reach over ``.,;:!?`` and line ends. NULL
    texts have no words; a NULL language is 'und'. Repeated rows count each.
    """
    spark = docs.sparkSession
    work, frequent, shared = WorkTables(spark, "frequent-phrases"), Frequent(filter_bits), None
    lang = F.coalesce(F.col(lang_col), F.lit("und"))
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), lang.alias("lang"), F.xxhash64(lang).alias("salt"), F.col(text_col).alias("text"))
    found = []
    for parts, sizes in enumerate((range(1, 2), range(2, 3), range(3, most_words + 1))):
        counts = texts.mapInArrow(_count(sizes, parts, shared, block_bytes), COUNTED).groupBy("fp", "other").agg(F.sum("n").alias("n"), F.min("example").alias("example"))
        found.append(work.keep(counts.where((F.col("n") >= least) | (F.col("other") == 0)), f"words-{sizes.start}"))
        frequent.add(found[-1].where("other != 0"))
        shared = spark.sparkContext.broadcast(frequent)
    counts = reduce(DataFrame.union, found)
    held = work.keep(counts.where("other != 0").select(F.col("example").alias("id")).distinct(), "examples")
    spelled = texts.join(held, "id", "left_semi").select(texts.columns).mapInArrow(_spell(most_words, shared, block_bytes), "fp long, other long, lang string, words int, phrase string")
    totals = found[0].where("other = 0").select(F.col("fp").alias("salt"), F.col("n").alias("of"))
    named = counts.where("other != 0").join(spelled.dropDuplicates(["fp", "other"]), ["fp", "other"]).join(totals, F.xxhash64("lang") == F.col("salt"))
    return named.select("lang", "words", "phrase", "n", F.nullif("example", F.lit(NO_ID)).alias("example"), "of")


def _words(phrase: Column, first: Column, n: Column) -> Column:
    """``n`` words of a phrase from number ``first`` (from 1)."""
    return F.array_join(F.slice(F.split(phrase, " "), first, n), " ")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id", least: int = 100, most_words: int = 5,
                 top: int = 2000, whole_percent: int = 100, block_bytes: int = BLOCK_BYTES, filter_bits: int = FILTER_BITS) -> DataFrame:
    """The ``top`` phrases of 2 to ``most_words`` words of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``, ``example``.

    A phrase that occurs ``a`` times is cut in two parts that occur ``l`` and ``r``
    times among the language's ``n`` words. Its score is 1000 a n / (l r), rounded
    down, at the cut where that is lowest (of equals, the first). A phrase is left
    out if a longer one holds it in at least ``whole_percent`` of its occurrences.
    Order: score and ``a`` falling, then phrase. See ``frequent_phrases`` for odd rows.
    """
    work = WorkTables(docs.sparkSession, "phrases")
    phrases = work.keep(frequent_phrases(docs, text_col, lang_col, id_col, least, most_words, block_bytes, filter_bits), "counts")
    cut = phrases.where("words > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    # Parts of a frequent phrase are frequent, so both are there.
    cut = cut.withColumns({"first": _words(F.col("phrase"), F.lit(1), F.col("k")), "rest": _words(F.col("phrase"), F.col("k") + 1, F.col("words") - F.col("k"))})
    cut = cut.join(phrases.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cut = cut.join(phrases.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    cut = cut.withColumnsRenamed({"n": "a", "of": "n"})
    wide = {c: f"CAST({c} AS DECIMAL(19, 0))" for c in "alrn"}
    score = F.expr(f"(1000 * {wide['a']} * {wide['n']}) DIV ({wide['l']} * {wide['r']})")
    scored = cut.groupBy("lang", "phrase", "a", "n", "example").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    # What holds a phrase most often is one word longer than it.
    fewer = F.col("words") - 1
    held = phrases.where("words > 2").select("lang", "n", F.explode(F.array(_words(F.col("phrase"), F.lit(1), fewer), _words(F.col("phrase"), F.lit(2), fewer))).alias("phrase"))
    held = held.groupBy("lang", "phrase").agg(F.max("n").alias("held"))
    alone = scored.join(held, ["lang", "phrase"], "left").where(F.col("held").isNull() | (100 * F.col("held") < whole_percent * F.col("a")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    return alone.withColumn("rank", rank).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score", "example")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language in the documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "text"))
