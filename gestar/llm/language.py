"""Language identification by cross-parsing entropy.

For each language, a suffix automaton of labelled text knows every string that
occurs in it. A new text is parsed greedily into the longest phrases that the
automaton knows: the closer the language, the longer the phrases and the fewer
they are. The language that needs the fewest phrases per character wins.

Automata are walked for many stretches of text at once, one table lookup for
each character, so whole texts are read at the speed of memory.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Stretches of this many characters are parsed side by side; a phrase ends at a stretch's end.
STRETCH = 512
#: Characters that one round of parsing holds in memory.
ROUND = 1 << 22
#: Symbols: everything between words, and letters that are rare or missing in the samples.
GAP, RARE = 0, 1


def suffix_automaton(text: list[int], symbols: int) -> np.ndarray:
    """Transitions of the automaton that accepts every substring of ``text``; state 0 is the start, -1 means none."""
    step = [[-1] * symbols]
    link, longest, last = [-1], [0], 0
    for c in text:
        new = len(step)
        step.append([-1] * symbols)
        longest.append(longest[last] + 1)
        link.append(0)
        p, last = last, new
        while p >= 0 and step[p][c] < 0:
            step[p][c] = new
            p = link[p]
        if p >= 0:
            q = step[p][c]
            if longest[q] == longest[p] + 1:
                link[new] = q
            else:
                twin = len(step)
                step.append(step[q][:])
                longest.append(longest[p] + 1)
                link.append(link[q])
                link[q] = link[new] = twin
                while p >= 0 and step[p][c] == q:
                    step[p][c] = twin
                    p = link[p]
    return np.array(step, np.int32)


def _symbols(samples: tuple[str, ...]) -> np.ndarray:
    """The symbol of each code point below 65536; letters of either case are one symbol."""
    table = np.full(1 << 16, GAP, np.uint8)
    seen = Counter(c for s in samples for c in s.lower() if c.isalpha() and ord(c) < 1 << 16)
    # The most frequent letters get symbols of their own; a script with very many leaves the rest as rare.
    letters = sorted(seen, key=lambda c: (-seen[c], c))[:255 - RARE]
    code = {c: RARE + 1 + i for i, c in enumerate(letters)}
    for point in range(1 << 16):
        if (c := chr(point)).isalpha():
            table[point] = code.get(c.lower(), RARE)
    return table


class Parser:
    """Counts phrases against the samples of all languages."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.languages = [language for language, _ in samples]
        self.table = _symbols(tuple(text for _, text in samples))
        self.width = max(int(self.table.max()), RARE) + 1
        self.walks = []
        for _, text in samples:
            known = suffix_automaton(self.codes(text)[0].tolist(), self.width)
            # A move that fails ends the phrase and starts the next from state 0; 1 in the lowest bit counts it.
            start = np.where(known[0] < 0, 0, known[0])
            self.walks.append(np.where(known < 0, 2 * start + 1, 2 * known).astype(np.int32).ravel())

    def codes(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of ``text`` without repeated gaps, and the place in ``text`` of each."""
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        symbols = self.table[points & 0xFFFF]
        if (far := np.flatnonzero(points >= 1 << 16)).size:
            symbols[far] = [RARE if chr(p).isalpha() else GAP for p in points[far]]
        keep = np.flatnonzero((symbols != GAP) | (np.append(GAP, symbols[:-1]) != GAP))
        return symbols[keep], keep

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text: phrases by language, symbols read, and whether it has a letter."""
        symbols, place = self.codes("\n".join(texts))
        bounds = np.searchsorted(place, np.cumsum([0] + [len(t) + 1 for t in texts]))
        read = np.diff(bounds)
        letters = np.add.reduceat(np.append(symbols != GAP, False), bounds[:-1]) * (read > 0) > 0
        count = -(-read // STRETCH)
        owner = np.repeat(np.arange(len(texts)), count)
        first = np.repeat(bounds[:-1] - STRETCH * (np.cumsum(count) - count), count) + STRETCH * np.arange(count.sum())
        length = np.minimum(STRETCH, np.repeat(bounds[1:], count) - first)
        order = np.argsort(-length, kind="stable")
        first, length, owner = first[order], length[order], owner[order]
        alive = np.searchsorted(-length, -np.arange(STRETCH), side="left")  # stretches longer than i
        out = np.zeros((len(texts), len(self.walks)))
        for k, walk in enumerate(self.walks):
            state, ends = np.zeros(len(first), np.int32), np.ones(len(first), np.int32)
            for i, n in enumerate(alive):
                if n == 0:
                    break
                move = walk[(state[:n] * self.width) + symbols[first[:n] + i]]
                ends[:n] += move & 1
                state[:n] = move >> 1
            out[:, k] = np.bincount(owner, ends, len(texts))
        return out, read, letters


@lru_cache(maxsize=2)
def parser(samples: tuple[tuple[str, str], ...]) -> Parser:
    """Each Python worker builds the automata once."""
    return Parser(samples)


def sample_languages(docs: DataFrame, text: Column, lang: Column, order: Column, rows: int = 40, chars: int = 500) -> tuple[tuple[str, str], ...]:
    """Labelled text of each language: the first ``chars`` characters of its first ``rows`` rows by ``order``.

    This is all that an automaton learns from, however large the table is.
    Rows with NULL or blank text or a NULL label teach nothing.
    """
    labelled = docs.select(lang.alias("lang"), order.alias("order"), F.substring(text, 1, chars).alias("text")).where("lang IS NOT NULL AND trim(text) <> ''")
    place = F.row_number().over(Window.partitionBy("lang").orderBy("order", "text"))
    first = labelled.withColumn("place", place).where(F.col("place") <= rows).groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "text"))).alias("texts"))
    return tuple((r.lang, "\n".join(t.text for t in r.texts)) for r in first.orderBy("lang").collect())


def identify(docs: DataFrame, samples: tuple[tuple[str, str], ...], text_col: str = "text") -> DataFrame:
    """``docs`` without its text, as struct ``row``, with ``text``, ``lang_pred`` and ``score``.

    ``score`` tells how many phrases fewer the winner needs than the next
    language, as a share: 0 for a tie, near 1 for no doubt. Ties go to the
    language first in the alphabet. NULL texts and texts without a letter are
    ``und`` with score 0; so are all texts where nothing could be learned. A
    single known language wins with score 1.
    """
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            lang, score, first = ["und"] * len(texts), np.zeros(len(texts)), 0
            reach = np.cumsum([len(t) + 1 for t in texts])
            while samples and first < len(texts):
                last = max(first + 1, int(np.searchsorted(reach, (reach[first - 1] if first else 0) + ROUND)))
                model = parser(samples)
                phrases, _, letters = model.phrases(texts[first:last])
                best = phrases.argmin(1)
                ranked = np.sort(phrases, 1)
                margin = 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1) if len(samples) > 1 else np.ones(len(best))
                for i in np.flatnonzero(letters):
                    lang[first + i], score[first + i] = model.languages[best[i]], margin[i]
                first = last
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lang), pa.array(score)], [*batch.schema.names, "lang_pred", "score"])

    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col])
    rows = docs.select(others.alias("row"), F.col(text_col).alias("text"))
    return rows.mapInArrow(each, T.StructType([*rows.schema, *T.StructType.fromDDL("lang_pred string, score double")]))


def _learned(docs: DataFrame) -> tuple[tuple[str, str], ...]:
    """Samples of the three quarters of ``documents`` that are not held out."""
    return sample_languages(docs.where(~_held_out("doc_id")), F.col("text"), F.col("lang"), F.xxhash64("doc_id"))


def _held_out(doc_id: str) -> Column:
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from the labels of the documents that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = identify(docs.select("doc_id", "text"), _learned(docs))
    return found.select("row.doc_id", F.coalesce(_held_out("row.doc_id"), F.lit(False)).alias("held_out"), "lang_pred", "score")


def with_language(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text has a letter; NULL texts go.

    A NULL ``lang`` is filled with the language found. It stays NULL where no
    row has a label to learn from.
    """
    found = identify(docs, _learned(docs)).where(F.col("text").rlike(r"\p{L}"))
    known = {"text": F.col("text"), "lang": F.coalesce("row.lang", F.nullif("lang_pred", F.lit("und")))}
    return found.select(*[known.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
