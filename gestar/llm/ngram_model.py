"""Katz backoff language model, trained and applied over a whole corpus.

N-gram counts get Good-Turing discounts. What the discounts free is given to
unseen continuations in proportion to the next shorter model, with a backoff
weight for each history that makes its probabilities sum to one exactly.

Rows for single words would be far too many to shuffle. Documents are therefore
coded into blocks of some million tokens. A block asks for each of its different
n-grams once: the question goes to the task that owns the n-gram's key range,
which adds up what all blocks counted and answers each of them. Histories get
their backoff weights the same way. Questions and answers are tables in the
shared folder, partitioned by key range, so lost tasks can be run again, and a
frequent word or pair costs one entry in each block.

What the blocks of a corpus say adds up to its model. ``train_model`` stores
those sums by level and key range; ``score_with_model`` lets the blocks of other
texts ask the same questions of the stored tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from gestar.sources.storage import WorkTables

#: Counts up to this are discounted.
DISCOUNTED = 5
#: Tokens of a block. More need more memory in each task and make fewer questions.
BLOCK_TOKENS = 2_000_000
#: Stand for the end of a text, and for what comes before its first token. No word has such a hash but by chance.
END, BEFORE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
NO_ID = np.iinfo(np.int64).min

MESSAGE = "block long, bucket long, level int, kind string, a binary, b binary, c binary, d binary"
FIELDS = [f.split()[0] for f in MESSAGE.split(", ")]
#: Block number of what a stored model says.
STORED = -1
SCORES = "id long, train boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def squeeze(values: np.ndarray) -> bytes:
    """Bytes of equal weight side by side, compressed: most high bytes are zero."""
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes(), 1)


def spread(data: bytes, dtype: type) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


def joined(history: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Keys of n-grams from the keys of their histories and last words."""
    x = history * np.uint64(0xBF58476D1CE4E5B9) + word
    x ^= x >> np.uint64(31)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(29)


def different(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different keys in order, a place of each, and which of them stands at each place."""
    order = np.argsort(keys)
    keys = keys[order]
    new = np.append(True, keys[1:] != keys[:-1])[:len(keys)]
    which = np.empty(len(keys), np.int64)
    which[order] = np.cumsum(new) - 1
    return keys[new], order[new], which


def discounts(n: list[int]) -> np.ndarray:
    """Factor for each count from 0 to DISCOUNTED + 1, which stands for all larger ones; ``n[r]`` n-grams occur r times.

    Where a small corpus has no usable counts of counts, half a count is taken off instead.
    """
    r = np.arange(1, DISCOUNTED + 1)
    few = np.array(n[1:DISCOUNTED + 2], float)
    d = np.zeros(DISCOUNTED)
    if (few > 0).all() and (beyond := (DISCOUNTED + 1) * few[-1] / few[0]) < 1:
        d = ((r + 1) * few[1:] / (r * few[:-1]) - beyond) / (1 - beyond)
    if not ((d > 0) & (d < 1)).all():
        d = 1 - 0.5 / r
    return np.concatenate([[0], d, [1]])


class Model:
    """What all blocks need to know: a handful of numbers for each level."""

    def __init__(self, stats: dict[int, list[int]]):
        self.discounts = {level: discounts(n) for level, n in stats.items()}
        few = np.array(stats[1][:DISCOUNTED + 1]) * np.arange(DISCOUNTED + 1)
        self.tokens, self.types = stats[1][DISCOUNTED + 2], stats[1][DISCOUNTED + 3]
        known = (few * self.discounts[1][:-1]).sum() + self.tokens - few.sum()
        # All unknown words together are one type; it always has some of the mass.
        self.unknown = min(1 - known / self.tokens, 1.0) if self.tokens and known < self.tokens else 1 / (self.tokens + 1)
        self.scale = (1 - self.unknown) / known if known else 0.0

    def kept(self, level: int, count: np.ndarray) -> np.ndarray:
        """Discounted counts."""
        return self.discounts[level][np.minimum(count, DISCOUNTED + 1)] * count


class Block:
    """The tokens of some documents, and what was answered about their n-grams so far."""

    def __init__(self, messages: pd.DataFrame):
        self.messages = messages
        text = messages[messages.kind == "text"].iloc[0]
        self.number = int(text.block)
        self.ids, flags = spread(text.a, np.int64), spread(text.b, np.int64)
        self.ends, self.train = flags >> 1, (flags & 1).astype(bool)
        self.starts = np.append(0, self.ends[:-1]).astype(np.int64)
        words, number = spread(text.c, np.uint64), spread(text.d, np.uint32)
        self.keys = {1: words[number]}
        self.before = {1: BEFORE}
        # The different words are known already.
        words, _, which = different(words)
        which, place = which[number], np.empty(len(words), np.int64)
        place[which] = np.arange(len(which))
        self.found = {1: (words, place, which)}

    def histories(self, level: int) -> np.ndarray:
        """Key of the ``level - 1`` tokens before each token."""
        h = np.roll(self.gram_keys(level - 1), 1)
        h[self.starts] = self.before[level - 1]
        return h

    def gram_keys(self, level: int) -> np.ndarray:
        if level not in self.keys:
            self.keys[level] = joined(self.histories(level), self.keys[1])
            self.before[level] = joined(np.array([self.before[level - 1]]), np.array([BEFORE]))[0]
        return self.keys[level]

    def grams(self, level: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The different n-grams in order, a place of each, and which of them each token ends."""
        if level not in self.found:
            self.found[level] = different(self.gram_keys(level))
        return self.found[level]

    def answers(self, kind: str, level: int, column: str, dtype: type) -> np.ndarray:
        rows = self.messages[(self.messages.kind == kind) & (self.messages.level == level)].sort_values("bucket")
        return np.concatenate([spread(x, dtype) for x in rows[column]])

    def counts(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Of each different n-gram: how often the training texts have it, and whether this block speaks for it."""
        answer = self.answers("count", level, "a", np.int64)
        assert len(answer) == len(self.grams(level)[0]), "documents changed between two reads"
        return answer >> 1, (answer & 1).astype(bool)

    def probabilities(self, level: int, model: Model) -> np.ndarray:
        """Of each token after its history of ``level - 1`` tokens."""
        grams, place, which = self.grams(level)
        count, _ = self.counts(level)
        if level == 1:
            return np.where(count > 0, model.scale * model.kept(1, count), model.unknown)[which]
        shorter = self.probabilities(level - 1, model)
        _, _, of_gram = different(self.histories(level)[place])
        total = self.answers("weight", level, "a", np.int64)[of_gram]
        backoff = self.answers("weight", level, "b", np.float64)[of_gram]
        seen = model.kept(level, count) / np.maximum(total, 1)
        return np.where(count[which] > 0, seen[which], np.where(total == 0, 1.0, backoff)[which] * shorter)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.int32(), pa.string(), *[pa.binary()] * 4]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 8, types)], FIELDS)


def _code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of coded documents."""
    block, waiting, size = TaskContext.get().partitionId() << 33, [], 0

    def coded() -> pa.RecordBatch:
        ids, train, lengths, tokens = (np.concatenate(x) for x in zip(*waiting))
        words, which, count = np.unique(tokens, return_inverse=True, return_counts=True)
        order = np.argsort(-count, kind="stable")  # frequent words get small numbers
        number = np.empty(len(order), np.uint32)
        number[order] = np.arange(len(order), dtype=np.uint32)
        return _batch([(block, None, 0, "text", squeeze(ids), squeeze(2 * np.cumsum(lengths) + train), squeeze(words[order]), squeeze(number[which]))])

    for batch in (b.slice(i, 1000) for b in batches for i in range(0, b.num_rows, 1000)):
        words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(batch.column("text"), "")))
        lengths, flat = pc.list_value_length(words).to_numpy().astype(np.int64), words.flatten().dictionary_encode()
        known = flat.dictionary.to_pylist()
        hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in known], np.uint64)
        real = np.array([w != "" for w in known], bool)  # white space at an end leaves an empty word
        index = flat.indices.to_numpy()
        row = np.repeat(np.arange(len(lengths)), lengths)[real[index]]
        lengths = np.bincount(row, minlength=len(lengths)) + 1
        tokens = np.full(lengths.sum(), END)
        ends = np.cumsum(lengths) - 1
        tokens[np.delete(np.arange(len(tokens)), ends)] = hashes[index[real[index]]]
        ids = pc.fill_null(batch.column("id"), int(NO_ID)).to_numpy()
        train = batch.column("train").to_numpy(zero_copy_only=False).astype(np.int64)
        waiting.append((ids, train, lengths, tokens))
        size += len(tokens)
        if size >= BLOCK_TOKENS:
            yield coded()
            block, waiting, size = block + 1, [], 0
    if waiting:
        yield coded()


def _questions(block: Block, kind: str, level: int, buckets: int, keys: np.ndarray, *values: np.ndarray) -> list[tuple]:
    """One message for each range of keys; ``keys`` are in order."""
    edge = np.array([(b << 64) // buckets for b in range(1, buckets)], np.uint64)
    cuts = [0, *np.searchsorted(keys, edge).tolist(), len(keys)]
    return [(block.number, b, level, kind, squeeze(np.diff(keys[s:e], prepend=np.uint64(0))), *[squeeze(v[s:e]) for v in values], *[None] * (3 - len(values)))
            for b, (s, e) in enumerate(zip(cuts, cuts[1:]))]


def _ask_counts(order: int, buckets: int):
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = Block(batch.slice(i, 1).to_pandas())
                trained = np.repeat(block.train, block.ends - block.starts)
                for level in range(1, order + 1):
                    keys, _, which = block.grams(level)
                    yield _batch(_questions(block, "count", level, buckets, keys, np.bincount(which, trained, len(keys)).astype(np.int64)))

    return each


def _asked(messages: pd.DataFrame) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Where each message's keys end, one place of each different key, and which key each entry has."""
    keys = [np.cumsum(spread(x, np.uint64), dtype=np.uint64) for x in messages.a]
    _, place, which = different(np.concatenate(keys))
    return np.cumsum([len(k) for k in keys])[:-1].tolist(), place, which


def _answer_counts(messages: pd.DataFrame) -> pd.DataFrame:
    """Counts in all blocks; one of the blocks that ask speaks for the n-gram from then on."""
    cuts, place, which = _asked(messages)
    total = np.bincount(which, np.concatenate([spread(x, np.int64) for x in messages.b]), len(place)).astype(np.int64)
    answer = 2 * total[which]
    answer[place] += 1
    few = np.bincount(np.minimum(total, DISCOUNTED + 2), minlength=DISCOUNTED + 2)[:DISCOUNTED + 2]
    out = messages[FIELDS].assign(a=[squeeze(x) for x in np.split(answer, cuts)], b=None)
    out["stats"] = [[*few.tolist(), int(total.sum()), int((total > 0).sum())]] + [None] * (len(out) - 1)
    return out


def _ask_weights(level: int, buckets: int, model: Model, learn: bool = True):
    def each(messages: pd.DataFrame) -> pd.DataFrame:
        block = Block(messages)
        _, place, _ = block.grams(level)
        count, speaks = block.counts(level)
        count = count * (speaks & learn)
        keys, _, which = different(block.histories(level)[place])
        shorter = np.where(count > 0, block.probabilities(level - 1, model)[place], 0)
        sums = [np.bincount(which, x, len(keys)) for x in (count, model.kept(level, count), shorter)]
        return pd.DataFrame(_questions(block, "weight", level, buckets, keys, sums[0].astype(np.int64), *sums[1:]), columns=FIELDS)

    return each


def _answer_weights(messages: pd.DataFrame) -> pd.DataFrame:
    """For each history, the total that its counts are divided by and its backoff weight."""
    cuts, place, which = _asked(messages)
    count, kept, shorter = (np.bincount(which, np.concatenate([spread(x, t) for x in messages[c]]), len(place))
                            for c, t in (("b", np.int64), ("c", np.float64), ("d", np.float64)))
    # A history with large counts only has freed nothing; one more count leaves something for the unseen.
    total = np.where((count > 0) & (kept > count - 1e-6), count + 1, count)
    backoff = (1 - kept / np.maximum(total, 1)) / np.maximum(1 - shorter, 1e-12)
    return messages[FIELDS].assign(a=[squeeze(x) for x in np.split(total.astype(np.int64)[which], cuts)],
                                   b=[squeeze(x) for x in np.split(backoff[which], cuts)], c=None, d=None)


def _merged(messages: pd.DataFrame) -> pd.DataFrame:
    """The sums of all blocks for one key range, as a single message; keys that training lacks are left out."""
    keys, _, which = different(np.concatenate([np.cumsum(spread(x, np.uint64), dtype=np.uint64) for x in messages.a]))
    first = messages.iloc[0]
    columns = [(c, t) for c, t in (("b", np.int64), ("c", np.float64), ("d", np.float64)) if first[c] is not None]
    sums = [np.bincount(which, np.concatenate([spread(x, t) for x in messages[c]]), len(keys)).astype(t) for c, t in columns]
    seen = sums[0] > 0
    row = [STORED, first.bucket, first.level, first.kind, squeeze(np.diff(keys[seen], prepend=np.uint64(0))), *[squeeze(x[seen]) for x in sums]]
    return pd.DataFrame([row + [None] * (len(FIELDS) - len(row))], columns=FIELDS)


def _score(order: int, model: Model):
    def each(messages: pd.DataFrame) -> pd.DataFrame:
        block = Block(messages)
        count = block.counts(1)[0][block.grams(1)[2]]
        base = np.log10((count + 0.1) / (model.tokens + 0.1 * (model.types + 1)))
        return pd.DataFrame({
            "id": pd.array(block.ids, "Int64").copy() if (block.ids != NO_ID).all() else pd.array([None if i == NO_ID else i for i in block.ids.tolist()], "Int64"),
            "train": block.train, "n_tokens": block.ends - block.starts, "n_known": np.add.reduceat((count > 0).astype(np.int64), block.starts),
            "train_tokens": model.tokens, "base_score": np.add.reduceat(base, block.starts),
            "score": np.add.reduceat(np.log10(block.probabilities(order, model)), block.starts)})

    return each


def _coded(work: WorkTables, docs: DataFrame, id_: Column, text_col: str, train: Column) -> DataFrame:
    rows = docs.select(id_.cast("long").alias("id"), F.col(text_col).alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    return work.keep(rows.mapInArrow(_code, MESSAGE), "texts")


def _answered(work: WorkTables, texts: DataFrame, order: int, buckets: int, stored: Callable[[str], DataFrame] | None = None,
              save: Callable[[DataFrame, str], None] | None = None) -> tuple[Model, GroupedData]:
    """The model, and the blocks of ``texts`` with the answers to all their questions.

    The model is that of the training texts among ``texts``, or the ``stored`` one whose tables are
    given by name. ``save`` gets the questions that add up to each table of a model, the n-grams last.
    """
    def known_too(asked: DataFrame, name: str) -> DataFrame:
        return asked.unionByName(stored(name)) if stored else asked

    grams = texts.mapInArrow(_ask_counts(order, buckets), MESSAGE)
    answers = [work.keep(known_too(grams, "grams").groupBy("level", "bucket").applyInPandas(_answer_counts, f"{MESSAGE}, stats array<long>"), "counts")]
    sums = answers[0].where("stats IS NOT NULL").groupBy("level").agg(*[F.sum(F.col("stats")[i]).alias(str(i)) for i in range(DISCOUNTED + 4)])
    model = Model({level: [0] * (DISCOUNTED + 4) for level in range(1, order + 1)} | {r[0]: list(r[1:]) for r in sums.collect()})
    answers[0] = answers[0].drop("stats")

    def blocks(level: int) -> GroupedData:
        """With what is known of n-grams up to ``level``."""
        known = texts
        for answer in answers:
            known = known.union(answer.where((F.col("block") != STORED) & (F.col("level") <= level)))
        return known.groupBy("block")

    for level in range(2, order + 1):
        asked = blocks(level).applyInPandas(_ask_weights(level, buckets, model, learn=not stored), MESSAGE)
        if save:
            save(asked, f"histories-{level}")
        if not save or level < order:
            answers.append(work.keep(known_too(asked, f"histories-{level}").groupBy("bucket").applyInPandas(_answer_weights, MESSAGE), f"weights-{level}"))
    if save:
        save(grams, "grams")
    return model, blocks(order)


def score_texts(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text", order: int = 2) -> DataFrame:
    """``id``, ``train``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` for each row.

    Tokens are the words between ASCII white space with A-Z lowered, and one
    end for each text; NULL texts are empty ones. The model of ``order`` learns
    from the rows where ``train`` holds. ``score`` is its log10 probability of
    the whole text; all words that training lacks are one type. ``base_score``
    is that of single tokens with 0.1 added to each count. With no training
    text at all both are 0. ``docs`` should be read from files.
    """
    work = WorkTables(docs.sparkSession, "ngram-model")
    texts = _coded(work, docs, F.col(id_col), text_col, train)
    model, blocks = _answered(work, texts, order, max(1, texts.count()))
    return blocks.applyInPandas(_score(order, model), SCORES)


def train_model(docs: DataFrame, location: str, text_col: str = "text", order: int = 3) -> None:
    """Store the model of all texts in ``location``, which must not hold one yet.

    Table ``grams`` has the counts of the n-grams of each level, and ``histories-2`` to
    ``histories-<order>`` have what the backoff weights are made of, one row for each key range.
    ``grams`` is written last: a location without it holds no finished model.
    """
    work = WorkTables(docs.sparkSession, "ngram-training")
    texts = _coded(work, docs, F.lit(None), text_col, F.lit(True))

    def save(asked: DataFrame, name: str) -> None:
        asked.groupBy("level", "bucket").applyInPandas(_merged, MESSAGE).write.option("compression", "zstd").parquet(f"{location}/{name}")

    _answered(work, texts, order, max(1, texts.count()), save=save)
    work.close()


def score_with_model(docs: DataFrame, location: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The columns of ``score_texts`` but ``train``, for texts that a stored model has not seen."""
    spark = docs.sparkSession
    work = WorkTables(spark, "ngram-scores")

    def stored(name: str) -> DataFrame:
        return spark.read.schema(MESSAGE).parquet(f"{location}/{name}")

    order, buckets = stored("grams").agg(F.max("level"), F.max("bucket") + 1).first()
    texts = _coded(work, docs, F.col(id_col), text_col, F.lit(False))
    model, blocks = _answered(work, texts, order or 1, buckets or 1, stored)
    return blocks.applyInPandas(_score(order or 1, model), SCORES).drop("train")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document is under a model of nine tenths of the documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    train = F.crc32(F.col("doc_id").cast("string")) % 10 != 0
    return score_texts(docs, train).select(F.col("id").alias("doc_id"), (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
