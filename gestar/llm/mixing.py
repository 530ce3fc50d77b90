"""Mixing sources to target weights: temperature, then budgeted block permutations.

A source with share p of all tokens gets weight p^a / sum(p^a). The exponent a
falls from 1 (as found) towards 0 (all sources alike) until the weights reach
a target entropy or until the most repeated source is read as often as allowed.

The weights are then realised exactly. Each source's rows lie in blocks; every
pass over the source takes its blocks in a new order, and the last pass stops
where the source's token budget ends. That place is a few numbers for each source,
so rows are chosen and put in order where they lie, without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gestar.sources.storage import WorkTables

#: Below all hashes.
LEAST = -(1 << 63)


def weights(shares: list[float], exponent: float) -> list[float]:
    powers = [p ** exponent for p in shares]
    return [p / sum(powers) for p in powers]


def entropy(w: list[float]) -> float:
    """In nats."""
    return -sum(x * math.log(x) for x in w if x > 0)


def passes(shares: list[float], w: list[float]) -> list[float]:
    """How often each source is read when the one read least is read exactly once."""
    ratio = [x / p for x, p in zip(w, shares)]
    return [r / min(ratio) for r in ratio]


def bisect_exponent(fits: Callable[[float], bool]) -> float:
    """The smallest exponent in [0, 1] that fits; ``fits`` holds at 1 and changes once."""
    if fits(0.0):
        return 0.0
    low, high = 0.0, 1.0
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (low, mid) if fits(mid) else (mid, high)
    return high


def n_tokens(text: str) -> Column:
    """Words split at ASCII white space, and one for the end, so that each row counts."""
    gaps = r"[\x09-\x0D\x20]+"
    trimmed = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), rf"^{gaps}|{gaps}$", "")
    return F.when(trimmed == "", 1).otherwise(F.size(F.split(trimmed, gaps)) + 1).cast("long")


def mix_sources(docs: DataFrame, tokens: Column, source_col: str = "source", max_passes: float = 2.0,
                target_entropy: float | None = None, block_rows: int = 4096, seed: int = 0) -> DataFrame:
    """The drawn rows: ``row`` (all columns of ``docs``, as a struct), ``source``, ``n_tokens``, ``pass`` (from 0), ``block``,
    ``weight`` (the source's target share), ``turn`` and ``row_turn``. A row drawn in two passes comes twice.

    Sorted by ``turn`` and ``row_turn``, all sources are mixed evenly from first to last, and each
    source's passes and blocks come in the order drawn for them; ``turn`` lies between 0 and 1.

    The budget is the smallest that reads every source at least once, so no
    row is lost; smaller sources are repeated, up to ``max_passes`` times and,
    if given, no further than ``target_entropy`` (nats) needs. The last,
    partial pass ends with the row that still fits the budget. A NULL source is
    a source of its own. Rows are told apart by all their columns, so NULL and
    repeated ids do no harm; rows repeated whole count each and are drawn together. No
    rows give no rows. ``tokens`` counts a row's tokens and is at least 1. ``docs``
    is read more than once and has to give the same rows. A few numbers for each
    source are held by Spark's driver and broadcast.
    """
    spark = docs.sparkSession
    work = WorkTables(spark, "mixing")
    source, h = F.col(source_col).cast("string").alias("source"), F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns], F.lit(seed)).alias("h")
    rows = work.keep(docs.select(source, h, tokens.cast("long").alias("n_tokens")), "rows")

    found = rows.groupBy("source").agg(F.sum("n_tokens").alias("n"), F.count("*").alias("rows")).orderBy("source").collect()
    total = sum(r.n for r in found)
    shares = [r.n / total for r in found]

    def fits(exponent: float) -> bool:
        w = weights(shares, exponent)
        return max(passes(shares, w)) <= max_passes and (target_entropy is None or entropy(w) <= max(target_entropy, entropy(shares)))

    w = weights(shares, bisect_exponent(fits)) if found else []
    often = passes(shares, w) if w else []
    # Whole passes, and the tokens that the last one may still take.
    budget = [divmod(round(e * r.n), r.n) for r, e in zip(found, often)]
    plan = [(r.source, x, e, -(-r.rows // block_rows), *b) for r, x, e, b in zip(found, w, often, budget)]
    schema = "name string, weight double, passes double, blocks long, whole long, rest long"

    def planned(df: DataFrame, plan: list[tuple], schema: str) -> DataFrame:
        known = F.broadcast(spark.createDataFrame(plan, schema))
        return df.join(known, F.col("source").eqNullSafe(F.col("name"))).withColumn("block", F.pmod("h", "blocks"))

    def place(number: str) -> Column:
        """A block's place in a pass, and a row's in its block."""
        return F.struct(F.xxhash64("block", number, F.lit(seed)).alias("turn"), "block", F.xxhash64("h", number).alias("row_turn"), "h")

    # The first block of the last pass that doesn't fit whole, and the last row in it that fits.
    last = planned(rows, plan, schema).where("rest > 0").withColumn("at", place("whole"))
    blocks = last.groupBy("source", "rest", "at.turn", "at.block").agg(F.sum("n_tokens").alias("n"))
    upto = F.sum("n").over(Window.partitionBy("source").orderBy("turn", "block"))
    cut = blocks.withColumn("upto", upto).where("upto > rest").groupBy("source").agg(F.min(F.struct("turn", "block", (F.col("rest") - F.col("upto") + F.col("n")).alias("room"))).alias("cut"))
    cuts = {r.source: r.cut for r in cut.collect()}
    inside = F.broadcast(spark.createDataFrame([(s, c.block, c.room) for s, c in cuts.items()], "of string, cut long, room long"))
    few = last.join(inside, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("cut"))).groupBy("source", "room", "at").agg(F.sum("n_tokens").alias("n"))
    fitting = few.withColumn("upto", F.sum("n").over(Window.partitionBy("source").orderBy("at"))).where("upto <= room")
    ends = {r.source: tuple(r.at) for r in fitting.groupBy("source").agg(F.max("at").alias("at")).collect()}
    # Where no row of that block fits, the pass ends before it.
    plan = [(*p, ends.get(p[0]) or (cuts[p[0]].turn, cuts[p[0]].block, LEAST, LEAST) if p[0] in cuts else (LEAST,) * 4) for p in plan]

    named = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), source, h, tokens.cast("long").alias("n_tokens"))
    drawn = planned(named, plan, f"{schema}, end struct<turn: long, block: long, row_turn: long, h: long>")
    drawn = drawn.withColumn("pass", F.explode(F.sequence(F.lit(0).cast("long"), "whole"))).withColumn("at", place("pass"))
    turn = F.least(F.lit(1.0), (F.col("pass") + F.col("at.turn") / F.lit(2.0 ** 64) + 0.5) / F.col("passes"))
    return drawn.where((F.col("pass") < F.col("whole")) | (F.col("at") <= F.col("end"))).select(
        "row", "source", "n_tokens", "pass", "block", "weight", turn.alias("turn"), "at.row_turn")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents each pass over their source takes under the mixed weights, and when."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", n_tokens("text").alias("n_tokens"))
    return mix_sources(docs, F.col("n_tokens")).select("row.doc_id", "source", "n_tokens", "pass", "block", "weight", "turn", "row_turn")


def mixed_rows(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` under the mixed weights; rows of small sources repeat. Each partition holds its rows in the order drawn."""
    return mix_sources(docs, n_tokens("text")).sortWithinPartitions("turn", "row_turn").select("row.*")
