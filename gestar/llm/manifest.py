"""Merkle manifest of a dataset: one root digest, and for each row a proof that it belongs to it.

Rows become leaves, ranked within their group. A leaf's rank in binary digits is
its way down the tree, so the tree is rolled up by grouping one digit column
away after the other; each group nests its two children as structs. A block has
2^LEVELS leaves at most, and its digest is a leaf of the next layer of blocks, so
no task ever holds more than one block. A last transform walks each block's
structs and an explode emits the proofs.

The digest of a node is the SHA-256 of its children's digests (lowercase hex),
one after the other. The last node of a level may have a single child.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gestar.sources.storage import WorkTables

#: Levels of one block's tree.
LEVELS = 10


def digest(*values: Column) -> Column:
    """SHA-256 of all values, one after the other, as lowercase hex."""
    return F.sha2(F.concat(*values), 256)


def row_digest(*columns: Column) -> Column:
    """Digest of a row: each column as its length in UTF-8 bytes, a colon and its text, or as '-' where it is NULL."""
    texts = [c.cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to along its path; it equals the true root only if the leaf is unchanged."""
    return F.aggregate(path, leaf, lambda at, step: digest(F.coalesce(step["left"], F.lit("")), at, F.coalesce(step["right"], F.lit(""))))


def siblings(path: Column) -> Column:
    """The digests beside a path from leaf to root, as one array."""
    return F.array_compact(F.flatten(F.transform(path, lambda step: F.array(step["left"], step["right"]))))


def _ranked(rows: DataFrame, order: list[str], work: WorkTables, name: str) -> DataFrame:
    """``rows`` with ``i``, the rank within ``group`` (from 0), and ``n``, the group's rows; no group is sorted by one task.

    A range partitioning sorts all rows; a row's rank is its place in its
    partition plus what earlier partitions hold of its group."""
    keys = [F.asc_nulls_first(c) for c in ("group", *order)]
    placed = work.keep(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("place", F.monotonically_increasing_id()), name)
    part = F.shiftright("place", 33)
    parts = placed.groupBy("group", part.alias("part")).agg(F.count("*").alias("rows"), F.min("place").alias("first"))
    group = Window.partitionBy("group")
    before = F.sum("rows").over(group.orderBy("part")) - F.col("rows")
    parts = parts.select(F.col("group").alias("its_group"), "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(group).alias("n"))
    same = F.col("group").eqNullSafe(F.col("its_group")) & (part == F.col("part"))
    return placed.join(parts, same).select(*rows.columns, (F.col("place") + F.col("shift")).alias("i"), "n")


def _emit(node: Column, level: int, n: Column, path: Column) -> Column:
    """All (row, path) under a node; a path's steps go from the leaf up."""
    if level == 0:
        return F.array(F.struct(node["row"].alias("row"), path.alias("path")))

    def below(kid: Column, i: Column) -> Column:
        beside = F.get(node["kids"], 1 - i)["node"]["h"]
        step = F.struct(F.when(i == 1, beside).alias("left"), F.when(i == 0, beside).alias("right"))
        # A group of few rows reaches its root below the top of its block.
        return _emit(kid["node"], level - 1, n, F.concat(F.when(n > 1 << (level - 1), F.array(step)).otherwise(F.slice(F.array(step), 1, 0)), path))

    return F.flatten(F.transform(node["kids"], below))


PATH = "array<struct<left: string, right: string>>"


def _prove(nodes: DataFrame, most: int, work: WorkTables, name: str) -> DataFrame:
    """``group``, ``row``, ``root`` and ``path`` of each node; ``most`` is the largest group's number of nodes."""
    digits = [F.shiftright("i", j).bitwiseAND(F.lit(1)).alias(f"d{j}") for j in range(LEVELS)]
    # All groupings stay within a block, so this is the only shuffle.
    tree = nodes.select("group", "n", F.shiftright("i", LEVELS).alias("block"), *digits, F.struct("h", "row").alias("node")).repartition("group", "block")
    for j in range(LEVELS):
        left = ["group", "n", "block", *[f"d{k}" for k in range(j + 1, LEVELS)]]
        kids = F.sort_array(F.collect_list(F.struct(F.col(f"d{j}").alias("digit"), "node")))
        tree = tree.groupBy(*left).agg(kids.alias("kids"))
        first, second = F.get("kids", F.lit(0))["node"]["h"], F.get("kids", F.lit(1))["node"]["h"]
        h = F.when(F.col("n") > 1 << j, digest(first, F.coalesce(second, F.lit("")))).otherwise(first)
        tree = tree.select(*left, F.struct(h.alias("h"), "kids").alias("node"))
    blocks = work.keep(tree, f"{name}-blocks")
    if most > 1 << LEVELS:
        size = 1 << LEVELS
        upper = _prove(blocks.select("group", F.ceil(F.col("n") / size).alias("n"), F.col("block").alias("i"), F.col("node.h").alias("h"), F.struct("block").alias("row")),
                       -(-most // size), work, f"{name}-up")
        # A block meets the way up from it in one more grouping.
        both = blocks.unionByName(upper.select("group", "row.block", "root", "path"), allowMissingColumns=True)
        blocks = both.groupBy("group", "block").agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("n", "node", "root", "path")])
    else:
        blocks = blocks.select("group", "n", "node", F.col("node.h").alias("root"), F.array().cast(PATH).alias("path"))
    each = blocks.select("group", "root", F.explode(_emit(F.col("node"), LEVELS, F.col("n"), F.col("path"))).alias("x"))
    return each.select("group", "x.row", "root", "x.path")


def manifest(rows: DataFrame, leaf: Column, id_col: str, group_col: str) -> DataFrame:
    """``row`` (the columns of ``rows``, as a struct), ``leaf``, ``subroot``, ``root`` and ``path`` for each row.

    ``leaf`` is the row's digest. Each group's leaves ascend by ``id_col`` and
    give its subroot; the subroots, ordered by group, give the root. NULL ids and
    the NULL group come first. Of equal ids the smaller digest comes first; rows
    that are repeated whole are leaves of their own. A lone leaf is its group's
    subroot. No rows give no manifest. ``path`` leads from the leaf through the
    subroot to the root: see ``fold`` and ``siblings``.
    """
    work = WorkTables(rows.sparkSession, "manifest")
    leaves = work.keep(rows.select(F.col(group_col).alias("group"), F.col(id_col).alias("id"), leaf.alias("h"),
                                   F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), F.monotonically_increasing_id().alias("read")), "leaves")
    ranked = _ranked(leaves, ["id", "h", "read"], work, "ranked").select("group", "i", "n", "h", F.struct("h", "row").alias("row"))
    found = _prove(ranked, ranked.agg(F.max("n")).first()[0] or 0, work, "rows")
    ends = work.keep(found, "found")

    subroots = ends.groupBy("group").agg(F.first("root").alias("h")).select(F.lit(0).alias("group"), F.col("group").alias("of"), "h")
    subroots = _ranked(subroots, ["of"], work, "subroots").select("group", "i", "n", "h", F.struct("of").alias("row"))
    top = _prove(subroots, subroots.count(), work, "top").select("row.of", F.col("root").alias("whole"), F.col("path").alias("onward"))
    return ends.join(top, F.col("group").eqNullSafe(F.col("of"))).select(
        "row.row", F.col("row.h").alias("leaf"), F.col("root").alias("subroot"), F.col("whole").alias("root"), F.concat("path", "onward").alias("path"))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's proof, and whether it still holds after some documents were changed.

    The changed copy has one character more in ``n_chars`` of about every seventh document.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    changed = [F.col("n_chars") + 1 if i == 3 else c for i, c in enumerate(columns)]
    touched = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    rows = docs.select("doc_id", "lang", row_digest(*columns).alias("leaf"), F.when(touched, row_digest(*changed)).alias("now"))
    found = manifest(rows, F.col("leaf"), "doc_id", "lang")
    return found.select("row.doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(siblings(F.col("path")), ""), 256).alias("proof_sha256"),
                        fold(F.coalesce("row.now", "leaf"), F.col("path")).alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
