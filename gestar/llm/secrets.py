"""Secrets in text, told apart by how many owners hold them.

Patterns find candidates. A candidate's value is then counted over the whole
corpus: a value that many owners have is a copied example; one that a single
owner has, and that looks like a real credential, is probably live.

Only DataFrame functions run here. Spark's regular expressions give matches but
not their places, so a text is also split at the same pattern: the lengths of
the pieces and matches before a match add up to its place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gestar.sources.storage import WorkTables

#: Kind, pattern and the group that holds the secret; a space is written \x20. In the order in which ties are listed.
BASE_KINDS = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2),
    ("access", r"AKIA[A-Z0-9]{16,}", 0),
    ("hex", r"[0-9a-f]{24,}", 0),
]
#: Tokens that carry their service's prefix; reported only where they are probably live.
PREFIXED_KINDS = [
    ("prefixed", r"(?:gh[opsur]_[A-Za-z0-9]{36,}|sk_live_[A-Za-z0-9]{24,}|xox[abprs]-[A-Za-z0-9-]{20,}|AIza[A-Za-z0-9_-]{35})", 0),
]
LEAST_ASSIGNED = 6
PLACEHOLDER = r"(?i)example|sample|changeme|placeholder|your|dummy|xxxx|test|1234567"


def candidates(docs: DataFrame, id_col: str, text_col: str, owner: Column) -> DataFrame:
    """One row for each match: ``id``, ``owner``, ``kind``, ``start``, ``end`` (code points, end exclusive) and ``value``."""
    found = []
    for order, (kind, pattern, _) in enumerate(BASE_KINDS + PREFIXED_KINDS):
        matches = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
        gaps = F.when(F.size(matches) > 0, F.transform(F.split("text", pattern, -1), F.char_length))
        found.append(F.struct(F.lit(kind).alias("kind"), F.lit(order).alias("order"),
                              F.arrays_zip(matches.alias("match"), gaps.alias("gap")).alias("matches")))
    texts = docs.select(F.col(id_col).alias("id"), owner.alias("owner"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.monotonically_increasing_id().alias("row"))
    each = (texts.select("id", "owner", "row", F.explode(F.array(*found)).alias("k")).select("id", "owner", "row", "k.*")
            .select("id", "owner", "row", "kind", "order", F.posexplode("matches").alias("i", "m")).where("m.match IS NOT NULL"))
    before = Window.partitionBy("row", "kind").orderBy("i")
    end = F.sum(F.col("m.gap") + F.char_length("m.match")).over(before)
    assigned = F.regexp_extract("m.match", BASE_KINDS[0][1], BASE_KINDS[0][2])
    return each.select("id", "owner", "kind", "order", (end - F.char_length("m.match")).alias("start"), end.alias("end"),
                       F.when(F.col("kind") == "assign", assigned).otherwise(F.col("m.match")).alias("value"),
                       ).where(f"kind <> 'assign' OR length(value) >= {LEAST_ASSIGNED}")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repository_col: str = "doc_id", owner_col: str = "source",
                 most_owners: int = 1, least_characters: int = 8) -> DataFrame:
    """One row for each secret: ``id``, ``kind``, ``order``, ``start``, ``end``, ``repositories`` and ``owners`` that have its value, and ``live``.

    A value is live when at most ``most_owners`` owners have it, it has at
    least ``least_characters`` different characters and no word that marks a
    placeholder. Rows that repeat an id count as one document. NULL texts have
    no secrets; a NULL owner or repository is one like any other.
    """
    work = WorkTables(docs.sparkSession, "secrets")
    holder = F.struct(F.col(owner_col).alias("owner"), F.col(repository_col).alias("repository"))
    # Values stay in the table as hashes only.
    value = F.col("value")
    looks_real = (F.size(F.array_distinct(F.split(value, ""))) >= least_characters) & ~value.rlike(PLACEHOLDER)
    found = work.keep(candidates(docs, id_col, text_col, holder).select(
        "id", "owner.*", "kind", "order", "start", "end", F.sha2("value", 256).alias("hash"), looks_real.alias("looks_real")).distinct(), "found")
    # First one row for each holder of a value, so that a value found everywhere is counted by many tasks.
    repositories = found.groupBy("hash", "owner", "repository").agg(F.lit(1).alias("n")).groupBy("hash", "owner").agg(F.sum("n").alias("n"))
    spread = work.keep(repositories.groupBy("hash").agg(F.sum("n").alias("repositories"), F.count("*").alias("owners")), "spread")
    return found.join(spread, "hash").select("id", "kind", "order", "start", "end", "repositories", "owners",
                                             (F.col("looks_real") & (F.col("owners") <= most_owners)).alias("live"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's secrets: counts by kind, places, and how many are probably live or widely copied.

    Rows that share an id, or have none, each show the secrets of all of them.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")
    base = F.col("order") < len(BASE_KINDS)
    place = F.struct("start", "order", F.concat_ws(":", "kind", "start", "end").alias("label"))

    def listed(places: Column) -> Column:
        return F.concat_ws(",", F.transform(F.sort_array(places), lambda x: x["label"]))

    count = {kind: F.count_if(F.col("kind") == kind) for kind, _, _ in BASE_KINDS}
    found = find_secrets(docs).where(base | F.col("live")).groupBy("id").agg(
        *[n.alias(f"n_{kind}") for kind, n in count.items()],
        F.collect_list(F.when(base, place)).alias("base"), F.collect_list(place).alias("all"),
        F.count_if("live").alias("n_live"), F.count_if(F.col("owners") > 1).alias("n_copied"))
    zero = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in (*[f"n_{kind}" for kind in count], "n_live", "n_copied")]
    return docs.select("doc_id").join(found, F.col("doc_id").eqNullSafe(F.col("id")), "left").select(
        "doc_id", *zero[:3], F.sha2(F.coalesce(listed(F.col("base")), F.lit("")), 256).alias("base_sha256"),
        F.coalesce(listed(F.col("all")), F.lit("")).alias("spans"), *zero[3:])
