"""Which patient ids, person numbers and health cards belong to the same person.

Identifiers that stand in one row belong together, and so do all that a chain of
rows connects. Numbers that very many patients share (a typing default, a ward's
card) are set apart first, as they would tie strangers together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gestar.sources.storage import WorkTables

#: In this order a person is named after an identifier; the digit begins each node's name, so the smallest node names the group.
KINDS = {"id": "0", "cpf": "1", "cns": "2"}


def _node(kind: str, value: Column) -> Column:
    """``<digit><value>``; for numbers only the digits count, and without any there is no identifier."""
    text = value if kind == "id" else F.nullif(F.regexp_replace(value, "[^0-9]", ""), F.lit(""))
    return F.concat(F.lit(KINDS[kind]), text)


def record_identifiers(patients: DataFrame, requests: DataFrame) -> DataFrame:
    """``tabela`` and ``nodes`` (sorted, distinct) of each row that has any identifier; repeated rows count once."""
    cards = F.transform(F.coalesce("cns", F.array().cast("array<string>")), lambda c: _node("cns", c))
    rows = patients.select(F.lit("paciente").alias("tabela"), F.concat(F.array(_node("id", F.col("dados.id_paciente")), _node("cpf", F.col("cpf"))), cards).alias("nodes"))
    asked = requests.select(F.lit("solicitacoes").alias("tabela"), F.array(_node("cpf", F.col("paciente_cpf")), _node("cns", F.col("paciente_cns"))).alias("nodes"))
    return rows.union(asked).select("tabela", F.array_sort(F.array_distinct(F.array_compact("nodes"))).alias("nodes")).where(F.size("nodes") > 0).distinct()


def common_numbers(records: DataFrame, most_ids: int) -> DataFrame:
    """Nodes of numbers that patient records give to more than ``most_ids`` distinct ids."""
    pairs = records.where(F.col("tabela") == "paciente").select(
        F.explode(F.filter("nodes", lambda n: n.startswith(KINDS["id"]))).alias("id"), "nodes").select("id", F.explode("nodes").alias("node"))
    return pairs.where(~F.col("node").startswith(KINDS["id"])).distinct().groupBy("node").count().where(F.col("count") > most_ids).select("node")


def connected(links: DataFrame, nodes: DataFrame, work: WorkTables) -> DataFrame:
    """``node`` and ``root``, the smallest node that ``links`` (a, b) reach from it.

    In each step a node takes the smallest root around it, and then that root's own
    root, so that chains shorten by half. Only minima and joins are needed: neither a
    node with very many links nor a whole group has to fit into one task."""
    both = work.keep(links.select("a", "b").union(links.select("b", "a")).distinct(), "both")
    roots, step = work.keep(nodes.select("node", F.col("node").alias("root")), "roots-0"), 0
    while True:
        around = both.join(roots, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("near"))
        nearer = roots.join(around, F.col("node") == F.col("a"), "left").select("node", "root", F.least("root", "near").alias("next"))
        above = roots.select(F.col("node").alias("up"), F.col("root").alias("top"))
        jumped = nearer.join(above, F.col("next") == F.col("up")).select("node", F.least("next", "top").alias("root"), (F.least("next", "top") != F.col("root")).alias("moved"))
        step += 1
        now = work.keep(jumped, f"roots-{step}")
        if now.where("moved").isEmpty():
            return now.select("node", "root")
        work.drop(f"roots-{step - 1}")
        roots = now.select("node", "root")


def link_patient_records(patients: DataFrame, requests: DataFrame, links_path: str, most_ids: int = 5) -> DataFrame:
    """One row per identifier: ``tipo``, ``valor``, ``pessoa``, ``n_ids`` and ``comum``.

    ``pessoa`` is the group's smallest id, else its smallest cpf, else its smallest
    card; common numbers have none. The links used are written to ``links_path``: each
    with its two identifiers and the source table whose row holds both.
    """
    work = WorkTables(patients.sparkSession, "identity")
    try:
        records = work.keep(record_identifiers(patients, requests), "records")
        common = work.keep(common_numbers(records, most_ids), "common")
        single = records.select("tabela", F.xxhash64("nodes").alias("row"), "nodes", F.explode("nodes").alias("node"))
        counted = single.join(common, "node", "left_anti")
        # Each row ties its identifiers to the smallest of them.
        tied = counted.withColumn("hub", F.col("node")).groupBy("tabela", "row", "nodes").agg(F.min("hub").alias("hub"), F.collect_set("node").alias("ends"))
        links = tied.select("tabela", F.col("hub").alias("b"), F.explode("ends").alias("a")).where("a != b").distinct()

        def parts(node: str, *names: str) -> list[Column]:
            kind = F.element_at(F.create_map(*[F.lit(x) for kind, digit in KINDS.items() for x in (digit, kind)]), F.substring(node, 1, 1))
            return [kind.alias(names[0]), F.expr(f"substring({node}, 2)").alias(names[1])]

        links.select(*parts("a", "tipo_a", "valor_a"), *parts("b", "tipo_b", "valor_b"), "tabela").write.mode("overwrite").parquet(links_path)
        nodes = single.select("node").distinct()
        roots = connected(links, nodes.join(common, "node", "left_anti"), work)
        sizes = roots.groupBy("root").agg(F.count_if(F.col("node").startswith(KINDS["id"])).alias("n_ids"))
        named = roots.join(sizes, "root").select("node", F.expr("substring(root, 2)").alias("pessoa"), "n_ids", F.lit(0).cast("long").alias("comum"))
        both = named.union(common.select("node", F.lit(None).cast("string"), F.lit(None).cast("long"), F.lit(1).cast("long")))
        out = f"{links_path.rstrip('/')}_pessoas"
        both.select(*parts("node", "tipo", "valor"), "pessoa", "n_ids", "comum").write.mode("overwrite").parquet(out)
        return patients.sparkSession.read.parquet(out)
    finally:
        work.close()
