"""The manifest against a plain tree over lists; rows and their changes are made up for the tests."""

import hashlib
import zlib
from itertools import count

import pytest
from pyspark.sql import functions as F

from gestar.llm import manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """Root, and for each leaf its (left, right) steps."""
    at, paths, nodes = list(range(len(leaves))), [[] for _ in leaves], list(leaves)
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            paths[leaf].append((nodes[i - 1], None) if i % 2 else (None, nodes[i + 1] if i + 1 < len(nodes) else None))
        nodes = [sha(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
        at = [i // 2 for i in at]
    return nodes[0], paths


def plain_manifest(rows):
    """{leaf number: (subroot, root, steps)} of ``rows`` (group, id, digest)."""
    order = {}
    for k, (group, i, h) in enumerate(rows):
        order.setdefault(group, []).append(((i is not None, i or 0, h), k))
    groups = sorted(order, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([rows[k][2] for _, k in sorted(order[g])]) for g in groups}
    root, onward = plain_tree([trees[g][0] for g in groups])
    return {k: (trees[g][0], root, steps + up) for g, up in zip(groups, onward) for (_, k), steps in zip(sorted(order[g]), trees[g][1])}


@pytest.mark.parametrize("levels", [2, 10])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    ids, rows = count(), []
    for group, size in {"en": 37, None: 5, "é": 1, "de": 16, "": 2, "Z": 17}.items():
        rows += [(group, next(ids) * 7 % 101, "x") for _ in range(size)]
    rows += [("en", None, "y"), ("en", None, "z"), ("en", 3, "same"), ("en", 3, "same")]
    rows = [(g, i, v, k) for k, (g, i, v) in enumerate(rows)]
    table = spark.createDataFrame(rows, "`group` string, id long, h string, path int").repartition(5)
    leaf = manifest.row_digest(F.col("id"), F.col("h"), F.col("path"))
    digests = [(g, i, sha(*[f"{len(str(x))}:{x}" if x is not None else "-" for x in (i, v, k)])) for g, i, v, k in rows]
    expected, got = plain_manifest(digests), manifest.manifest(table, leaf, "id", "group").collect()
    assert len(got) == len(rows)
    for r in got:
        subroot, root, steps = expected[r.row.path]
        assert (r.leaf, r.subroot, r.root) == (digests[r.row.path][2], subroot, root)
        assert [(s.left, s.right) for s in r.path] == steps


def test_no_rows_and_one_row(spark):
    table = spark.createDataFrame([(1, None)], "id long, g string")
    leaf = manifest.row_digest(F.col("id"))
    assert manifest.manifest(table.limit(0), leaf, "id", "g").count() == 0
    r = manifest.manifest(table, leaf, "id", "g").first()
    assert r.leaf == r.subroot == r.root == sha("1:1") and r.path == []


def test_registered_query_finds_changed_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").collect()

    def leaf(r, more=0):
        values = (r.doc_id, r.source, r.lang, None if r.n_chars is None else r.n_chars + more, r.text)
        return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])

    expected = plain_manifest([(r.lang, r.doc_id, leaf(r)) for r in docs])
    got = {r.doc_id: r for r in manifest.document_proofs(spark, small_dir).collect()}
    assert len(got) == len(docs)
    for k, doc in enumerate(docs):
        r, (subroot, root, steps) = got[doc.doc_id], expected[k]
        tampered = zlib.crc32(str(doc.doc_id).encode()) % 7 == 0
        at = leaf(doc, int(tampered))
        for left, right in steps:
            at = sha(left or "", at, right or "")
        assert (r.leaf, r.subroot, r.root, r.folded_root) == (leaf(doc), subroot, root, at)
        assert r.proof_sha256 == sha(*[x for step in steps for x in step if x])
        assert r.verified == (not tampered or doc.n_chars is None)
