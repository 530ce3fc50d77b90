"""The whole pipeline over a small folder with odd rows; the rows are made up for the tests."""

import os
import random
import tempfile

import numpy as np

import corpus_pipeline
from gestar.llm.tokens import file_encoder, tokenizer_folder
from gestar.sources.storage import shared_root


def test_pipeline_keeps_clean_documents_and_leaves_only_its_result(spark):
    draw = random.Random(1)
    texts = {i: " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(60)) + f" number {i}." for i in range(30)}
    rows = [(i, t, "en", f"s{i % 2}", len(t)) for i, t in texts.items()]
    rows += [(100, texts[3], "en", "s1", 1), (101, None, None, None, None), (102, "12345 67", "en", "s0", 8), (None, "A text without an id, which is no copy of anything here.", None, "s0", 5)]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    root = shared_root(spark).removeprefix("file:")
    before = set(os.listdir(root)) if os.path.isdir(root) else set()
    out = corpus_pipeline.run(spark, folder)
    pieces = out.collect()
    new = set(os.listdir(root)) - before
    assert len(new) == 1 and os.listdir(os.path.join(root, *new)) == ["packing"]

    whole = {}
    for r in sorted(pieces, key=lambda r: (str(r.doc_id), r.start)):
        assert r.length <= 1024 and len(r.ids) == 4 * r.length
        whole.setdefault(r.doc_id, {})[r.start] = np.frombuffer(r.ids, "<u4")
    encode = file_encoder(tokenizer_folder(None))
    ids = {k: np.concatenate([v[s] for s in sorted(v)]).tolist() for k, v in whole.items()}
    assert 101 not in ids and 102 not in ids and 3 not in ids  # no text, no letter, and the older of two copies
    expected = {k: t for k, t in texts.items() if k != 3} | {100: texts[3], None: rows[-1][1]}
    assert ids.keys() == expected.keys()
    for k, text in expected.items():
        assert ids[k] == encode.encode_all([text])[0].tolist() + [0]
