"""The distributed model against one that keeps everything in dictionaries."""

import math
import re
import tempfile
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gestar.llm.ngram_model import DISCOUNTED, discounts, score_texts, score_with_model, train_model

TEXTS = ["the cat sat on the mat", "The cat  ate", "", None, "the\tdog sat\non the cat", "a " * 40, "the cat sat on a mat the end", "Ünder the cat", " the dog ",
         "new words only here", "the cat sat on the mat"]


def brute_force(texts, train, order):
    """Log10 probability of each text and, for one history, the sum over all words."""
    tokens = [re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + ["</end>"] for t in texts]
    counts = {k: Counter() for k in range(1, order + 1)}
    for words, used in zip(tokens, train):
        padded = ["<before>"] * (order - 1) + words
        for i in range(order - 1, len(padded)) if used else []:
            for k in counts:
                counts[k][tuple(padded[i - k + 1:i + 1])] += 1
    d = {k: discounts([sum(c == r for c in counts[k].values()) for r in range(DISCOUNTED + 2)]) for k in counts}
    kept = {k: {g: d[k][min(c, DISCOUNTED + 1)] * c for g, c in counts[k].items()} for k in counts}
    total = sum(counts[1].values())
    known = sum(kept[1].values())
    unknown = 1 - known / total if known < total else 1 / (total + 1)

    def p(gram):
        if len(gram) == 1:
            return kept[1][gram] / known * (1 - unknown) if gram in kept[1] else unknown
        after = {g: c for g, c in counts[len(gram)].items() if g[:-1] == gram[:-1]}
        n, left = sum(after.values()), sum(kept[len(gram)][g] for g in after)
        if not n:
            return p(gram[1:])
        n += left > n - 1e-6
        if gram in after:
            return kept[len(gram)][gram] / n
        return (1 - left / n) / (1 - sum(p(g[1:]) for g in after)) * p(gram[1:])

    scores = []
    for words in tokens:
        padded = ["<before>"] * (order - 1) + words
        scores.append(sum(math.log10(p(tuple(padded[i - order + 1:i + 1]))) for i in range(order - 1, len(padded))))
    whole = sum(p(("the",) * (order - 1) + g) for g in counts[1]) + p(("the",) * (order - 1) + ("<unknown>",))
    return scores, whole, tokens, counts[1]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_brute_force(spark, order):
    train = [i % 4 != 3 for i in range(len(TEXTS))]
    want, whole, tokens, counts = brute_force(TEXTS, train, order)
    assert whole == pytest.approx(1, abs=1e-9)
    docs = spark.createDataFrame([(i, t, u, "x") for i, (t, u) in enumerate(zip(TEXTS, train))], "doc_id long, text string, used boolean, id string").repartition(3)
    got = {r.id: r for r in score_texts(docs, F.col("used"), order=order).collect()}
    assert len(got) == len(TEXTS)
    n, types = sum(counts.values()), len(counts)
    for i, words in enumerate(tokens):
        assert got[i].score == pytest.approx(want[i], abs=1e-9)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum((w,) in counts for w in words), n)
        assert got[i].base_score == pytest.approx(sum(np.log10((counts[(w,)] + 0.1) / (n + 0.1 * (types + 1))) for w in words))


def test_nothing_to_learn(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    assert [(r.id, r.score, r.n_known) for r in score_texts(docs, F.lit(False)).orderBy("id").collect()] == [(None, 0, 0), (1, 0, 0)]
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("order", [1, 3])
def test_stored_model_scores_other_texts(spark, order):
    """A model stored from some texts gives the others the scores that one run over all of them gives."""
    train = [i % 4 != 3 for i in range(len(TEXTS))]
    want, _, tokens, counts = brute_force(TEXTS, train, order)
    docs = spark.createDataFrame([(i, t, u) for i, (t, u) in enumerate(zip(TEXTS, train))], "doc_id long, text string, used boolean").repartition(3)
    where = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/model"
    train_model(docs.where("used"), where, order=order)
    for others in (docs.where("NOT used"), docs.repartition(5)):
        got = {r.id: r for r in score_with_model(others, where).collect()}
        assert len(got) == others.count()
        for i, r in got.items():
            assert r.score == pytest.approx(want[i], abs=1e-9)
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens[i]), sum((w,) in counts for w in tokens[i]), sum(counts.values()))


def test_stored_model_of_nothing(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    where = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/model"
    train_model(docs.limit(0), where)
    assert [(r.id, r.score, r.n_known) for r in score_with_model(docs, where).orderBy("id").collect()] == [(None, 0, 0), (1, 0, 0)]
