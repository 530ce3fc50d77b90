"""Phrase mining against plain counting; the texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from gestar.llm import phrases


def plain(docs, least, most_words, top):
    counts, n = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, most_words + 1):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        rows = []
        for p, a in f.items():
            if len(p) < 2 or a < least:
                continue
            longer = [q for q, b in f.items() if len(q) > len(p) and b >= a and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))]
            if not longer:
                score, k = min((1000 * a * n[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


def texts():
    draw = random.Random(3)
    words = ["the", "The", "of", "new", "York", "city", "é", "É", "x y", "a-b", "日本", "'s", "new york"]
    ends = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", "; ", "\x0b"]
    made = [(draw.choice(["en", "en", None, "und", "fr"]), "".join(draw.choice(words) + draw.choice(ends) for _ in range(draw.randrange(60)))) for _ in range(300)]
    return made + [("en", None), ("en", ""), ("fr", " .. "), ("en", "over and over again " * 3000), ("xx", "rare words")] + made[:40]


@pytest.mark.parametrize("block_bytes, filter_bits", [(1 << 22, 27), (500, 16)])
def test_phrases_equal_plain_counting(spark, block_bytes, filter_bits):
    docs = texts()
    table = spark.createDataFrame([(i, lang, t) for i, (lang, t) in enumerate(docs)], "doc_id long, lang string, text string").repartition(4)
    got = phrases.collocations(table, least=20, top=50, block_bytes=block_bytes, filter_bits=filter_bits).collect()
    assert sorted(tuple(r)[:8] for r in got) == plain(docs, 20, 5, 50)
    for r in got:
        assert r.phrase in re.sub(r"[ \t]+", " ", docs[r.example][1].replace("N", "n").replace("Y", "y").replace("T", "t"))
    assert phrases.collocations(table.limit(0)).count() == 0


def test_colliding_fingerprints_come_apart():
    block = phrases.Block(["ab cd ab cd ef cd", "ab\tcd a-long-word-1-end a-long-word-2-end"], 1)
    first, _ = block.fingerprints(2)
    others = block.second(first, 2)
    at, n = phrases.runs(np.zeros(len(first), np.uint64), others)  # as if all phrases had one fingerprint
    found = Counter()
    for text, k in zip(block.spell(first[at], 2), n.tolist()):
        found[text] += k
    assert found == {"ab cd": 3, "cd ab": 1, "cd ef": 1, "ef cd": 1, "cd a-long-word-1-end": 1, "a-long-word-1-end a-long-word-2-end": 1}
    assert len(set(others.tolist())) == len(found) and block.text_of(first).tolist() == [0] * 5 + [1] * 3


def test_rows_without_ids(spark):
    table = spark.createDataFrame([(None, "en", "a b")] * 30 + [(4, "en", "a c")] * 30, "doc_id long, lang string, text string")
    got = {(r.phrase, r.a, r.example) for r in phrases.collocations(table, least=20).collect()}
    assert got == {("a b", 30, None), ("a c", 30, 4)}


def test_registered_query_equals_plain_counting(spark, small_dir):
    docs = [(r.lang, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    got = phrases.document_phrases(spark, small_dir).collect()
    assert got and sorted(tuple(r)[:8] for r in got) == plain(docs, 100, 5, 2000)
