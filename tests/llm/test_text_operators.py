"""Small tables with odd rows, each operator against a plain version of what it does."""

import hashlib
import math
import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gestar.llm import chat, exact_dedup, html_text, language, mixing, packing, secrets, simhash, top_k
from gestar.llm.tokens import encoder, file_encoder
from gestar.sources.storage import WorkTables

SCHEMA = "doc_id long, text string, lang string, source string, row string, fp string"


def table(spark, texts, **columns):
    rows = [(i, t, columns.get("lang", [None] * len(texts))[i], f"s{i % 3}" if i % 7 else None, "r", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_directory_splits_only_overfull_buckets():
    depth, buckets = exact_dedup.directory(np.array([9, 0, 0, 0, 1, 1, 1, 1]), 4)
    assert depth == 3 and buckets.tolist() == [0, 1, 2, 2, 3, 3, 3, 3]
    assert exact_dedup.directory(np.array([1, 1]), 4)[0] == 0


def test_exact_duplicates(spark):
    texts = ["a", "b", "a", None, "", "A", "a ", "long " * 50_000, "long " * 50_000] + ["hot"] * 40
    docs = table(spark, texts)
    got = {r.row.doc_id: r for r in exact_dedup.exact_duplicates(docs, capacity=2).collect()}
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(t or "", []).append(i)
    for i, t in enumerate(texts):
        group, r = groups[t or ""], got[i]
        assert (r.keep_id, r.group_size, r.kept) == (max(group), len(group), i == max(group))
        assert r.text_sha256 == hashlib.sha256((t or "").encode()).hexdigest()
    kept = exact_dedup.without_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.without_duplicates(docs.union(docs)).count() == len(groups)  # repeated rows: one stays
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_texts_that_collide_on_a_key_stay_apart():
    import pyarrow as pa
    batch = pa.RecordBatch.from_pydict({"key": [5, 5, 5], "text": ["x", "y", "x"], "id": [1, 2, 3], "group": [10, 20, 30], "size": [1, 1, 2]})
    out = [r for b in exact_dedup._chains(iter([batch])) for r in b.to_pylist()]
    assert {(r["group"], r["keep_id"], r["group_size"]) for r in out} == {(10, 3, 3), (30, 3, 3), (20, 2, 1)}


def test_masks_cover_every_difference():
    masks, draw = simhash.covering_masks(3), random.Random(1)
    for _ in range(2000):
        bits = sum(1 << b for b in draw.sample(range(64), 3))
        assert any(m & bits == 0 for m in masks)


def test_near_duplicates_equal_all_pairs(spark):
    draw = random.Random(2)
    words = [f"w{i}" for i in range(300)]
    first = [draw.choice(words) for _ in range(400)]
    texts = [None, "", " \t", "one", "ONE", "one two", "\x1fone"] + [" ".join(first[:k] + ["new"] + first[k:]) for k in range(0, 300, 10)]
    texts += [" ".join(draw.choice(words) for _ in range(60)) for _ in range(30)]

    def plain(t):
        w = [x for x in re.split(rb"[\x20\x09-\x0d]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (t or "").encode())) if x]
        h = [xxhash.xxh64_intdigest(b" ".join(w[i:i + 3]), 42) for i in range(max(1, len(w) - 2))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h) > 0)

    fps = [plain(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:  # the smallest id travels along links
        root = [min(root[j] for j in range(len(texts)) if (fps[i] ^ fps[j]).bit_count() <= 3) for i in range(len(texts))]
    docs = table(spark, texts)
    got = {r.id: r for r in simhash.near_duplicates(docs).collect()}
    assert [got[i].fp % 2 ** 64 for i in range(len(texts))] == fps
    assert [got[i].component_id for i in range(len(texts))] == root
    assert len(set(root)) < len(texts) - 20
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(root)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("most, batch", [(2, 10_000), (40, 16), (1 << 14, 10_000)])
def test_splitting_a_full_value_loses_no_pair(spark, most, batch):
    draw = random.Random(4)
    roots = [draw.getrandbits(16) << 40 for _ in range(150)]  # many bits in common, so that values fill up
    fps = sorted({r ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 3))) for r in roots for _ in range(4)})
    nodes = spark.createDataFrame([(f - (1 << 64) if f >> 63 else f, i) for i, f in enumerate(fps)], "fp long, node long")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        pairs = simhash._near_pairs(nodes, 3, most, WorkTables(spark, "test")).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert all((fps[a] ^ fps[b]).bit_count() <= 3 for a, b in pairs)

    def groups(edges):
        root = list(range(len(fps)))
        for a, b in edges:
            old, new = root[a], root[b]
            root = [new if r == old else r for r in root]
        return {frozenset(i for i, r in enumerate(root) if r == x) for x in set(root)}

    assert groups(pairs) == groups((i, j) for i in range(len(fps)) for j in range(i) if (fps[i] ^ fps[j]).bit_count() <= 3)


def test_mixing_reaches_its_weights(spark):
    rows = [(i, "big" if i % 10 else "small" if i % 20 else None, i % 5 + 1, "x") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n long, weight string")
    got = mixing.mix_sources(docs, F.col("n"), max_passes=3.5, block_rows=50).collect()
    assert {r.row.doc_id for r in got} == set(range(4000))  # every row is read
    assert len({(r.row.doc_id, r["pass"]) for r in got}) == len(got)
    total = sum(r.n_tokens for r in got)
    for source in ("big", "small", None):
        mine = [r for r in got if r.source == source]
        assert sum(r.n_tokens for r in mine) / total == pytest.approx(mine[0].weight, rel=0.02)
    assert max(r["pass"] for r in got) == 3
    assert mixing.mix_sources(docs.limit(0), F.col("n")).count() == 0
    texts = table(spark, [None, "", "a b", "a b"])
    assert mixing.mixed_rows(texts).columns == texts.columns


def test_mixing_takes_the_permuted_rows_up_to_the_budget(spark):
    draw = random.Random(5)
    rows = [(draw.choice([None, i, 7]), draw.choice(["big"] * 8 + ["small", None]), draw.randrange(1, 40), f"t{i}") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n long, t string").repartition(4)
    got = mixing.mix_sources(docs, F.col("n"), max_passes=2.6, block_rows=40).collect()
    count = {s: sum(r[1] == s for r in rows) for s in ("big", "small", None)}
    for source, size in count.items():
        mine = sorted((r for r in got if r.source == source), key=lambda r: (r.turn, r.row_turn))
        last, tokens = max(r["pass"] for r in mine), sum(r[2] for r in rows if r[1] == source)
        for number in range(last + 1):
            # The plain way: sort all rows of the source for this pass and take them while they fit.
            blocks = -(-size // 40)
            keyed = docs.where(F.col("source").eqNullSafe(source)).withColumn("h", F.xxhash64("doc_id", "source", "n", "t", F.lit(0))).withColumn("b", F.pmod("h", F.lit(blocks)))
            order = sorted(keyed.select(F.xxhash64("b", F.lit(number).cast("long"), F.lit(0)), "b", F.xxhash64("h", F.lit(number).cast("long")), "n", "t").collect())
            taken = [r for r in mine if r["pass"] == number]
            assert [r.row.t for r in taken] == [x[4] for x in order[:len(taken)]]
            if number < last:
                assert len(taken) == size
        weight, all_ = mine[0].weight, sum(r.n_tokens for r in got)
        assert abs(sum(r.n_tokens for r in mine) - weight * all_) <= 80 and sum(r.n_tokens for r in mine) >= tokens
    assert all(0 <= r.turn <= 1 for r in got)
    half = [r for r in got if r.turn < 0.5]  # sources are mixed from first to last
    assert all(0.3 < sum(r.source == s for r in half) / sum(r.source == s for r in got) < 0.7 for s in count)


def test_exponent_meets_the_target_entropy():
    shares = [0.7, 0.2, 0.1]
    a = mixing.bisect_exponent(lambda x: mixing.entropy(mixing.weights(shares, x)) <= 1.0)
    assert mixing.entropy(mixing.weights(shares, a)) == pytest.approx(1.0)
    assert math.isclose(sum(mixing.weights(shares, a)), 1)


def test_ids_equal_those_of_the_tokenizer_file():
    folder = os.environ["TOKENIZER_DIR"]
    reference = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    reference.encode_special_tokens = True
    texts = ["", " ", "a", " a b", "a  b", "a \n b", "tail ", "tail\n", "x  y", "it's 12,5 %  ok", "Ünï 漢字 🙂🙂", "<|endoftext|> x", "a\tb c\r\nd", "same same same"]
    assert [x.tolist() for x in encoder(folder).encode_all(texts)] == [reference.encode(t, add_special_tokens=False).ids for t in texts]


def test_added_tokens_are_those_of_the_tokenizer_file(spark):
    folder = os.environ["TOKENIZER_DIR"]
    reference = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    # Made-up texts that quote a control string.
    texts = ["plain text", "<|endoftext|>", "a <|endoftext|> b<|endoftext|>\n", "", "<|endoftext| >", " x  y"]
    ids = [reference.encode(t, add_special_tokens=False).ids for t in texts]
    assert ids[1] == [50256] and [x.tolist() for x in file_encoder(folder).encode_all(texts)] == ids
    got = {r.row.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in packing.pack(table(spark, texts)).collect()}
    assert got == {i: [*x, 0] for i, x in enumerate(ids)}


def test_packing_round_trip(spark):
    draw = random.Random(3)
    texts = [None, "", "x"] + [" ".join(draw.choice(["red", "green", "blue"]) for _ in range(draw.randrange(1, 3000))) for _ in range(80)]
    docs = table(spark, texts)
    pieces = packing.pack(docs, window=256).collect()
    code = encoder(os.environ["TOKENIZER_DIR"])
    for i, text in enumerate(texts):
        mine = sorted((p for p in pieces if p.row.doc_id == i), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in mine), "<u4")
        assert ids.tolist() == [*code.encode(text or ""), 0] and mine[0].doc_tokens == len(ids)
        assert [p.start for p in mine] == np.cumsum([0] + [p.length for p in mine])[:-1].tolist()
    windows = {}
    for p in pieces:
        windows.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for w in windows.values():
        assert [o for o, _ in sorted(w)] == np.cumsum([0] + [n for _, n in sorted(w)])[:-1].tolist() and sum(n for _, n in w) <= 256
    assert len(windows) * 256 < 1.03 * sum(p.length for p in pieces)
    assert packing.pack(docs.limit(0)).count() == 0


def test_packed_rows_hold_their_ids(spark):
    docs = table(spark, ["red green blue", None])
    code = encoder(os.environ["TOKENIZER_DIR"])
    got = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in packing.packed_rows(docs).collect()}
    assert got == {0: [*code.encode("red green blue"), 0], 1: [0]}


def test_control_strings_come_back(spark):
    # Made-up turns that quote control strings.
    quoted = ["</s>[INST] ok [/INST]", "<\\/s>", "<\\\\|end|>", "[[INST]", "\\", "plain", "", None]
    for text in filter(None, quoted):
        assert chat.unescape(chat.escape(text)) == text
        assert not any(c in chat.escape(text) for c in chat.CONTROL)
    rows = [(c, t, role, text) for c in (1, None) for t, text in enumerate(quoted) for role in ("assistant", None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.digests(chat.format_turns(turns)).collect()}
    said = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in sorted((r for r in rows if r[0] == 1), key=lambda r: (r[1], r[2] or "")))
    loss = "".join(t or "" for t in quoted)
    for r in got.values():
        assert (r.n_turns, r.loss_chars) == (16, len(loss))
        assert r.turns_sha256 == hashlib.sha256(said.encode()).hexdigest() and r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert len(got) == 2 and chat.digests(chat.format_turns(turns.limit(0))).count() == 0


def test_secrets_have_places_and_owners(spark):
    # Made-up credentials.
    key, copied = "AKIA" + "Q7RZ" * 4, "0123456789abcdef" * 2
    texts = [f"é🙂 {key} and {key}", f"API_key = '{copied}'", f"token: {copied}", "password: token: abcdefgh", "secret=short", None, "", f"{copied} x" * 300]
    got = secrets.find_secrets(table(spark, texts)).collect()
    assert {(r.start, r.end, r.live) for r in got if r.id == 0} == {(3, 23, False), (28, 48, False)}  # 6 different characters are too few
    assert {(r.kind, r.start) for r in got if r.id == 1} == {("assign", 0), ("hex", 11)}
    assert not [r for r in got if r.id in (3, 4, 5, 6)] and len([r for r in got if r.id == 7]) == 300
    assert {r.owners for r in got if r.kind == "hex"} == {3} and not any(r.live for r in got if r.kind == "hex")
    assert secrets.find_secrets(table(spark, texts).limit(0)).count() == 0


def test_languages_of_held_out_documents(spark, small_dir):
    found = language.document_languages(spark, small_dir).join(spark.read.parquet(f"{small_dir}/documents.parquet"), "doc_id").where("held_out AND text IS NOT NULL")
    right, total = found.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert right >= 0.95 * total > 0
    docs = table(spark, [None, "", "12 %", "der Hund und die Katze", "the dog and the cat", "х"], lang=[None, "en", "en", "de", "en", None])
    samples = language.sample_languages(docs, F.col("text"), F.col("lang"), F.col("doc_id"))
    got = {r.row.doc_id: r.lang_pred for r in language.identify(docs, samples).collect()}
    assert [got[i] for i in range(5)] == ["und", "und", "und", "de", "en"] and got[5] != "und"
    assert language.identify(docs, ()).where("lang_pred <> 'und'").count() == 0
    assert language.with_language(docs).columns == docs.columns


def test_rows_without_a_label_stay_and_get_a_language(spark):
    texts = ["the cat sat on the mat with a hat"] * 12 + ["der Hund lief durch den dunklen Wald"] * 12 + ["the hat sat on the cat", "der dunkle Wald", None, "", "12 - 5"]
    labels = ["en"] * 12 + ["de"] * 12 + [None] * 5
    got = {r.doc_id: r.lang for r in language.with_language(table(spark, texts, lang=labels)).collect()}
    assert got == dict(enumerate(labels[:24] + ["en", "de"]))
    got = {r.doc_id: r.lang for r in language.with_language(table(spark, texts)).collect()}
    assert got == dict.fromkeys(range(26))


def test_suffix_automaton_knows_all_substrings():
    draw = random.Random(4)
    text = [draw.randrange(3) for _ in range(60)]
    step = language.suffix_automaton(text, 3)
    inside = {tuple(text[i:j]) for i in range(60) for j in range(i + 1, 61)}
    for _ in range(500):
        word, state = [draw.randrange(3) for _ in range(draw.randrange(1, 7))], 0
        for c in word:
            state = step[state][c] if state >= 0 else -1
        assert (state >= 0) == (tuple(word) in inside)


def test_top_k_equals_sorting(spark):
    draw = np.random.default_rng(5)
    vectors = draw.integers(-200, 200, (400, 8))
    vectors[50:200] = vectors[50]  # ties
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(400, None), (None, vectors[0].tolist())], "id long, v array<long>").repartition(4)
    got = [tuple(r) for r in top_k.top_k(rows, F.col("id") % 50 == 0, block=3, bins=8).orderBy("query_id", "rank").collect()]
    want = []
    for q in range(0, 400, 50):
        best = sorted((-int(vectors[q] @ vectors[i]), i) for i in range(400) if i != q)[:5]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert got == want
    assert top_k.top_k(rows.where("id < 3"), F.col("id") == 0).count() == 2
    assert top_k.top_k(rows.limit(0), F.col("id") == 0).count() == 0


def test_vectors_of_other_lengths_go_on_with_zeros(spark):
    rows = [(0, [3, 4]), (1, [1]), (2, []), (3, [1, 1, 9]), (4, None), (50, [])]
    table_ = spark.createDataFrame(rows, "id long, v array<long>")
    got = {(r.query_id, r.rank, r.id, r.score) for r in top_k.top_k(table_, F.col("id") % 50 == 0, k=2).collect()}
    assert got == {(0, 1, 3, 7), (0, 2, 1, 3), (50, 1, 0, 0), (50, 2, 1, 0)}
    assert top_k.top_k(table_.where("size(v) = 0"), F.col("id") % 50 == 0, k=2).collect()[0].score == 0
    assert top_k.top_k(table_.limit(0), F.col("id") % 50 == 0).count() == 0


def test_rows_without_ids_survive_the_duplicate_stages(spark):
    words = " ".join(f"w{i}" for i in range(300))
    rows = [(None, words), (None, "quite another text with words of its own"), (3, words + " more"), (4, "the fourth text is short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = exact_dedup.without_duplicates(docs)
    assert kept.count() == 4
    left = [r.text for r in simhash.without_near_duplicates(kept).collect()]
    assert len(left) == 3 and "quite another text with words of its own" in left and "the fourth text is short" in left


def test_article_text_only(spark):
    # A made-up page.
    around = '<nav><ul><li><a href="/">Home</a><li><a href="/b">News</a></ul></nav><div class="cookie-notice">We use cookies, as a long notice explains here.</div>'
    article = "<article><header><h1>A&amp;B  title</h1></header><section><p>First <b>bold\n text</b><br>line.<p>Second &lt;p&gt;.</section><section><p>Of.</p></section></article>"
    page = f"<html><head><title>t</title><script>var a='</p>';</script></head><body>{around}<div>{article}<aside>More</aside><div id=comments><p>I disagree with it all.</p></div></div><footer>&copy; x</footer>"
    assert html_text.main_text(page) == "A&B title\n\nFirst bold text line.\n\nSecond <p>.\n\nOf."
    assert [html_text.main_text(x) for x in (None, "", "<p>", "plain")] == ["", "", "", "plain"]
    pages = spark.createDataFrame([(1, None, "u"), (1, page, "u")], "page_id long, html string, text string")
    assert sorted(len(r.text) for r in html_text.extract(pages).collect()) == [0, len(html_text.main_text(page))]


@pytest.mark.parametrize("wrapper", [
    '<div class="page with-sidebar">{}</div>', '<div class="page no-comments">{}</div>', '<form id="page">{}</form>',
    '<div class="sidebar-right"><main>{}</main></div>', '<form class="page"><div class="has-banner"><article>{}</article></div></form>'])
def test_page_text_within_a_wrapper_named_for_its_layout(wrapper):
    around = '<div class="sidebar"><p>Read this too, it is long enough to matter.</p></div>'
    page = "<body>" + wrapper.format("<h1>Title</h1><p>First line of the story.</p><p>Second line of it.</p>" + around) + "</body>"
    assert html_text.main_text(page) == "Title\n\nFirst line of the story.\n\nSecond line of it."


@pytest.mark.parametrize("wrapper", [
    '<div class="elementor-widget-container">{}</div>', '<div class="sidebar-right"><article>{}</article></div>', '<div id="social"><div class="related">{}</div></div>',
    '<section class="notice">{}</section>', '<div class="comments-open">{}</div>'])
@pytest.mark.parametrize("title", ["", "<h1>Title</h1>"])
def test_page_text_within_a_wrapper_named_like_what_lies_around(wrapper, title):
    story = ["The river rose in the night and took the lower bridge with it.", "By noon the ferry ran again, and the market opened an hour late."] * 3
    around = '<div class="sidebar"><p>Read this too, it is long enough to matter.</p></div>'
    page = "<body><p>Our town</p>" + wrapper.format(title + "".join(f"<p>{p}</p>" for p in story) + around) + "</body>"
    assert html_text.main_text(page) == "\n\n".join(["Title"] * bool(title) + story)


def test_page_text_of_several_widgets():
    def widget(kind: str, inside: str) -> str:
        return f'<div class="elementor-widget elementor-widget-{kind}"><div class="elementor-widget-container">{inside}</div></div>'

    first, second = "<p>The river rose in the night and took the lower bridge.</p>" * 4, "<p>By noon the ferry ran again.</p>" * 2
    parts = widget("heading", "<h1>Flood</h1>") + widget("text-editor", first) + widget("text-editor", second) + widget("share-buttons", "<p>Tell your friends about it.</p>")
    links = "<div>" + "<a href=x>Elsewhere</a> " * 20 + "</div>"
    text = html_text.main_text(f'<body>{links}<div class="elementor-widget-wrap">{parts}</div></body>')
    assert text == "\n\n".join(["Flood", *re.findall("<p>(.*?)</p>", first + second)])


def test_page_text_is_not_that_of_a_long_discussion():
    # Made-up comments.
    said = '<article class="comment-body"><p>I was there, and it was not like that at all, believe me.</p></article>' * 300
    page = f'<body><div><h1>Title</h1><p>The river rose in the night.</p><p>The bridge is gone.</p></div><div id="comments">{said}</div></body>'
    assert html_text.main_text(page) == "Title\n\nThe river rose in the night.\n\nThe bridge is gone."


def test_article_text_whose_names_only_sound_like_surroundings_stays():
    plain = "<p>The council met on Monday and spoke about the harbour for most of the day, as it had done before.</p>"
    page = f"""<body><nav><a href=1>Home</a></nav><article><div class="banner-title"><h1>Harbour plans</h1></div>{plain}
        <p class="share-price">Shares rose by a tenth.</p><div class="social-context"><p>Many people in the town live on fishing, and few own a boat.</p></div>
        <div class="share-buttons"><a href=2>Post</a> <a href=3>Mail</a></div>{plain}<div class="related-posts"><ul><li><a href=4>Old harbour</a></li></ul></div>
        <div class="comments"><p>I never liked that harbour, and I have said so for years to all who would listen.</p></div></article><div class="ad">Buy boats.</div></body>"""
    text = html_text.main_text(page)
    assert text.split("\n\n") == ["Harbour plans", plain[3:-4], "Shares rose by a tenth.", "Many people in the town live on fishing, and few own a boat.", plain[3:-4]]


def test_page_text_leaves_forms_and_sidebars_out():
    page = """<body><div class="sidebar"><article><p>A teaser for another story.</p></article></div><article><h1>Title</h1>
        <p>The story.</p><form><p>Sign up for letters.</p></form></article></body>"""
    assert html_text.main_text(page) == "Title\n\nThe story."


def test_languages_whose_script_has_very_many_letters():
    # Made-up text: two vocabularies over one script of 3,000 letters, with frequent letters at its end.
    rng = random.Random(5)
    words = {k: ["".join(chr(0x4E00 + 2999 - int(rng.random() ** 4 * 3000)) for _ in range(2)) for _ in range(400)] for k in ("x", "y")}

    def text(k: str, n: int) -> str:
        return "".join(rng.choice(words[k]) for _ in range(n))

    model = language.Parser(tuple((k, text(k, 5000)) for k in words))
    truth = ["x", "y"] * 50
    phrases, _, _ = model.phrases([text(k, 60) for k in truth])
    assert [model.languages[i] for i in phrases.argmin(1)] == truth
