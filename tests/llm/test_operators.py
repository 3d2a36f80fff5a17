"""The text operators against brute force, exact round trips and odd rows.

All texts, findings and personal data here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldlake.llm import (
    components, decontaminate, language_model, packing, page_text, personal_data, quality, secrets, simhash, toxicity,
    vector_search)

#: Rows with nulls, blank and repeated texts, a repeated row, and a column whose name an operator also uses.
ODD = [(1, "one two three four five six", "x"), (2, None, "x"), (3, "", None), (4, "  \n ", "x"), (5, "one", "x"),
       (5, "one", "x"), (None, "one two three four five six", "x"), (6, "ünï " * 3000, "x")]
ODD_SCHEMA = "doc_id long, text string, fingerprint string"


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, ODD_SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], ODD_SCHEMA)


def words(random, n, vocabulary=400):
    return " ".join(f"w{i}" for i in random.integers(0, vocabulary, n))


# --- near duplicates ---

def test_near_links_match_brute_force(spark):
    random = np.random.default_rng(1)
    values = random.integers(-2**63, 2**63 - 1, 300)
    near = [int(v) for v in values]
    for _ in range(300):  # chains of values a few bits apart
        near.append(int(np.int64(near[random.integers(len(near))]) ^ np.int64(sum(1 << int(b) for b in random.choice(63, random.integers(1, 6), False)))))
    near = sorted(set(near))
    links = simhash.near_links(spark.createDataFrame([(v,) for v in near], "fingerprint long"))
    found = {r["node"]: r["root"] for r in components.connected_components(links).collect()}
    group = {v: v for v in near}

    def top(v):
        while group[v] != v:
            v = group[v]
        return v

    for i, a in enumerate(near):
        for b in near[i + 1:]:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 4:
                low, high = sorted((top(a), top(b)))
                group[high] = low
    assert {v: found.get(v, v) for v in near} == {v: top(v) for v in near}


def test_full_anchors_are_cut_into_tiles(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 5)
    values = [(i ^ i << 30,) for i in range(64)]
    links = simhash.near_links(spark.createDataFrame(values, "fingerprint long"))
    assert {r["root"] for r in components.connected_components(links).collect()} == {0}


def test_fingerprint_by_hand():
    import xxhash

    own = [xxhash.xxh64_intdigest(s, 42) for s in ("a b c d", "b c d e", "c d e a")]
    expected = sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in own) * 2 > 3)
    assert simhash.fingerprint("A b\tc  d\ne a") == expected
    assert simhash.fingerprint("x Y") == xxhash.xxh64_intdigest("x y", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(10, 60)] + [(3, 3), (7, 5), (5, 7)], "a long, b long")
    found = {r["node"]: r["root"] for r in components.connected_components(links).collect()}
    assert found == {i: 10 for i in range(10, 61)} | {5: 5, 7: 5}


def test_near_duplicates_of_odd_rows(odd, empty):
    rows = {(r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(odd).collect()}
    assert rows == {(1, 1), (None, 1), (2, 2), (3, 2), (4, 2), (5, 5), (6, 6)}
    assert simhash.near_duplicates(odd).count() == len(ODD)
    kept = simhash.without_copies(odd)
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 2, 5, 6]
    assert kept.columns == odd.columns
    clashing = odd.withColumns({name: F.lit(1) for name in ("_copy", "_repeated", "component_id", "count")})
    assert simhash.without_copies(clashing).count() == kept.count()
    assert simhash.near_duplicates(empty).count() == 0


# --- benchmark leaks ---

def test_leaks_match_brute_force(spark):
    random = np.random.default_rng(2)
    items = [(i, words(random, int(random.integers(5, 40)))) for i in range(30)]
    docs = []
    for i in range(120):
        text = words(random, int(random.integers(0, 600))).split()
        for _, item in [items[j] for j in random.integers(0, 30, 2)]:
            own = item.split()
            cut = own[:int(len(own) * random.choice([0.5, 0.8, 0.9, 1.0]))]
            at = int(random.integers(0, len(text) + 1))
            text[at:at] = cut
        docs.append((i, " ".join(text)))
    sets = lambda t: {tuple(t.split()[k:k + 5]) for k in range(len(t.split()) - 4)}
    expected = {(d, i) for d, text in docs for i, item in items if sets(item) and len(sets(item) & sets(text)) >= 0.8 * len(sets(item))}
    found = decontaminate.leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == expected
    assert expected


def test_leaks_in_blocks_and_odd_rows(spark, odd, empty, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_SHINGLES", 1)
    items = spark.createDataFrame([(1, "One, two three - four FIVE"), (2, None), (3, "one"), (4, "two three four five six")],
                                  "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.leaks(odd, items).collect()}
    assert found == {(1, 1), (None, 1), (1, 4), (None, 4)}
    assert 1 not in {r["doc_id"] for r in decontaminate.without_leaks(odd, items).collect()}
    assert decontaminate.without_leaks(odd.withColumn("_dirty", F.lit(1)).withColumn("item_id", F.lit(1)), items).count() == 7
    assert decontaminate.leaks(empty, items).count() == decontaminate.leaks(odd, items.limit(0)).count() == 0


def test_shingles_don_t_depend_on_the_chunk(monkeypatch):
    text = words(np.random.default_rng(3), 100)
    whole = decontaminate.shingle_hashes(text)
    for size in (1, 3, 7, 96):
        monkeypatch.setattr(decontaminate, "CHUNK_WORDS", size)
        assert (decontaminate.shingle_hashes(text) == whole).all()


# --- packing ---

def test_fullest_is_the_best_sum():
    random = np.random.default_rng(4)
    for _ in range(50):
        lengths = [(int(n), int(random.integers(1, 4))) for n in random.choice(np.arange(1, 40), 5, False)]
        room = int(random.integers(1, 120))
        sums = {0}
        for n, k in lengths:
            sums |= {s + n * j for s in sums for j in range(k + 1)}
        taken = packing.fullest(lengths, room)
        assert sum(n * k for n, k in taken.items()) == max(s for s in sums if s <= room)
        assert all(k <= dict(lengths)[n] for n, k in taken.items())


def test_packing_is_a_round_trip(spark, odd, empty):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = [t for _, t, _ in ODD if t] + ["a <|endoftext|> b", "it's fine ΑΣ", "1234 don't\tstop"]
    for text, ids in zip(texts, packing.token_bytes(texts, path)):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    rows = packing.pack(odd, capacity=64).toPandas()
    assert (rows.groupby("sequence_id")["length"].sum() <= 64).all()
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == (own["length"].cumsum() - own["length"]).tolist()
    total = sum(len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for _, t, _ in ODD)
    assert rows["length"].sum() == total and rows["sequence_id"].nunique() == -(-total // 64)
    assert packing.pack(empty).count() == 0


# --- vectors ---

def test_nearest_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 7)
    random = np.random.default_rng(5)
    vectors = np.concatenate([random.normal(0, 0.2, (300, 16)), np.repeat(random.normal(0, 0.2, (1, 16)), 40, axis=0)])
    bad = [(1000, None), (1010, [None] * 16), (1020, [float("nan")] * 16), (1030, []), (None, [0.1] * 16), (1040, [1.0, 2.0])]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + bad, "vec_id long, embedding array<double>")
    whole = np.floor(vectors * 256).astype(int)
    expected = []
    for i in range(0, len(whole), 10):
        order = sorted((-int(whole[i] @ whole[j]), j) for j in range(len(whole)) if j != i)[:5]
        expected += [(i, rank + 1, j, -score) for rank, (score, j) in enumerate(order)]
    found = vector_search.nearest(rows, "vec_id % 10 = 0")
    assert sorted(map(tuple, found.collect())) == expected
    assert vector_search.nearest(rows.limit(0), "true").count() == 0


# --- language model ---

def test_scores_match_brute_force(spark, odd, empty, monkeypatch):
    random = np.random.default_rng(6)
    texts = {i: " ".join(f"w{int(w)}" for w in random.zipf(1.5, int(random.integers(0, 80))) if w < 200) for i in range(40)}
    own = {i: t.split() for i, t in texts.items()}
    counts = Counter(w for t in own.values() for w in t)
    total = sum(counts.values())
    pairs = Counter(p for t in own.values() for p in zip(t, t[1:]))
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for size in (language_model.BLOCK, 100):  # the second makes many blocks and parts
        monkeypatch.setattr(language_model, "BLOCK", size)
        monkeypatch.setattr(language_model, "PART", size)
        found = {r["doc_id"]: r for r in language_model.scores(rows).collect()}
        for i, t in own.items():
            mine, uses = Counter(zip(t, t[1:])), counts - Counter(t)
            score = [math.log((pairs[p] - mine[p]) / uses[p[0]]) if pairs[p] > mine[p]
                     else math.log(0.4 * (uses[p[1]] or 0.4) / (total - len(t))) for p in zip(t, t[1:])]
            assert found[i]["n_pairs"] == len(score)
            assert found[i]["score"] == (pytest.approx(sum(score) / len(score)) if score else None)
    assert {r["doc_id"] for r in language_model.scores(odd).collect()} == {1, 2, 3, 4, 5, 6}
    assert language_model.scores(empty).count() == 0


def test_unknown_words_score_lowest(spark):
    random = np.random.default_rng(9)
    texts = [(i, words(random, 200, 50)) for i in range(30)]
    texts += [(100 + i, " ".join(f"q{i}x{k}" for k in range(200))) for i in range(5)]  # words that no other text has
    found = {r["doc_id"]: r["score"] for r in language_model.scores(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert max(found[100 + i] for i in range(5)) < min(found[i] for i in range(30)) - 3


# --- personal data ---

def test_pattern_spans():
    text = "é a.b@c.org, 10.0.0.256 10.0.0.25, 4111 1111 1111 1111, 4111111111111112, +1 (555) 010-2345 x@y"
    found = [(kind, text[start:end]) for kind, start, end in personal_data.pattern_spans(text)]
    assert found == [("email", "a.b@c.org"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-2345")]


def test_emails_match_the_plain_pattern():
    random = np.random.default_rng(7)
    for _ in range(2000):
        text = "".join(random.choice(list("ab.@-%é "), 30))
        plain = [("email", *m.span()) for m in personal_data.PATTERNS["email"].finditer(text)]
        assert personal_data._emails(text) == plain


def test_model_finds_held_out_spans_in_long_texts(spark, odd, empty):
    model = personal_data.default_model()
    texts, spans = personal_data.labelled_texts(200, seed=99)
    found = personal_data.model_spans(texts, model)
    right = sum(len(set(a) & set(b)) for a, b in zip(spans, found))
    assert right >= 0.9 * sum(map(len, spans)) and right >= 0.9 * sum(map(len, found))
    # The same number is found wherever it lies among the overlapping windows.
    for at in range(0, 200, 7):
        text = "word " * at + "call 555-010-2345 now " + "word " * 50
        start = text.index("555")
        assert ("phone", start, start + 12) in personal_data.model_spans([text], model)[0]
    assert personal_data.find(odd).count() == len(ODD)
    assert personal_data.find(empty).count() == 0
    masked = personal_data.masked(spark.createDataFrame([(1, "mail a.b@c.org now", 0), (2, None, 0)], "doc_id long, text string, n_chars long"))
    assert [tuple(r) for r in masked.collect()] == [(1, "mail <email> now", 16), (2, None, None)]


# --- classifiers ---

def labelled_docs(spark, bad, column):
    random = np.random.default_rng(8)
    rows = [(i, words(random, 60) + (" " + bad(random) if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    return docs, spark.createDataFrame([(i, flag) for i, _, flag in rows], f"doc_id long, {column} int"), {i: flag for i, _, flag in rows}


def test_severity_of_held_out_documents(spark, odd, empty):
    marks = ["grumble", "snarl", "hiss"]
    docs, labels, truth = labelled_docs(spark, lambda r: " ".join(r.choice(marks, r.integers(1, 12))), "toxic")
    found = toxicity.severity(docs, labels.where("doc_id < 200")).where("doc_id >= 200").toPandas()
    assert (found["toxic"].astype(int) == found["doc_id"].map(truth)).mean() >= 0.97
    assert found.loc[found["toxic"], "severity"].between(0.5, 3).all()
    assert not any(r["toxic"] for r in toxicity.severity(odd, labels).collect())
    assert toxicity.severity(empty, labels).count() == 0
    assert not any(r["toxic"] for r in toxicity.severity(odd, labels.limit(0)).collect())


def test_severity_thresholds_rise():
    rows = [(i % 2 == 0, {"grumble": i % 12 + 1} if i % 2 == 0 else {"calm": 1}) for i in range(100)]
    model = toxicity.fit_severity(rows)
    assert (np.diff(model.thresholds) > 0).all()
    assert model.grades("grumble " * 12).sum() > model.grades("grumble").sum() > model.grades("calm").sum()


def test_quality_of_held_out_documents(spark, odd, empty):
    docs, labels, truth = labelled_docs(spark, lambda r: "BUY!! NOW!! " * 100, "quality")
    good = labels.selectExpr("doc_id", "1 - quality as quality")
    found = quality.quality(docs, good.where("doc_id < 200")).where("doc_id >= 200").toPandas()
    assert ((found["score"] < 0.5).astype(int) == found["doc_id"].map(truth)).mean() >= 0.97
    scored = quality.quality(odd, good).collect()
    assert len(scored) == len(ODD) and all(0 <= r["score"] <= 1 for r in scored)
    assert quality.quality(empty, good).count() == 0
    assert {round(r["score"], 3) for r in quality.quality(odd, good.limit(0)).collect()} == {0.5}


# --- pages ---

def test_main_text(spark):
    html = ("<html><head><title>no</title></head><body><nav><a href='/'>Home</a></nav><div class='ad'>Buy one now, it is cheap and good</div>"
            "<article><header><h1>A &amp; B</h1></header><p>First <b>bold</b>\n  words<br>go on<p>Short.</p><aside>See also this</aside>"
            "<script>var a = '<p>no</p>';</script><p hidden>no</p></article><section id='comments'><p>A reader wrote a long comment here</p></section>"
            "<form>Your name</form><footer>&copy; us</footer></body></html>")
    rows = [(1, "u", html, "x"), (2, None, None, "x"), (3, "u", "", "x"), (4, "u", "<<p>< not closed", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = {r["page_id"]: r["text"] for r in page_text.extract(pages).collect()}
    assert found[1] == "A & B\n\nFirst bold words go on\n\nShort."
    assert found[2] == found[3] == "" and len(found) == 4
    assert page_text.extract(pages.limit(0)).count() == 0


def test_articles_in_wrappers_named_like_surroundings():
    tree = page_text.grow_tree(page_text.LABELLED)
    article = "<article><h1>A title</h1><p>Short.</p></article>"
    for start, end in [("<form id='page'>", "</form>"), ("<div class='has-sidebar'>", "</div>"), ("<div class='no-comments'>", "</div>"),
                       ("<div class='social-layout'>", "</div>")]:
        assert page_text.main_text(f"<body>{start}<nav>Home</nav>{article}{end}", tree) == "A title\n\nShort."
        long = "some words of a long paragraph " * 12
        assert page_text.main_text(f"<body>{start}<a href='/'>Home</a><p>{long}</p>{end}", tree) == long.strip()
    assert page_text.main_text(f"<body><div id='comments'>{article}</div>", tree) == ""


def test_tags_without_an_end_take_linear_time():
    for row in ("<a ", "<!--", "<a href='", "</p "):
        began = time.process_time()
        assert [b[0] for b in page_text.blocks("<p>text stays " + row * 100_000)] == ["text stays"]
        assert time.process_time() - began < 5


def test_elements_without_end_tags():
    tree = page_text.grow_tree(page_text.LABELLED)
    long = "some words of a long paragraph " * 12
    for page, expected in [
            (f"<html><head><title>T</title><meta name=a><body><article><p>{long}</article>", long.strip()),
            (f"<head><script>x()</script><article><p>{long}</article>", long.strip()),
            (f"<article><p hidden>no<p>{long}<p>Short.</article>", f"{long.strip()}\n\nShort."),
            (f"<article><ul><li hidden>no<li>one<li>two</ul><p>{long}</article>", f"one\n\ntwo\n\n{long.strip()}"),
            (f"<article><table><tr hidden><td>no<tr><td>one<td hidden>no<td>two</table><p>{long}</article>", f"one\n\ntwo\n\n{long.strip()}"),
            (f"<article><ul><li>one<ul><li hidden>no</ul>more</ul>{long}</article>", f"one\n\nmore\n\n{long.strip()}")]:
        assert page_text.main_text(page, tree) == expected
    assert page_text.main_text("<div><b></i>" * 100_000, tree) == ""


# --- secrets ---

def test_secrets_are_told_from_look_alikes(spark, odd, empty):
    key = "9f8e7d6c5b4a39281706f5e4d3c2b1a098765432"  # made up
    texts = [(1, f'set token = "{key}" here'), (2, f"in commit {key} we"), (3, "see http://www.example.com/2020/01/some-page-name.html"),
             (4, f"one password='a1B2c3D4e5F6g7H8i9J0' and\ntoken = \"{key}\""), (5, "card 4111111111111111 and 12345678901234567890")]
    found = secrets.find(spark.createDataFrame(texts, "doc_id long, text string"))
    assert sorted((r["doc_id"], r["nth"]) for r in found.collect()) == [(1, 1), (4, 1), (4, 2)]
    assert secrets.find(odd).count() == secrets.find(empty).count() == 0
    plan = found._jdf.queryExecution().toString()
    assert not re.search("Python|Pandas|Arrow", plan)


def test_forest_goes_to_tasks_after_an_observed_write(spark):
    from pyspark.sql import Observation, functions as F

    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("n")).write.format("noop").mode("overwrite").save()
    assert seen.get == {"n": 3}
    docs = spark.createDataFrame([(1, 'token = "9f8e7d6c5b4a39281706f5e4d3c2b1a098765432"')], "doc_id long, text string")  # made up
    assert secrets.find(docs).count() == 1


def test_unquoted_settings_are_secrets(spark):
    key = "9f8e7d6c5b4a39281706f5e4d3c2b1a098765432"  # made up, like all values here
    texts = [f"api_key={key}", f"see http://example.com/a?token={key}&page=2 there", f"export MY_LONG_ACCESS_TOKEN_V2={key}\nA=1"]
    found = secrets.find(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["value"]) for r in found) == [(0, key), (1, key), (2, key)]


def test_long_rows_of_signs_after_a_setting(spark):
    """Texts made up for this test: they would take hours if each sign were compared with all that follow."""
    texts = ["password=" + ";" * 1_000_000, "password=abc9def8" + ")" * 1_000_000]
    found = secrets.candidates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r["value"] for r in found.collect()] == ["abc9def8"]


def test_short_and_digitless_settings_are_secrets(spark):
    # All passwords and keys are made up.
    right = [('password = "kX7!pq2@"', "kX7!pq2@"), ("DB_PASSWORD=Rt#9vLm$2w", "Rt#9vLm$2w"), ('secret: "QwZxNvBtRkLpYhGdSmCf"', "QwZxNvBtRkLpYhGdSmCf"),
             ("password: tR4kp9Wz, then", "tR4kp9Wz")]
    wrong = ["password: required", 'token = "string"', "author: Someone", "password = getPassword()", "secret: the garden behind", "api_key=${API_KEY}"]
    texts = [t for t, _ in right] + wrong
    found = secrets.find(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["value"]) for r in found) == [(i, v) for i, (_, v) in enumerate(right)]


# --- pipeline ---

def test_pipeline_keeps_clean_documents(spark, small_dir):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    import corpus_pipeline

    docs = corpus_pipeline.table(spark, small_dir, "documents")
    whole = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert kept.columns == docs.columns
        docs = corpus_pipeline.stored(kept, "test-stage")
        assert docs.count() >= 0.7 * whole, name
    packed = corpus_pipeline.run(spark, small_dir)
    assert packed.select("doc_id").distinct().count() == docs.count()
