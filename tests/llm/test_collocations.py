"""Set phrases against brute force, and on odd rows. All texts are made up for the tests."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from fieldlake.llm import collocations


def expected(docs, longest, least, top):
    uses = defaultdict(Counter)
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, longest + 1):
                uses["und" if lang is None else lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    rows = []
    for lang, count in uses.items():
        n = sum(c for p, c in count.items() if len(p) == 1)
        found = {p for p, c in count.items() if len(p) > 1 and c >= least}
        inside = {p[i:j] for p in found for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and count[p] >= count[p[i:j]]}
        scored = []
        for p in found - inside:
            score, cut = min((1000 * count[p] * n // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -count[p], " ".join(p).encode(), count[p[:cut]], count[p[cut:]]))
        rows += [(lang, rank, p.decode(), -a, l, r, n, -score) for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return rows


@pytest.mark.parametrize("limits", [{}, {"SHARD": 400, "BITS": 8}])
def test_phrases_match_brute_force(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(collocations, name, value)
    random = np.random.default_rng(4)
    fixed = ["Once upon a time there", "ünder the Bridge", "a a a a a a", "at\tthe end of the day"]
    docs = [(None, "x y, x y; x y\r\nx y"), ("en", None), ("en", ""), ("en", " ,. ")]
    for _ in range(250):
        words = [fixed[random.integers(4)] if random.random() < 0.2 else f"w{i}" for i in random.zipf(1.4, random.integers(0, 40)) % 60]
        docs.append((["en", "de"][int(random.random() < 0.2)], "".join(w + random.choice([" ", " ", "  ", ". ", ",", "\n"]) for w in words)))
    frame = spark.createDataFrame(docs, "lang string, text string").selectExpr("*", "1 as a", "'' as phrase").repartition(3)
    found = collocations.collocations(frame, least=4, top=60)
    assert sorted(map(tuple, found.collect())) == sorted(expected(docs, 5, 4, 60))
    assert collocations.collocations(frame.limit(0)).count() == 0


def test_scores_of_large_counts_are_exact(spark):
    counts = "cast(7e12 as long) as a, cast(9e13 as long) as n, cast(8e12 as long) as l, cast(8e12 as long) + 1 as r"
    whole = lambda c: f"cast({c} as decimal(18, 0))"
    row = spark.sql(f"select (1000 * {whole('a')} * {whole('n')}) div ({whole('l')} * {whole('r')}) as score from (select {counts})").first()
    assert row["score"] == 1000 * 7 * 10**12 * 9 * 10**13 // (8 * 10**12 * (8 * 10**12 + 1))


def test_languages_are_not_cut_for_each_other():
    texts = [{"lang": ["en", "de"][i % 2], "text": "one two three"} for i in range(200)]
    frequent = np.full(1 << 4, -1, np.int64).view(np.uint64)
    parts = lambda size: sorted((lang, len(words)) for lang, words, _, _ in collocations._shards(iter([pd.DataFrame(texts)]), frequent, size))
    assert parts(500) == [("de", 400), ("en", 400)]
    assert parts(200) == [("de", 200), ("de", 200), ("en", 200), ("en", 200)]


@pytest.mark.parametrize("most", [50, 2**62])
def test_order_is_stable(most):
    keys = np.random.default_rng(5).integers(0, 50, 1000)
    assert (collocations._order(keys, most) == np.argsort(keys, kind="stable")).all()


def test_languages_short_of_their_floor_are_counted_again(spark):
    random = np.random.default_rng(6)
    docs = [("en", f"a{i} b{i} c{i}") for i in range(12)] * 5 + [("de", f"a{i} b{i}") for i in range(40)] * 5
    docs += [(lang, " ".join(f"w{i}" for i in random.integers(0, 6, 20))) for lang in ("en", "de") for _ in range(40)]
    found = collocations.collocations(spark.createDataFrame(docs, "lang string, text string"), least=4, top=20)
    assert sorted(map(tuple, found.collect())) == sorted(expected(docs, 5, 4, 20))


def test_phrases_that_cannot_reach_the_floor_are_not_counted(spark):
    docs = spark.createDataFrame([("en", "of the new york in the of the of the")] * 5 + [("en", "of the in the")] * 50, "lang string, text string")
    words = collocations.word_counts(docs)
    pairs = collocations.pair_counts(docs, words, 4)
    floors = lambda floor: spark.sql(f"select 'en' as lang, 250L as total, {floor} as floor")
    counted = lambda floor: {row["phrase"]: row["n"] for row in collocations.phrase_counts(docs, words, pairs, floors(floor), 3, 4).collect()}
    everything = counted("cast(null as long)")
    assert everything["of the"] == 65 and everything["new york"] == 5
    assert counted("25000L") == {phrase: n for phrase, n in everything.items() if {phrase.split()[0], phrase.split()[-1]} & {"new", "york"}}


def test_only_words_near_an_end_are_kept():
    words = np.array([1, 2, 3, 4, 5, 0, 1, 2, 5, 3, 0])
    ends = np.array([False, False, False, False, False, True])
    assert collocations._near(words, ends, 2).tolist() == [4, 5, 0, 2, 5, 3, 0]
    assert collocations._near(words, ends, 1).tolist() == [5, 0, 5, 0]
