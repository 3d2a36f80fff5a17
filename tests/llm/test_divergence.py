"""Differences between sources against brute force, and on odd rows. All texts are made up for the tests."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from fieldlake.llm import divergence


def expected(docs, least, top):
    frequent, uses, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for lang, source, text in docs:
        lang, source = lang or "", source or ""
        terms = [t.translate(lower) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        frequent[lang].update(set(terms))
        uses[lang, source].update(terms)
        groups[lang].add(source)
    rows = set()
    for lang, sources in groups.items():
        kept = [t for t, n in frequent[lang].items() if n >= least]

        def shares(count):
            below = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // below for t in kept}

        whole = shares(sum((uses[lang, s] for s in sources), Counter()))
        for source in sources:
            own = shares(uses[lang, source])
            others = {o: shares(uses[lang, o]) for o in sources if o != source}
            parts = {"pair": {o: sum(abs(own[t] - q[t]) for t in kept) for o, q in others.items()},
                     "term": {t: own[t] - whole[t] for t in kept if uses[lang, source][t] and own[t] > whole[t]}}
            for part, items in parts.items():
                ranked = sorted(items.items(), key=lambda i: (-i[1], i[0].encode()))
                rows |= {(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)
                         if part == "pair" or rank <= top}
    return rows


@pytest.mark.parametrize("limits", [{}, {"SHARD": 20, "SENT": 50, "BLOCK": 7, "HELD": 100}])
def test_divergence_matches_brute_force(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(divergence, name, value)
    random = np.random.default_rng(3)
    docs = [(None, None, None), ("xx", "a", "Rare words"), ("xx", "b", None), ("xx", "b", None)]
    for i in range(300):
        source = "hot" if random.random() < 0.4 else f"s{random.integers(5)}"
        words = [f"{'Wörd' if j % 3 else 'TERM'}{'abcdefghij'[j % 10]}{'klmnopqrst'[j // 10]}" for j in random.zipf(1.3, random.integers(0, 60)) % 100]
        docs.append((["en", "de", None][random.integers(3)], source, "4 ".join(words)))
    frame = spark.createDataFrame(docs, "lang string, source string, text string").selectExpr("*", "1 as value").repartition(4)
    found = divergence.divergence(frame, least=5, top=8)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert {tuple(r) for r in found.collect()} == expected(docs, 5, 8)
    assert divergence.divergence(frame.limit(0)).count() == 0


def test_perfect_hash_numbers_its_terms_only():
    terms = [f"t{i}".encode() for i in range(5000)]
    perfect = divergence.PerfectHash.build(terms)
    assert sorted(perfect.numbers(terms)) == list(range(5000))
    assert (perfect.numbers([f"u{i}".encode() for i in range(5000)]) == -1).all()


def test_shares_of_large_counts_are_exact():
    counts, total = np.array([0, 7, 10**14], np.int64), 3 * 10**14 + 7
    assert divergence._share(counts, np.int64(total), 3).tolist() == [1 + 10**9 * (int(c) + 5) // (total + 15) for c in counts]
