"""Removal of repeated passages against brute force, and on odd rows. All texts are made up for the tests."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from fieldlake.llm import substrings


def expected(docs, window):
    """Words kept of each document: (id, text) in order, no row twice."""
    seen, kept = set(), []
    for doc_id, text in sorted(docs, key=lambda row: row[0]):
        words = (text or "").split()
        gone = set()
        for at in range(len(words) - window + 1):
            own = tuple(words[at:at + window])
            if own in seen:
                gone.update(range(at, at + window))
            seen.add(own)
        kept.append((doc_id, " ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone)))
    return kept


def found(docs, **options):
    rows = substrings.without_repeats(docs, **options).collect()
    return sorted(((r["doc_id"], r["text"], r["n_words"], r["n_removed"]) for r in rows), key=lambda row: (row[0] is not None, row))


@pytest.mark.parametrize("shard, bucket", [(2_000_000, 1 << 25), (300, 2000)])
def test_removal_matches_brute_force(spark, monkeypatch, shard, bucket):
    monkeypatch.setattr(substrings, "SHARD", shard)
    monkeypatch.setattr(substrings, "BUCKET", bucket)
    monkeypatch.setattr(substrings, "STEP", shard)
    random = np.random.default_rng(5)
    passages = [[f"p{i}w{j}" for j in random.integers(0, 50, random.integers(5, 60))] for i in range(6)]
    docs = []
    for i in random.permutation(80):
        words = []
        for _ in range(random.integers(0, 6)):
            words += passages[random.integers(6)] if random.random() < 0.5 else [f"w{j}" for j in random.integers(0, 3, random.integers(0, 40))]
        docs.append((int(i), " ".join(words)))
    docs.append((100, "same " * 500))
    assert found(spark.createDataFrame(docs, "doc_id long, text string").repartition(5), window=7) == expected(docs, 7)


def test_odd_rows(spark):
    passage = " ".join(f"w{i}" for i in range(25))
    rows = [(1, passage, 0), (1, passage, 0), (1, "ü " + passage, 0), (None, passage, 0), (2**60 + 1, passage + "\n new\x1cword", 0),
            (3, None, 0), (4, "", 0), (5, "w1 w2", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key int").repartition(3)
    assert found(docs) == [(None, passage, 25, 0), (1, "", 25, 25), (1, "", 25, 25), (1, "ü", 26, 25), (3, "", 0, 0), (4, "", 0, 0),
                           (5, "w1 w2", 2, 0), (2**60 + 1, "new\x1cword", 26, 25)]
    assert found(docs.limit(0)) == []


def test_removal_intervals_are_maximal():
    assert substrings.removal_intervals(30, np.array([12, 12, 3, 4, 5, 7]), 5).tolist() == [[3, 17]]
    assert substrings.removal_intervals(30, np.array([0, 0, 25, 25]), 5).tolist() == [[0, 5], [25, 30]]


def test_memory_of_a_bucket_follows_its_rows(monkeypatch):
    monkeypatch.setattr(substrings, "STEP", 1 << 14)
    hashes = substrings.window_hashes(np.random.default_rng(6).integers(0, 2**64, 200_000, np.uint64))
    rows = pa.Table.from_pandas(pd.concat(rows for doc in range(4) for rows in substrings._shard(doc, [(doc, doc, hashes)], 1)), preserve_index=False)
    tracemalloc.start()
    found = substrings._later(rows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(len(p.as_buffer()) for p in found["places"]) == 3 * 4 * len(hashes)
    assert peak < 3 * rows.nbytes
