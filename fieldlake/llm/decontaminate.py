"""Find benchmark items that leaked into documents, by containment search.

An item counts as leaked when a document contains at least ``threshold`` of
its shingles of five words. The search keeps, for each item, the smallest
MinHash values of its shingles. Items are partitioned by size: one of n
shingles keeps so many values that a document holding ``threshold`` of the
item can't miss all of them. So the search finds every leak, however long the
document is. Documents that share a kept value are then compared by the exact
set of shingles.
"""

from __future__ import annotations

import functools
import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Shingles of the items that one pass over the documents searches for.
BLOCK_SHINGLES = 1_000_000
#: Words of a document that are hashed at once.
CHUNK_WORDS = 1 << 18
_WORD = re.compile(r"\w+")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@functools.lru_cache(1 << 18)
def _word_hash(word: str) -> int:
    return xxhash.xxh64_intdigest(word)


def shingle_hashes(text: str | None, words: int = 5) -> np.ndarray:
    """A 64-bit hash for each run of ``words`` words; letter case and punctuation don't count."""
    parts, rest = [], []
    tokens = _WORD.findall((text or "").lower())
    for at in range(0, len(tokens), CHUNK_WORDS):
        own = np.array(rest + list(map(_word_hash, tokens[at:at + CHUNK_WORDS])), np.uint64)
        rest = own[len(own) - words + 1:].tolist()
        n = len(own) - words + 1
        if n > 0:
            mixed = np.zeros(n, np.uint64)
            for i in range(words):
                mixed = (mixed ^ own[i:i + n]) * _FACTOR
                mixed ^= mixed >> np.uint64(29)
            parts.append(mixed)
        else:
            rest = own.tolist()
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def kept_values(shingles: int, threshold: float) -> int:
    """Smallest values kept of an item with so many distinct shingles: one more than a leak may lack."""
    return shingles - math.ceil(threshold * shingles - 1e-9) + 1


def _search(items: list[tuple[int, np.ndarray]], words: int, threshold: float):
    """A function that finds ``items`` (id and sorted distinct shingles) in batches of documents."""
    kept = np.unique(np.concatenate([h[:kept_values(len(h), threshold)] for _, h in items]))
    pairs = sorted((int(v), i) for i, (_, h) in enumerate(items) for v in h[:kept_values(len(h), threshold)])
    values, owners = np.array([p[0] for p in pairs], np.uint64), np.array([p[1] for p in pairs])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # The low bits of the kept values sort out nearly all shingles cheaply.
        low = np.zeros(1 << 22, bool)
        low[(kept & np.uint64(len(low) - 1)).astype(np.int64)] = True
        for batch in batches:
            found = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                hashes = shingle_hashes(text, words)
                some = hashes[low[(hashes & np.uint64(len(low) - 1)).astype(np.int64)]]
                some = np.intersect1d(some, kept) if len(some) else some
                if not len(some):
                    continue
                own = np.unique(hashes)
                start, end = np.searchsorted(values, some), np.searchsorted(values, some, "right")
                for i in sorted({int(o) for s, e in zip(start, end) for o in owners[s:e]}):
                    item_id, shingles = items[i]
                    at = np.minimum(np.searchsorted(own, shingles), len(own) - 1)
                    share = float((own[at] == shingles).mean())
                    if share >= threshold - 1e-12:
                        found.append((doc_id, item_id, share))
            yield pd.DataFrame(found, columns=["doc_id", "item_id", "containment"]).astype(
                {"doc_id": "Int64", "item_id": "Int64", "containment": float})

    return run


def leaks(docs: DataFrame, items: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Pairs ``doc_id``, ``item_id`` with the share of the item's shingles that the document contains.

    Needs ``doc_id`` and ``text`` in ``docs``, ``item_id`` and ``text`` in
    ``items``; other columns are ignored. Items with fewer than ``words``
    words, null or empty texts have no shingle and are never reported, nor are
    documents without any. Repeated documents are reported each time, repeated
    items once for each distinct text. Rows whose id is null take part under
    that null. An empty table on either side gives no rows.

    The items are a set of queries that every document is held against. They
    are read in blocks of a fixed size, with one pass over the documents for
    each; a benchmark collection nearly always fits one.
    """

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(i, np.unique(shingle_hashes(t, words)).astype("<u8").tobytes())
                    for i, t in zip(batch["item_id"], batch["text"])]
            yield pd.DataFrame(rows, columns=["item_id", "shingles"]).astype({"item_id": "Int64"})

    hashes = (items.select(F.col("item_id").cast("long"), "text").mapInPandas(hashed, "item_id long, shingles binary")
              .where(F.length("shingles") > 0).distinct())
    total = hashes.agg(F.sum(F.length("shingles") / 8)).first()[0] or 0
    blocks = math.ceil(total / BLOCK_SHINGLES)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, item_id long, containment double"
    found = docs.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        own = hashes.where(F.pmod(F.xxhash64("shingles"), F.lit(blocks)) == block).collect()
        if own:
            search = _search([(r["item_id"], np.frombuffer(r["shingles"], "<u8")) for r in own], words, threshold)
            part = texts.mapInPandas(search, schema)
            found = part if block == 0 else found.union(part)
    return found


def without_leaks(docs: DataFrame, items: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """The documents in which no item has leaked, with all their columns.

    Documents without a ``doc_id`` can't be named by the search and are kept.
    """
    dirty = leaks(docs, items, words, threshold).select("doc_id").distinct()
    return docs.join(dirty, "doc_id", "left_anti").select(docs.columns)
