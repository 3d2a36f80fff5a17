"""Passages that repeat across documents, cut wherever they were seen before.

Every window of words gets a Rabin-Karp hash. The windows of a task are first
counted among themselves, so that each different one travels once however
often it occurs; then equal hashes of all tasks meet in buckets, whose number
follows the size of the corpus. The first occurrence of a window stays, every
later one is marked, and marked windows that overlap merge into the longest
possible removal intervals.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words of a window.
WINDOW = 20
#: Words hashed together in a task.
SHARD = 2_000_000
#: Bytes of text whose windows meet in one bucket, about 4 million windows.
BUCKET = 1 << 25
#: Windows of a bucket that are compared at a time.
STEP = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Documents are given by their order (``docs`` and ``keys``) and the place of their first window in the shard.
_SHARD = "shard long, docs array<long>, keys array<long>, firsts array<int>, places binary"
_COLUMNS = ["bucket", "shard", "docs", "keys", "firsts", "places", "hashes"]


class WordHashes(dict[bytes, int]):
    """64-bit hashes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > 500_000:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split()


def window_hashes(words: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """The Rabin-Karp hash of each window of hashed words, from differences of one running sum."""
    if len(words) < window:
        return np.zeros(0, np.uint64)
    powers = np.cumprod(np.full(len(words), _BASE, np.uint64))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * powers, dtype=np.uint64)))
    back = np.cumprod(np.full(len(words) - window + 1, _INVERSE, np.uint64))
    return (sums[window:] - sums[:-window]) * back


def _packed(values: np.ndarray) -> bytes:
    """Numbers as planes of equally significant bytes, which compress well where all are small."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()


def _unpacked(data: bytes | pa.Buffer, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _runs(starts: np.ndarray) -> np.ndarray:
    """First and last of each run of rising neighbours, by turns."""
    cuts = np.flatnonzero(np.diff(starts) != 1)
    return np.stack((starts[np.concatenate(([0], cuts + 1))], starts[np.concatenate((cuts, [len(starts) - 1]))]), 1).ravel()


def _shard(number: int, docs: list[tuple[int, int, np.ndarray]], buckets: int) -> Iterator[pd.DataFrame]:
    """The different windows of some documents, one row for each bucket; then one row with those that repeat among these documents."""
    # Rows that repeat an id and a text are one document: their windows are no repeats of each other.
    docs = [row for _, row in sorted({row[:2]: row for row in docs}.items())]
    ids, keys = (np.array([row[i] for row in docs], np.int64) for i in (0, 1))
    first = np.cumsum([0, *(len(row[2]) for row in docs)], dtype=np.int32)
    hashes = np.concatenate([row[2] for row in docs])
    del docs
    place = np.argsort(hashes, kind="stable").astype(np.uint32)
    hashes = hashes[place]
    new = np.diff(hashes, prepend=~hashes[:1]) != 0
    repeated = np.sort(place[~new])
    hashes, place = hashes[new], place[new]
    rows = [(number % buckets, number, ids, keys, first[:-1], _packed(repeated), None)]
    edges = np.searchsorted(hashes, np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64))
    held = 0
    for bucket, (low, high) in enumerate(zip(np.concatenate(([0], edges)), np.concatenate((edges, [len(hashes)])))):
        if low < high:
            doc = np.unique(np.searchsorted(first, place[low:high], "right") - 1)
            rows.append((bucket, number, ids[doc], keys[doc], first[doc], _packed(place[low:high]),
                         _packed(np.diff(hashes[low:high], prepend=np.uint64(0)))))
            held += high - low
        if held >= STEP:
            yield pd.DataFrame(rows, columns=_COLUMNS)
            rows, held = [], 0
    if rows:
        yield pd.DataFrame(rows, columns=_COLUMNS)


def _later(rows: pa.Table) -> pa.Table:
    """The windows of one bucket that start earlier elsewhere, by shard; rows without hashes pass as they are.

    Only a range of the hashes is compared at a time, so that memory hardly
    exceeds that of the rows themselves, however many windows repeat.
    """
    hashes = [np.cumsum(_unpacked(h.as_buffer(), np.uint64), dtype=np.uint64) for h in rows["hashes"] if h.is_valid]
    passed = rows.filter(pc.is_null(rows["hashes"])).select(_COLUMNS[1:-1])
    if not hashes:
        return passed
    places = [_unpacked(p.as_buffer(), np.uint32) for p, h in zip(rows["places"], rows["hashes"]) if h.is_valid]
    rows = rows.select(["shard", "docs", "keys", "firsts"]).filter(pc.is_valid(rows["hashes"])).combine_chunks()
    # A place in any of the rows is the row's number, then the place in its shard. Documents are numbered in their order.
    row = np.arange(len(rows) + 1) << 32
    docs, keys, firsts = (pc.list_flatten(rows[name]).to_numpy() for name in ("docs", "keys", "firsts"))
    firsts = np.repeat(row[:-1], pc.list_value_length(rows["firsts"]).to_numpy()) + firsts
    order = np.lexsort((keys, docs))
    number = np.empty(len(order), np.int64)
    number[order] = np.cumsum((np.diff(docs[order], prepend=0) != 0) | (np.diff(keys[order], prepend=0) != 0))
    least, most = int(min(h[0] for h in hashes)), int(max(h[-1] for h in hashes))
    steps = math.ceil(sum(map(len, hashes)) / STEP)
    edges = np.array([least + (most - least) * i // steps for i in range(1, steps)], np.uint64)
    cuts = [np.concatenate(([0], np.searchsorted(h, edges), [len(h)])) for h in hashes]
    found = []
    for step in range(steps):
        own = [slice(*cut[step:step + 2]) for cut in cuts]
        some = np.concatenate([h[o] for h, o in zip(hashes, own)])
        place = np.concatenate([r + p[o] for r, p, o in zip(row, places, own)])
        order = np.argsort(some)
        same = np.diff(some[order]) == 0
        order = order[np.concatenate((same, [False])) | np.concatenate(([False], same))]
        some, place = some[order], place[order]
        doc = np.searchsorted(firsts, place, "right") - 1
        start = (number[doc] << 32) + place - firsts[doc]
        order = np.lexsort((start, some))
        some, place, start = some[order], place[order], start[order]
        origin = np.maximum.accumulate(np.where(np.diff(some, prepend=~some[:1]) != 0, np.arange(len(some)), 0))
        found.append(place[start != start[origin]])
    places = np.sort(np.concatenate(found))
    parts = np.split(places.astype(np.uint32), np.searchsorted(places, row[1:-1]))
    found = pa.table({"shard": rows["shard"], "places": pa.array(map(_packed, parts), pa.binary())})
    return pa.concat_tables([passed, found], promote_options="default").select(passed.column_names)


def _by_document(rows: pd.DataFrame) -> pd.DataFrame:
    """All marked windows of one shard as runs of each of its documents."""
    places = np.sort(np.concatenate([_unpacked(p, np.uint32) for p in rows["places"]]).astype(np.int32))
    docs, keys, firsts = rows.loc[rows["docs"].notna(), ["docs", "keys", "firsts"]].iloc[0]
    ends = np.searchsorted(places, np.append(firsts[1:], np.iinfo(np.int32).max))
    found = [(doc, key, _runs(own - first)) for doc, key, first, own in zip(docs, keys, firsts, np.split(places, ends[:-1])) if len(own)]
    return pd.DataFrame(found, columns=["doc", "key", "runs"])


def _identified(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with ``doc`` and ``key``, which order documents and tell them apart."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").select(
        "doc_id", "text", F.coalesce("doc_id", F.lit(-2**63)).alias("doc"), F.xxhash64("text").alias("key"))


def marked_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Windows that start earlier elsewhere: ``doc`` and ``key`` of a document, and first and last of each of its ``runs``."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = math.ceil((size + 1) / BUCKET)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        known, some, n = WordHashes(), [], 0
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            # One text at a time leaves Arrow's memory.
            for doc, key, text in zip(batch["doc"].to_pylist(), batch["key"].to_pylist(), batch["text"]):
                words = known.of((text.as_py() or b"").split())
                if len(words) >= window:
                    some.append((doc, key, window_hashes(words, window)))
                    n += len(words)
                if n >= SHARD:
                    yield from _shard(number, some, buckets)
                    some, n, number = [], 0, number + 1
        if some:
            yield from _shard(number, some, buckets)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = pa.list_(pa.int64())
        types = [pa.int32(), pa.int64(), numbers, numbers, pa.list_(pa.int32()), pa.binary(), pa.binary()]
        for rows in shards(batches):
            yield pa.RecordBatch.from_pandas(rows, pa.schema(zip(_COLUMNS, types)), preserve_index=False)

    return (docs.select("doc", "key", F.col("text").cast("binary").alias("text")).mapInArrow(run, f"bucket int, {_SHARD}, hashes binary")
            .repartition(buckets, "bucket").groupBy("bucket").applyInArrow(_later, _SHARD)
            .groupBy("shard").applyInPandas(_by_document, "doc long, key long, runs array<int>")
            .groupBy("doc", "key").agg(F.flatten(F.collect_list("runs")).alias("runs")))


def removal_intervals(n_words: int, runs: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """The longest intervals of words that runs of windows cover: one row each, with start and exclusive end."""
    runs = np.asarray(runs, np.int64).reshape(-1, 2)
    edges = np.bincount(runs[:, 0], minlength=n_words + 1) - np.bincount(runs[:, 1] + window, minlength=n_words + 1)
    covered = np.cumsum(edges) > 0
    return np.flatnonzero(np.diff(covered, prepend=False)).reshape(-1, 2)


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each document without the words of passages that start earlier elsewhere.

    Returns ``doc_id``, ``text`` (the words left, joined by single spaces),
    ``n_words`` and ``n_removed``, and ``removed``, the intervals as arrays of
    start and exclusive end. Earlier means in a document with a smaller
    ``doc_id``, or further ahead in the same one; windows are judged on the
    input, not on what is left.

    Needs ``doc_id`` and ``text``; other columns are ignored. Null and empty
    texts have no words. Rows without a ``doc_id`` come before all others. Rows
    that repeat both id and text are one document and get the same result; rows
    that repeat only the id are different documents in a fixed order. Windows
    are told apart by 64-bit hashes.
    """
    docs = _identified(docs)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows = []
                for doc, known, text, runs in batch.iloc[at:at + 1000].itertuples(index=False):
                    words = _words(text)
                    gone = removal_intervals(len(words), runs, window) if runs is not None else np.zeros((0, 2), int)
                    ends = np.concatenate(([0], gone.ravel(), [len(words)])).reshape(-1, 2)
                    kept = [word for start, end in ends for word in words[start:end]] if len(gone) else words
                    rows.append((doc, known, b" ".join(kept).decode("utf-8", "surrogatepass"), len(words), len(words) - len(kept), gone.tolist()))
                yield pd.DataFrame(rows, columns=["doc", "known", "text", "n_words", "n_removed", "removed"])

    return (docs.join(marked_windows(docs, window), ["doc", "key"], "left")
            .select("doc", F.col("doc_id").isNotNull().alias("known"), "text", "runs")
            .mapInPandas(run, "doc long, known boolean, text string, n_words long, n_removed long, removed array<array<long>>")
            .select(F.when(F.col("known"), F.col("doc")).alias("doc_id"), "text", "n_words", "n_removed", "removed"))
