"""Near-duplicate documents by SimHash fingerprints and anchor-point covering.

A fingerprint has 64 bits. They are cut into parts; two fingerprints that
differ in at most ``max_distance`` bits differ in at most ``max_distance //
parts`` bits of some part. In each part the words of a covering code (a
Hamming code over the first bits, the rest as they are) serve as anchors, one
of them within one bit of every possible value. A fingerprint goes to each
anchor that can be the nearest one of a partner, which are anchors within the
covering radius plus the part's distance, and fingerprints are compared only
where they meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.llm.common import stored
from fieldlake.llm.components import connected_components

#: Fingerprints that meet at one anchor in one task; a fuller anchor is cut into tiles.
TILE = 4096
#: Pairs compared at once in a task.
PAIRS = 1 << 21
#: Full anchors sent to every task; with more of them, Spark joins them by shuffle.
FULL_ANCHORS = 100_000


def fingerprint(text: str | None, words: int = 4) -> int:
    """SimHash of the shingles of ``words`` words, as an unsigned number.

    Words are runs without ASCII white space, with A-Z lower-cased. A text with
    fewer words is one shingle; null, empty and blank texts give 0.
    """
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(tokens) - words + 1)
    last = ends[min(words, len(tokens)) - 1:]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        hashes = np.array([digest(joined[s:e], 42) for s, e in
                           zip(starts[at:min(n, at + (1 << 16))].tolist(), last[at:at + (1 << 16)].tolist())], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """``doc_id`` and the signed 64-bit ``fingerprint`` of every row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.array([fingerprint(t, words) for t in batch["text"]], np.uint64).view(np.int64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": bits})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, "doc_id long, fingerprint long")


def _code_words(bits: int) -> np.ndarray:
    """For every value of ``bits`` bits (one less than a power of two) the Hamming code word within one bit."""
    values = np.arange(1 << bits, dtype=np.int64)
    syndrome = np.zeros_like(values)
    for position in range(1, bits + 1):
        syndrome ^= np.where(values >> (position - 1) & 1, position, 0)
    return np.where(syndrome > 0, values ^ (1 << np.maximum(syndrome - 1, 0)), values)


def _flips(width: int, reach: int) -> np.ndarray:
    """Every mask of ``width`` bits with at most ``reach`` of them set."""
    masks = {0}
    for _ in range(reach):
        masks |= {m | 1 << i for m in masks for i in range(width)}
    return np.array(sorted(masks), np.int64)


def _anchors(values: DataFrame, max_distance: int, parts: int) -> DataFrame:
    """``cell`` (part and anchor), ``fingerprint`` and ``home`` (the anchor nearest to it) for every meeting place."""
    edges = np.linspace(0, 64, parts + 1).astype(int)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        nearest = _code_words(15)
        for batch in batches:
            every = batch["fingerprint"].to_numpy(np.int64)
            for at in range(0, len(every), 4096):
                bits = every[at:at + 4096]
                for part, (low, high) in enumerate(zip(edges[:-1], edges[1:])):
                    own = (bits.view(np.uint64) >> np.uint64(low)).view(np.int64) & ((1 << int(high - low)) - 1)
                    near = own[:, None] ^ _flips(int(high - low), max_distance // parts)[None, :]
                    cells = np.sort(near >> 15 << 15 | nearest[near & 0x7FFF], axis=1)
                    new = np.ones(cells.shape, bool)
                    new[:, 1:] = cells[:, 1:] != cells[:, :-1]
                    row, column = np.nonzero(new)
                    cell = cells[row, column]
                    home = own >> 15 << 15 | nearest[own & 0x7FFF]
                    yield pd.DataFrame({"cell": cell | part << 48, "fingerprint": bits[row], "home": cell == home[row]})

    return values.mapInPandas(run, "cell long, fingerprint long, home boolean")


def _forest(a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """Links that keep the connections of the given ones, at most one for each value."""
    names, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[:len(a)], ends[len(a):]
    label = np.arange(len(names))
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, label[left], low)
        np.minimum.at(new, label[right], low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    child = label != np.arange(len(names))
    return pd.DataFrame({"a": names[child], "b": names[label[child]]})


def _compare(max_distance: int):
    """Links among the fingerprints of each tile; rows must arrive sorted by tile."""

    def links(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        bits, home = rows["fingerprint"].to_numpy(np.int64), rows["home"].to_numpy(bool)
        cell, tile = rows["cell"].to_numpy(), rows["tile"].to_numpy()
        first = np.flatnonzero(np.concatenate(([True], (cell[1:] != cell[:-1]) | (tile[1:] != tile[:-1]))))
        size = np.diff(np.append(first, len(bits)))
        start, size = np.repeat(first, size)[home], np.repeat(size, size)[home]
        own, at = np.flatnonzero(home), 0
        total = np.concatenate(([0], np.cumsum(size)))
        while at < len(own):
            end = max(at + 1, int(np.searchsorted(total, total[at] + PAIRS, "right")) - 1)
            n = size[at:end]
            one = np.repeat(own[at:end], n)
            other = np.arange(len(one)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(start[at:end], n)
            near = (bits[one] < bits[other]) & (np.bitwise_count((bits[one] ^ bits[other]).view(np.uint64)) <= max_distance)
            if near.any():
                yield _forest(bits[one[near]], bits[other[near]])
            at = end

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            if not len(rows):
                continue
            last = (rows["cell"] == rows["cell"].iloc[-1]) & (rows["tile"] == rows["tile"].iloc[-1])
            cut = int(np.argmax(last.to_numpy()))
            rest = rows.iloc[cut:]
            if cut:
                yield from links(rows.iloc[:cut])
        if rest is not None:
            yield from links(rest)

    return run


def near_links(values: DataFrame, max_distance: int = 4, parts: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``max_distance`` bits.

    ``values`` has one column ``fingerprint`` without repeats. Not every near
    pair is listed: pairs found together are reduced to a forest, which keeps
    their connections and at most one row for each of them.
    """
    cells = _anchors(values, max_distance, parts)
    full = stored(cells.groupBy("cell").count().where(F.col("count") > TILE)
                  .select("cell", F.ceil(F.col("count") / TILE).cast("int").alias("cuts")), "full-anchors")
    full = F.broadcast(full) if full.count() <= FULL_ANCHORS else full
    block = F.expr("cast(pmod(xxhash64(fingerprint), cuts) as int)")
    tiles = (cells.join(full, "cell", "left")
             .withColumn("block", F.coalesce(block, F.lit(0)))
             .withColumn("place", F.expr(
                 "case when cuts is null then array(struct(0 as tile, home as home)) else concat("
                 "transform(sequence(0, cuts - 1), i -> struct(i * cuts + block as tile, false as home)),"
                 "if(home, transform(sequence(0, cuts - 1), i -> struct(block * cuts + i as tile, true as home)), array())) end"))
             .select("cell", "fingerprint", F.explode("place").alias("place"))
             .select("cell", "fingerprint", "place.tile", "place.home"))
    return (tiles.repartition("cell", "tile").sortWithinPartitions("cell", "tile")
            .mapInPandas(_compare(max_distance), "a long, b long"))


def near_duplicates(docs: DataFrame, words: int = 4, max_distance: int = 4, parts: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id``, ``fingerprint`` (signed long) and ``component_id``, the
    smallest ``doc_id`` of the group, one row for each input row. Repeated rows
    are repeated here too. Null, empty and blank texts all have fingerprint 0
    and so form a group. Rows without a ``doc_id`` are grouped but name no
    group; one alone has a null ``component_id``.
    """
    marks = stored(fingerprints(docs, words), "fingerprints")
    firsts = stored(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = connected_components(near_links(firsts.select("fingerprint"), max_distance, parts))
    linked = firsts.join(roots, firsts["fingerprint"] == roots["node"]).select("fingerprint", "first", "root")
    lowest = linked.groupBy("root").agg(F.min("first").alias("lowest"))
    named = linked.join(lowest, "root").select("fingerprint", "lowest")
    groups = (firsts.join(named, "fingerprint", "left")
              .select("fingerprint", F.coalesce("lowest", "first").alias("component_id")))
    return marks.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_copies(docs: DataFrame, words: int = 4, max_distance: int = 4, parts: int = 3) -> DataFrame:
    """The document with the smallest ``doc_id`` of each group, with all its columns.

    Of rows that repeat a ``doc_id`` one is kept. Rows without a ``doc_id``
    can't be told apart by the groups and are all kept.
    """
    groups = near_duplicates(docs.where("doc_id is not null"), words, max_distance, parts)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    repeated = groups.groupBy("doc_id").count().where("count > 1").select("doc_id")
    # Joining by the column's name leaves all other columns alone, whatever they are called.
    left = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    once = left.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])
    return left.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once)
