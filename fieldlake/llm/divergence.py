"""How the sources of a language differ in the words they use.

A first pass counts in how many documents of its language each term occurs and
keeps the frequent ones. A minimal perfect hash numbers them without gaps: one
for each shard of a language's terms, built in parallel. The hashes are sent to
all tasks, and a second pass over the texts adds each group's terms up in dense
arrays with one slot for each term; the stored terms tell words that have a
slot from others that the hash sends there. Blocks of slots are then compared
between all groups of a language. All arithmetic is in whole numbers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldlake.llm.common import stored

#: Terms under one perfect hash, at most about.
SHARD = 250_000
#: Terms whose hashes are sent to the tasks together, about; further ones take another pass over the texts.
SENT = 2_000_000
#: Slots that are compared together.
BLOCK = 1024
#: Slots that a task holds before it passes their counts on.
HELD = 8_000_000
#: Shares are whole numbers of this fraction.
UNIT = 10**9
#: Letters: everything but the ASCII characters that aren't. A-Z become lower case, the others blanks.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def _terms(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_LETTERS).split()


class PerfectHash:
    """Numbers distinct terms from 0 without gaps, and recognises them.

    Each level is a row of bits with its own hash function. A term is set in the
    first level where no other term that got so far wants its bit; its number is
    the count of bits set before it. ``terms`` are kept by number.
    """

    def __init__(self, sizes: list[int], bits: bytes, terms: list[bytes]) -> None:
        self.sizes, self.bits = sizes, np.frombuffer(bits, np.uint64)
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.bits), dtype=np.int64)))
        self.terms = np.array([*terms, None], object)

    @classmethod
    def build(cls, terms: list[bytes]) -> PerfectHash:
        sizes, levels, left = [], [], np.array([*terms, None], object)[:-1]
        while len(left):
            sizes.append(64 * math.ceil(len(left) * 1.5 / 64))
            place = cls._places(left, len(levels), sizes[-1])
            alone = np.bincount(place, minlength=sizes[-1]) == 1
            levels.append(alone)
            left = left[~alone[place]]
        own = cls(sizes, np.packbits(np.concatenate(levels), bitorder="little").tobytes(), [])
        ordered = np.empty(len(terms), object)
        ordered[own._slots(terms)] = terms
        return cls(sizes, own.bits.tobytes(), ordered.tolist())

    @staticmethod
    def _places(terms: np.ndarray, level: int, size: int) -> np.ndarray:
        digest = xxhash.xxh3_64_intdigest
        return (np.fromiter((digest(term, level) for term in terms), np.uint64, len(terms)) % np.uint64(size)).astype(np.int64)

    def _slots(self, terms: list[bytes]) -> np.ndarray:
        """The numbers of stored terms; any number, or -1, for others."""
        slot, left, start = np.full(len(terms), -1), np.arange(len(terms)), 0
        terms = np.array([*terms, None], object)[:-1]
        for level, size in enumerate(self.sizes):
            place = self._places(terms[left], level, size) + start
            word, bit = self.bits[place >> 6], (place & 63).astype(np.uint64)
            hit = (word >> bit & np.uint64(1)).astype(bool)
            below = np.bitwise_count(word & (np.uint64(1) << bit) - np.uint64(1))
            slot[left[hit]] = (self.before[place >> 6] + below)[hit]
            left, start = left[~hit], start + size
        return slot

    def numbers(self, terms: list[bytes]) -> np.ndarray:
        """The number of each term, -1 for those that aren't stored."""
        slot = self._slots(terms)
        return np.where(self.terms[slot] == np.array([*terms, None], object)[:-1], slot, -1)


def _groups(docs: DataFrame) -> DataFrame:
    return docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")), "text")


def frequent_terms(docs: DataFrame, least: int) -> DataFrame:
    """``lang`` and ``term`` for terms in at least ``least`` documents of the language."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, Counter[bytes]] = {}

        def rows() -> Iterator[pd.DataFrame]:
            for lang, own in counts.items():
                if own:
                    yield pd.DataFrame({"lang": lang, "term": [t.decode("utf-8", "surrogatepass") for t in own], "n": list(own.values())})
            counts.clear()

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                counts.setdefault(lang, Counter()).update(set(_terms(text)))
            if sum(map(len, counts.values())) > HELD // 8:
                yield from rows()
        yield from rows()

    return (docs.select("lang", "text").mapInPandas(run, "lang string, term string, n long")
            .groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("lang", "term"))


def perfect_hashes(terms: DataFrame, shards: int) -> DataFrame:
    """One perfect hash a row, for each ``shard`` of a language; ``terms`` by their slots."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        own = PerfectHash.build([t.encode("utf-8", "surrogatepass") for t in rows["term"]])
        ordered = [t.decode("utf-8", "surrogatepass") for t in own.terms[:-1]]
        return rows.iloc[:1][["lang", "shard"]].assign(sizes=[own.sizes], bits=[own.bits.tobytes()], terms=[ordered])

    return (terms.withColumn("shard", F.expr(f"cast(pmod(xxhash64(term), {shards}) as int)")).groupBy("lang", "shard")
            .applyInPandas(build, "lang string, shard int, sizes array<int>, bits binary, terms array<string>"))


def _counts(docs: DataFrame, hashes: DataFrame, shards: int) -> DataFrame:
    """Uses of the terms of some ``hashes`` by group: ``counts`` of each block of slots that has any, several rows a block."""
    sent: dict[str, dict[int, PerfectHash]] = {}
    for r in hashes.collect():
        own = PerfectHash(r["sizes"], bytes(r["bits"]), [t.encode("utf-8", "surrogatepass") for t in r["terms"]])
        sent.setdefault(r["lang"], {})[r["shard"]] = own
    shared = docs.sparkSession.sparkContext.broadcast(sent)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slots: dict[tuple[str, str, int], np.ndarray] = {}

        def rows() -> Iterator[pd.DataFrame]:
            for (lang, source, shard), uses in slots.items():
                blocks = [(i, uses[at:at + BLOCK]) for i, at in enumerate(range(0, len(uses), BLOCK))]
                found = [(lang, source, shard, i, block) for i, block in blocks if block.any()]
                yield pd.DataFrame(found, columns=["lang", "source", "shard", "block", "counts"])
            slots.clear()

        for batch in batches:
            for (lang, source), texts in batch.groupby(["lang", "source"])["text"]:
                if lang not in shared.value:
                    continue
                uses: Counter[bytes] = Counter()
                for text in texts:
                    uses.update(_terms(text))
                terms, n = np.array([*uses, None], object)[:-1], np.fromiter(uses.values(), np.int64, len(uses))
                home = np.fromiter((xxhash.xxh64_intdigest(t, 42) for t in terms), np.uint64, len(terms)).view(np.int64) % shards
                for shard, perfect in shared.value[lang].items():
                    here = home == shard
                    slot = perfect.numbers(terms[here])
                    dense = slots.setdefault((lang, source, shard), np.zeros(len(perfect.terms) - 1, np.int64))
                    dense[slot[slot >= 0]] += n[here][slot >= 0]
                if sum(map(len, slots.values())) > HELD:
                    yield from rows()
        yield from rows()

    return docs.mapInPandas(run, "lang string, source string, shard int, block int, counts array<long>")


def _added(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The sum of all rows of one group's block."""
    total = None
    for batch in batches:
        own = np.sum(batch["counts"].to_list(), axis=0)
        total = own if total is None else total + own
        row = batch.iloc[:1]
    yield row.assign(counts=[total])


def _share(counts: np.ndarray, total: np.ndarray, n_terms: int) -> np.ndarray:
    """1 + floor(UNIT * (count + 5) / (total + 5 * terms)), divided three digits at a time to stay within 64 bits."""
    left, below, share = counts + 5, total + 5 * n_terms, np.zeros_like(counts)
    share += left // below * UNIT
    left = left % below
    for unit in (10**6, 10**3, 1):
        share += left * 1000 // below * unit
        left = left * 1000 % below
    return share + 1


def _compared(own: pd.DataFrame, block: pd.DataFrame, top: int) -> pd.DataFrame:
    """One block of terms compared between the groups of its language.

    ``own`` has the counts of the groups that use any of the terms, ``block``
    one row with the ``terms`` and all ``groups`` of the language.
    """
    lang, terms, groups, n_terms = block[["lang", "terms", "groups", "n_terms"]].iloc[0]
    sources, total = [g["source"] for g in groups], np.array([g["n"] for g in groups], np.int64)
    rows = []
    counts = np.zeros((len(sources), len(terms)), np.int64)
    place = {source: i for i, source in enumerate(sources)}
    for source, uses in zip(own["source"], own["counts"]):
        counts[place[source]] = uses
    if len(terms):
        share, whole = _share(counts, total[:, None], n_terms), _share(counts.sum(axis=0), total.sum(), n_terms)
        order = np.argsort(np.array([t.encode("utf-8", "surrogatepass") for t in terms], object))
    for i, source in enumerate(sources):
        apart = np.abs(share - share[i]).sum(axis=1) if len(terms) else np.zeros(len(sources), np.int64)
        rows.append(pd.DataFrame({"source": source, "part": "pair", "item": sources, "value": apart}).drop(index=i))
        if len(terms):
            above = np.where(counts[i] > 0, share[i] - whole, 0)[order]
            best = np.argsort(-above, kind="stable")[:top]
            best = best[above[best] > 0]
            rows.append(pd.DataFrame({"source": source, "part": "term", "item": np.asarray(terms, object)[order[best]], "value": above[best]}))
    return pd.concat(rows).assign(lang=lang)


def divergence(docs: DataFrame, least: int = 30, top: int = 50) -> DataFrame:
    """How far apart the sources of each language are, and the terms that mark each of them.

    A term's share in a group (a source in a language), or in a language, is
    1 + floor(10^9 * (uses + 5) / (all uses + 5 * terms)). Returns ``lang``,
    ``source``, ``part``, ``item``, ``value`` and ``rank``: in part ``pair`` the
    items are all other sources of the language and the values the differences
    between the shares, summed over all terms; in part ``term`` they are the
    ``top`` terms whose share in the group is furthest above the language's.

    Needs ``lang``, ``source`` and ``text``; other columns are ignored. Nulls
    count as empty strings. Every row is a document of its own, repeated ones
    too. Groups without terms are compared like others; where no term of a
    language is in ``least`` documents, all values are 0. A task holds one block
    of terms for all sources of a language.
    """
    docs = _groups(docs)
    terms = stored(frequent_terms(docs, least), "frequent-terms")
    n = terms.count() or 1
    shards, passes = math.ceil(n / SHARD), math.ceil(n / SENT)
    hashes = stored(perfect_hashes(terms, shards), "perfect-hashes")
    part = F.expr(f"pmod(xxhash64(lang, shard), {passes})")
    counts = _counts(docs, hashes.where(part == 0), shards)
    for i in range(1, passes):
        counts = counts.union(_counts(docs, hashes.where(part == i), shards))
    counts = stored(counts.groupBy("lang", "source", "shard", "block").applyInPandas(_added, counts.schema), "term-counts")

    totals = (docs.select("lang", "source", F.lit(0).cast("long").alias("n"))
              .union(counts.select("lang", "source", F.expr("aggregate(counts, 0L, (a, b) -> a + b)")))
              .groupBy("lang", "source").agg(F.sum("n").alias("n"))
              .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "n"))).alias("groups")))
    sizes = hashes.groupBy("lang").agg(F.sum(F.size("terms")).alias("n_terms"))
    blocks = hashes.select("lang", "shard", F.expr(
        f"posexplode(transform(sequence(0, (size(terms) - 1) div {BLOCK}), i -> slice(terms, cast(i * {BLOCK} + 1 as int), {BLOCK})))").alias("block", "terms"))
    blocks = (totals.join(sizes, "lang", "left").join(blocks, "lang", "left")
              .select("lang", F.coalesce("shard", F.lit(0)).alias("shard"), F.coalesce("block", F.lit(0)).alias("block"), "groups",
                      F.coalesce("n_terms", F.lit(0)).alias("n_terms"), F.coalesce("terms", F.array().cast("array<string>")).alias("terms")))

    def compare(own: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        return _compared(own, block, top)

    keys = ["lang", "shard", "block"]
    ranked = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (counts.groupBy(keys).cogroup(blocks.groupBy(keys))
            .applyInPandas(compare, "lang string, source string, part string, item string, value long")
            .groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
            .withColumn("rank", F.row_number().over(ranked)).where((F.col("part") == "pair") | (F.col("rank") <= top)))
