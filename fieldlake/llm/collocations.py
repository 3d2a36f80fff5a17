"""Set phrases of each language, mined from word indexes of parts of the corpus.

Each task numbers the words of its texts and builds an FM-index over them, one
in reading order and one in reverse. A phrase is an interval in both; it is
extended to the left in one index and to the right in the other, by all words
that occur there at once, and the width of an interval is the phrase's count.
The counts of all parts are added up in Spark.

A phrase can't be more frequent than a part of it. So words are counted first,
then pairs of frequent words, and only phrases of frequent pairs after that.
What is frequent is sent to the tasks as a fixed number of bits, whatever the
size of the corpus: a bit set by chance costs time, not correctness.

Only the best phrases of a language are wanted, and a phrase scores no more than
1000 * n / f if its first or last word has f of the n uses. The scores of pairs
suggest a floor for the best phrases. Then only phrases next to words that are
rare enough for it are counted: those that can reach the floor, their parts and
the phrases around them. A language in which too few phrases reach its floor is
counted again without one, so the floor costs time at worst.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldlake.llm.common import stored

#: Words under one index.
SHARD = 2_000_000
#: Binary logarithm of the number of bits that tell what is frequent.
BITS = 26
#: Parts in which the best phrases of a language are found before they are compared.
PARTS = 64
#: Signs that end a piece of text become full stops, A-Z lower case, tabs blanks.
_SIGNS = bytes(46 if chr(c) in ".,;:!?\n\v\f\r" else c + 32 if 65 <= c <= 90 else 32 if c == 9 else c for c in range(256))
_STOP = b"."


def _words(text: str | None) -> list[bytes]:
    """The words of a text, with a full stop wherever a piece ends."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_SIGNS).replace(_STOP, b" . ").split()


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``phrase`` (a single word) and ``n``, its uses."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, Counter[bytes]] = {}

        def rows() -> Iterator[pd.DataFrame]:
            for lang, own in counts.items():
                own.pop(_STOP, None)
                if own:
                    yield pd.DataFrame({"lang": lang, "phrase": [w.decode("utf-8", "surrogatepass") for w in own], "n": list(own.values())})
            counts.clear()

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                counts.setdefault(lang, Counter()).update(_words(text))
            if sum(map(len, counts.values())) > SHARD // 2:
                yield from rows()
        yield from rows()

    return docs.mapInPandas(run, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _bits(keys: DataFrame) -> np.ndarray:
    """A table of 2^BITS bits, those set that the first bits of a ``key`` name."""
    found = (keys.select(F.shiftrightunsigned("key", 64 - BITS).alias("slot"))
             .groupBy(F.expr("shiftright(slot, 6)").alias("place"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits")).toPandas())
    table = np.zeros(1 << BITS - 6, np.int64)
    table[found["place"]] = found["bits"]
    return table.view(np.uint64)


def _set(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys >> np.uint64(65 - (len(table) * 64).bit_length())
    return (table[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def _near(words: np.ndarray, ends: np.ndarray, depth: int) -> np.ndarray:
    """The words fewer than ``depth`` places from one that ``ends`` marks by its number, with single zeros for what is left out."""
    steps = np.cumsum(np.concatenate((np.zeros(depth, np.int32), ends[words], np.zeros(depth - 1, np.int32))), dtype=np.int32)
    words = np.where(steps[2 * depth - 1:] > steps[:len(words)], words, 0)
    return words[(words > 0) | (np.roll(words, 1) > 0)]


def _order(keys: np.ndarray, most: int) -> np.ndarray:
    """The stable order of whole numbers of up to ``most``. Sorting them with their places behind them is fastest, if both fit into 64 bits."""
    bits = len(keys).bit_length()
    if most.bit_length() + bits > 63:
        return np.argsort(keys, kind="stable")
    keys = keys << bits
    keys |= np.arange(len(keys))
    keys.sort()
    keys &= (1 << bits) - 1
    return keys


class PhraseIndex:
    """The FM-index of numbered words, good for phrases of up to ``depth`` of them.

    Places are sorted by the words that follow. ``before`` has the word in front
    of each place, and ``jump`` where the place of that word is.
    """

    def __init__(self, words: np.ndarray, depth: int) -> None:
        most = int(words.max())
        rank, sorted_by, order = words, 1, None
        while sorted_by < depth:
            step = min(sorted_by, depth - sorted_by)
            pair = rank * (most + 1) + np.roll(rank, -step)
            order = _order(pair, (most + 1) ** 2)
            pair = pair[order]
            rank = np.empty(len(words), np.int64)
            rank[order] = np.cumsum(np.diff(pair, prepend=pair[:1]) != 0)
            most = int(rank[order[-1]])
            sorted_by += step
        self.before = words[order - 1]
        self.jump = np.empty(len(words), np.int64)
        self.jump[_order(self.before, int(words.max()))] = np.arange(len(words))


def phrases(words: np.ndarray, depth: int, joined: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All phrases of 2 to ``depth`` numbered words and their counts, one length at a time.

    0 ends a piece and is part of no phrase. ``joined`` tells which pairs of
    neighbours may be in one.
    """
    forward = PhraseIndex(words, depth)
    backward = PhraseIndex(words[::-1], depth) if depth > 2 else forward  # pairs are only extended to the left
    n, most = np.bincount(words), int(words.max())
    at = back_at = (np.cumsum(n) - n)[1:]
    phrase, n = np.arange(1, len(n))[:, None], n[1:]
    for length in range(2, depth + 1):
        to_left = length % 2 == 0
        index, own, other = (forward, at, back_at) if to_left else (backward, back_at, at)
        owner = np.repeat(np.arange(len(n)), n)
        start = np.cumsum(n) - n
        place = np.arange(len(owner)) + (own - start)[owner]
        word = index.before[place]
        order = _order(owner * (most + 1) + word, len(n) * (most + 1))
        owner, word = owner[order], word[order]
        first = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(word, prepend=-1) != 0))
        n = np.diff(first, append=len(order))
        # In the other index, the longer phrases lie inside the interval in the order of their new words.
        own, other = index.jump[place[order[first]]], other[owner[first]] + first - start[owner[first]]
        phrase, word = phrase[owner[first]], word[first]
        kept = word > 0
        kept[kept] = joined(word[kept], phrase[kept, 0]) if to_left else joined(phrase[kept, -1], word[kept])
        phrase, word, n, own, other = phrase[kept], word[kept, None], n[kept], own[kept], other[kept]
        phrase = np.hstack((word, phrase) if to_left else (phrase, word))
        at, back_at = (own, other) if to_left else (other, own)
        yield phrase, n


class _Numbers(dict[bytes, int]):
    """Words numbered as they come; full stops are 0."""

    def __init__(self) -> None:
        super().__init__({_STOP: 0})

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def _shards(batches: Iterator[pd.DataFrame], frequent: np.ndarray, size: int) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray]]:
    """All texts in parts of about ``size`` words of one language: ``lang``, the numbered words, and by number the words themselves and their hashes.

    Words that aren't frequent are 0. Languages wait until they have ``size``
    words, so that a phrase is counted in as few parts as possible; when too
    much waits, the largest language goes first.
    """
    texts: dict[str, tuple[_Numbers, list[np.ndarray]]] = {}
    n: Counter[str] = Counter()

    def built(lang: str) -> tuple[str, np.ndarray, np.ndarray, np.ndarray]:
        numbers, parts = texts.pop(lang)
        del n[lang]
        seed = xxhash.xxh64_intdigest(lang.encode("utf-8", "surrogatepass"), 42)
        hashes = np.fromiter((xxhash.xxh64_intdigest(word, seed) for word in numbers), np.uint64, len(numbers))
        known = _set(frequent, hashes)
        known[0] = False
        number = np.where(known, np.cumsum(known), 0)
        keep = known | (np.arange(len(known)) == 0)
        return lang, number[np.concatenate(parts)], np.array([*numbers, None], object)[:-1][keep], hashes[keep]

    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            numbers, parts = texts.setdefault(lang, (_Numbers(), []))
            words = [*_words(text), _STOP]
            parts.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
            n[lang] += len(words)
            if n[lang] >= size or n.total() >= 3 * size:
                yield built(max(n, key=n.__getitem__))
    for lang in list(texts):
        yield built(lang)


def _pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Half of each neighbour's hash."""
    return left & np.uint64(0xFFFFFFFF00000000) | right >> np.uint64(32)


def _joined(table: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whether pairs are in a table of bits made from ``_MIXED`` keys."""
    key = _pairs(left, right)
    return _set(table, key ^ key << np.uint64(38))


#: The key of a pair with both words in its first bits.
_MIXED = "key ^ shiftleft(key, 38) as key"


def pair_counts(docs: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """``key`` and ``n`` for pairs of neighbours with ``least`` uses or more."""
    frequent = docs.sparkSession.sparkContext.broadcast(_bits(words.where(F.col("n") >= least).select(F.xxhash64("lang", "phrase").alias("key"))))

    def count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, text, _, hashes in _shards(batches, frequent.value, SHARD):
            for pair, n in phrases(text, 2, lambda left, right: np.ones(len(left), bool)):
                yield pd.DataFrame({"key": _pairs(hashes[pair[:, 0]], hashes[pair[:, 1]]).view(np.int64), "n": n.astype(np.int32)})

    return docs.mapInPandas(count_pairs, "key long, n int").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def score_floors(words: DataFrame, pairs: DataFrame, least: int, top: int) -> DataFrame:
    """``lang``, ``total`` (its words) and ``floor``, a score that ``top`` phrases are likely to reach; null if there are fewer pairs than that.

    Longer phrases are often as good as the pairs in them, so a quarter of ``top`` pairs is looked for, with four times the score.
    """
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    known = words.where(F.col("n") >= least).select("lang", "n", F.shiftrightunsigned(F.xxhash64("lang", "phrase"), 32).alias("half"))
    scored = (pairs.selectExpr("shiftrightunsigned(key, 32) as left", "key & 4294967295 as right", "n as a")
              .join(known.selectExpr("lang", "half as left", "n as l"), "left")
              .join(known.selectExpr("lang", "half as right", "n as r"), ["lang", "right"]).join(totals, "lang")
              .groupBy("lang", F.expr("floor(4 * log2(1000D * a / l * total / r))").alias("step")).agg(F.count("*").alias("pairs")))
    reached = F.sum("pairs").over(Window.partitionBy("lang").orderBy(F.desc("step")))
    floors = (scored.withColumn("reached", reached).groupBy("lang")
              .agg(F.max("reached").alias("pairs"), F.max(F.when(F.col("reached") >= top / 4, F.col("step"))).alias("step"))
              .where(F.col("pairs") >= top).selectExpr("lang", "nullif(cast(pow(2, step / 4) / 4 as long), 0) as floor"))
    return totals.join(floors, "lang", "left")


def phrase_counts(docs: DataFrame, words: DataFrame, pairs: DataFrame, floors: DataFrame, longest: int, least: int) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` for phrases of 2 to ``longest`` words with ``least`` uses or more.

    Phrases whose first and last word are both too frequent for the floor of their language may be missing.
    """
    context = docs.sparkSession.sparkContext
    known = words.where(F.col("n") >= least).withColumn("key", F.xxhash64("lang", "phrase"))
    rare = known.join(floors, "lang").where("coalesce(n - 1 <= 1000 * (total / floor), true)")
    frequent, ends, joined = (context.broadcast(_bits(keys)) for keys in (known.select("key"), rare.select("key"), pairs.selectExpr(_MIXED)))

    def count_phrases(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, text, word, hashes in _shards(batches, frequent.value, SHARD):
            end = _set(ends.value, hashes)
            end[0] = False
            if not end.any():
                continue
            for phrase, n in phrases(_near(text, end, longest), longest, lambda left, right: _joined(joined.value, hashes[left], hashes[right])):
                kept = end[phrase[:, 0]] | end[phrase[:, -1]]
                if kept.any():
                    yield pd.DataFrame({"lang": lang, "phrase": [b" ".join(p).decode("utf-8", "surrogatepass") for p in word[phrase[kept]]], "n": n[kept]})

    return (docs.mapInPandas(count_phrases, "lang string, phrase string, n long")
            .groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def _best(docs: DataFrame, words: DataFrame, pairs: DataFrame, floors: DataFrame, longest: int, least: int, top: int) -> DataFrame:
    """The ``top`` phrases of each language among those that reach its floor."""
    counts = stored(words.where(F.col("n") >= least).union(phrase_counts(docs, words, pairs, floors, longest, least)), "phrases")
    found = counts.withColumn("size", F.size(F.split("phrase", " "))).where("size > 1").withColumnRenamed("n", "a")
    inside = (found.where("size > 2").select("lang", "a", F.explode(F.array(
        F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))).alias("phrase")))
    cuts = (found.join(inside, ["lang", "phrase", "a"], "left_anti")
            .withColumn("cut", F.explode(F.expr("sequence(1, size - 1)")))
            .withColumn("first", F.expr("substring_index(phrase, ' ', cut)"))
            .withColumn("rest", F.expr("substring_index(phrase, ' ', cut - size)"))
            .join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
            .join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
            .join(floors.withColumnRenamed("total", "n"), "lang"))
    whole = lambda column: f"cast({column} as decimal(18, 0))"
    weakest = (cuts.withColumn("score", F.expr(f"(1000 * {whole('a')} * {whole('n')}) div ({whole('l')} * {whole('r')})"))
               .groupBy("lang", "phrase", "a", "n", "floor").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
               .where("coalesce(weakest.score >= floor, true)")
               .select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"))
    best = [F.desc("score"), F.desc("a"), F.col("phrase")]
    part = F.expr(f"pmod(xxhash64(phrase), {PARTS})")
    return (weakest.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*best))).where(F.col("rank") <= top)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words occur together most beyond chance.

    Returns ``lang``, ``rank``, ``phrase``, ``a`` (its uses), ``l`` and ``r``
    (those of the two parts of its weakest cut), ``n`` (all words of the
    language) and ``score``, floor(1000 * a * n / (l * r)). A phrase lies within
    one piece of text between signs that end one. It is left out if a phrase
    with one more word contains it in all of its uses.

    Needs ``lang`` and ``text``; other columns are ignored. A null language is
    ``und``; null and empty texts have no words. Every row counts, repeated ones
    too. Equal scores are ordered by uses, then by the phrase.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = stored(word_counts(docs), "words")
    pairs = stored(pair_counts(docs, words, least), "pairs")
    floors = stored(score_floors(words, pairs, least, top), "floors")
    best = stored(_best(docs, words, pairs, floors, longest, least, top), "set_phrases")
    short = floors.where("floor is not null").join(best.where(F.col("rank") == top), "lang", "left_anti")
    if short.isEmpty():
        return best
    whole = short.withColumn("floor", F.lit(None).cast("long"))
    again = _best(docs.join(short, "lang", "left_semi"), words.join(short, "lang", "left_semi"), pairs, whole, longest, least, top)
    return best.join(short, "lang", "left_anti").select(again.columns).union(again)
