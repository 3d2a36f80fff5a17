"""Stupid-backoff language-model scores, computed from counts of words and pairs of words.

The corpus is its own language model: a document is scored with the counts of
all other documents. A word costs the share of its predecessor's uses that it
follows; where no other document has the pair, 0.4 times the word's own share.
A word that no other document has counts as 0.4 uses.

Texts are gathered in blocks of about a million words. A block asks once for
each different word and pair in it, by hash; the hashes are dealt over parts,
where the uses in all blocks are added up, and the sums go back to the blocks
in the order of the questions. So a common pair is one question from each
block, however many documents have it, and no part grows with the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.llm.common import stored

#: Words in a block of texts.
BLOCK = 1_000_000
#: Words of the corpus for each part of the hashes.
PART = 1_000_000
BACKOFF = 0.4
_WORD = re.compile(r"\w+")


def _words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def _packed(numbers: np.ndarray) -> bytes:
    """The lowest bytes of all numbers, then the next ones, and so on: the zeros of small numbers compress to nothing."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def _unpacked(data: bytes, kind: type[np.unsignedinteger]) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


class _Numbers(dict[str, int]):
    """Words numbered as they come."""

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        return number


def blocks(docs: DataFrame) -> DataFrame:
    """Texts by the block: ``doc_ids``, ``lengths`` in words, the numbered ``words`` of all, and by number their ``hashes``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = TaskContext.get().partitionId() << 32
        numbers, ids, parts, n, done = _Numbers(), [], [], 0, 0

        def block() -> pd.DataFrame:
            hashes = np.fromiter((xxhash.xxh3_64_intdigest(w.encode("utf-8", "surrogatepass")) for w in numbers), np.uint64, len(numbers))
            return pd.DataFrame({"block": [first + done], "n_words": [n], "doc_ids": [np.array(ids, np.int64)],
                                 "lengths": [np.array([len(p) for p in parts], np.int64)],
                                 "words": [_packed(np.concatenate(parts))], "hashes": [hashes.tobytes()]})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = _words(text)
                ids.append(doc_id)
                parts.append(np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words)))
                n += len(words)
                if max(n, len(ids)) >= BLOCK:
                    yield block()
                    numbers, ids, parts, n, done = _Numbers(), [], [], 0, done + 1
        if ids:
            yield block()

    return docs.mapInPandas(run, "block long, n_words long, doc_ids array<long>, lengths array<long>, words binary, hashes binary")


class Block:
    """A block's words and pairs of neighbours within a document, and the hashes it asks for in rising order."""

    def __init__(self, lengths: np.ndarray, words: bytes, hashes: bytes) -> None:
        self.words, word = _unpacked(words, np.uint32).astype(np.int64), np.frombuffer(hashes, np.uint64)
        self.doc = np.repeat(np.arange(len(lengths)), lengths)
        #: Places of words that another one of the same document follows.
        self.left = np.flatnonzero(self.doc[1:] == self.doc[:-1])
        pair, self.pairs, n = np.unique(self.words[self.left] << 32 | self.words[self.left + 1], return_inverse=True, return_counts=True)
        mixed = word[pair >> 32] * np.uint64(0x9E3779B97F4A7C15)
        mixed = ((mixed ^ mixed >> np.uint64(32)) + word[pair & 0xFFFFFFFF]) * np.uint64(0xBF58476D1CE4E5B9)
        keys = np.concatenate((word, mixed ^ mixed >> np.uint64(29)))
        self.n_words, self.order = len(word), np.argsort(keys)
        self.keys = keys[self.order]
        self.uses = np.concatenate((np.bincount(self.words, minlength=len(word)), n))[self.order]

    def _elsewhere(self, whole: np.ndarray, doc: np.ndarray, items: np.ndarray) -> np.ndarray:
        """For each item, its uses in all documents but its own."""
        _, at, own = np.unique(doc * len(whole) + items, return_inverse=True, return_counts=True)
        return whole[items] - own[at]

    def totals(self, answers: np.ndarray, corpus: int, lengths: np.ndarray) -> np.ndarray:
        """Each document's sum of logarithms, from the uses of ``keys`` in the whole corpus of so many words."""
        whole = np.empty(len(answers), np.int64)
        whole[self.order] = answers
        doc = self.doc[self.left]
        word = self._elsewhere(whole[:self.n_words], self.doc, self.words)
        pair = self._elsewhere(whole[self.n_words:], doc, self.pairs)
        alone = np.log(BACKOFF * np.maximum(word[self.left + 1], BACKOFF)) - np.log(np.maximum(corpus - lengths, 1))[doc]
        seen = np.log(np.maximum(pair, 1)) - np.log(np.maximum(word[self.left], 1))
        return np.bincount(doc, np.where(pair > 0, seen, alone), len(lengths))


def scores(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_pairs`` and ``score``, the mean logarithm of the backoff scores of its pairs of words.

    Needs ``doc_id`` and ``text``; other columns are ignored. Texts of fewer
    than two words, null and empty ones have no pairs and a null score. Rows
    that repeat a ``doc_id`` are one document; rows without one are left out.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    # Stored, because questions and answers must meet the same blocks.
    texts = stored(blocks(docs), "text-blocks")
    corpus = texts.agg(F.sum("n_words")).first()[0] or 0
    bits = max(1, (corpus // PART).bit_length())

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number, *texts in batch.itertuples(index=False):
                own = Block(*texts)
                part, start = np.unique(own.keys >> np.uint64(64 - bits), return_index=True)
                ends = [*start[1:], len(own.keys)]
                yield pd.DataFrame({"block": number, "part": part.astype(np.int64),
                                    "keys": [_packed(np.diff(own.keys[a:b], prepend=np.uint64(0))) for a, b in zip(start, ends)],
                                    "uses": [_packed(own.uses[a:b].astype(np.uint32)) for a, b in zip(start, ends)]})

    def add_up(asked: pd.DataFrame) -> pd.DataFrame:
        keys = [np.cumsum(_unpacked(k, np.uint64), dtype=np.uint64) for k in asked["keys"]]
        at = np.unique(np.concatenate(keys), return_inverse=True)[1]
        whole = np.bincount(at, np.concatenate([_unpacked(n, np.uint32) for n in asked["uses"]])).astype(np.uint64)[at]
        ends = np.cumsum([len(k) for k in keys])
        return pd.DataFrame({"block": asked["block"], "part": asked["part"], "whole": [_packed(w) for w in np.split(whole, ends[:-1])]})

    def score(texts: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        doc_ids, lengths, words, hashes = texts[["doc_ids", "lengths", "words", "hashes"]].iloc[0]
        whole = [_unpacked(w, np.uint64) for w in answers.sort_values("part")["whole"]]
        total = Block(lengths, words, hashes).totals(np.concatenate([*whole, np.empty(0, np.uint64)]), corpus, lengths)
        return pd.DataFrame({"doc_id": doc_ids, "n_pairs": np.maximum(lengths - 1, 0), "total": total})

    answers = (texts.select("block", "lengths", "words", "hashes").mapInPandas(ask, "block long, part long, keys binary, uses binary")
               .groupBy("part").applyInPandas(add_up, "block long, part long, whole binary"))
    return (texts.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(score, "doc_id long, n_pairs long, total double")
            .groupBy("doc_id").agg(F.sum("n_pairs").alias("n_pairs"), F.sum("total").alias("total"))
            .select("doc_id", "n_pairs", F.expr("total / nullif(n_pairs, 0)").alias("score")))
