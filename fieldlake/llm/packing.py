"""Pack tokenised documents into as few full training sequences as possible.

Documents are tokenised and cut where they are longer than a sequence. Which
lengths share a sequence depends only on how many pieces there are of each
length, a table that can't have more rows than a sequence has tokens. The
plan is made from that table by minimum bin slack: for one sequence at a time,
a subset-sum search over bit sets finds the fullest combination of the lengths
that are left. Each piece then finds its place from its length and its number
among the pieces of that length.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldlake.llm.common import stored

PIECE_FIELDS = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: A Python worker remembers the ids of up to twice so many words, and the longest word that it remembers.
KNOWN_WORDS, KNOWN_CHARS = 600_000, 64
#: A sign of one token that texts hardly ever hold; it keeps words apart that are encoded together.
BETWEEN = "\x7f"
#: Letters, in lower case, and signs of texts that a tokenizer like CLIP's only lower-cases and splits.
LETTERS, SIGNS = "a-zß-öø-ÿ", r"""!-/:;=-@\[-`{-~¡-©«-±´¶-¸»¿×÷‐-‧‰-⁞€"""
PLAIN = re.compile(rf"[A-ZÀ-ÖØ-Þ{LETTERS}0-9{SIGNS} \t\n\r\xa0]*")
PART = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[0-9]|[{SIGNS}]+")
#: The settings of tokenizers that lower-case and split words as CLIP does.
CLIP_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
CLIP_SETTINGS = {
    "normalizer": {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": CLIP_PATTERN}, "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]},
    "post_processor": None,
}


class PartIds:
    """Ids of the parts of plain texts, which need no more than the model of a tokenizer like CLIP's."""

    def __init__(self, tokenizer, suffix: str) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer(tokenizer.model)
        self.tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        #: Whether a token ends a part.
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[number for token, number in vocabulary.items() if token.endswith(suffix)]] = True

    def encoded(self, parts: list[str]) -> list[bytes] | None:
        """Ids of each part, or None if some part has no token that ends it."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(parts)], add_special_tokens=False)[0].ids, "<u4")
        ends = (4 * np.flatnonzero(self.last[ids]) + 4).tolist()
        flat = ids.tobytes()
        return [flat[start:end] for start, end in zip([0, *ends], ends)] if len(ends) == len(parts) else None


def part_ids(tokenizer) -> PartIds | None:
    """What encodes parts of plain texts, if the tokenizer's settings are CLIP's."""
    settings = json.loads(tokenizer.to_str())
    suffix = settings["model"].get("end_of_word_suffix")
    if not suffix or settings["model"].get("dropout") or any(settings[name] != value for name, value in CLIP_SETTINGS.items()):
        return None
    return None if any(PLAIN.fullmatch(token["content"]) for token in settings["added_tokens"]) else PartIds(tokenizer, suffix)


class WordIds(dict[str, bytes]):
    """Ids of the words met lately; a word that isn't known gives None and is noted in ``missed``."""

    def __init__(self, tokenizer_file: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.parts = part_ids(self.tokenizer)
        self.older: dict[str, bytes] = {}
        self.missed: list[str] = []

    def __missing__(self, word: str) -> bytes | None:
        ids = self.older.get(word)
        if ids is None:
            self.missed.append(word)
        else:
            self[word] = ids
        return ids

    def forget(self) -> None:
        """Let go of words not met since the last ``KNOWN_WORDS`` others, so common ones stay."""
        if len(self) > KNOWN_WORDS:
            self.older = dict(self)
            self.clear()

    def encoded(self, words: list[str]) -> Iterator[bytes]:
        """Ids of each word; many words are encoded at once."""
        encode = lambda texts: [np.array(c.ids, "<u4") for c in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        mark = encode([BETWEEN])[0]
        for at in range(0, len(words), 512):
            some = words[at:at + 512]
            ids = encode([f" {BETWEEN} ".join(some)])[0]
            cuts = np.flatnonzero(ids == mark[0]) if len(mark) == 1 else []
            if len(cuts) != len(some) - 1:
                yield from (own.tobytes() for own in encode(some))
                continue
            flat, start = ids.tobytes(), 0
            for end in [*(4 * cuts).tolist(), len(flat)]:
                yield flat[start:end]
                start = end + 4

    def split(self, text: str) -> list[str]:
        """The text's words, or the parts of a plain text: there are fewer different ones."""
        return PART.findall(text.lower()) if self.parts and PLAIN.fullmatch(text) else text.replace("\n", " ").split(" ")

    def new(self, words: list[str]) -> dict[str, bytes]:
        """Ids of words and parts that aren't known."""
        parts = list(filter(PART.fullmatch, words)) if self.parts else []
        ids: dict[str, bytes] = {}
        for at in range(0, len(parts), 512):
            some = parts[at:at + 512]
            ids.update(zip(some, self.parts.encoded(some) or self.encoded(some)))
        others = [word for word in words if word not in ids]
        ids.update(zip(others, self.encoded(others)))
        return ids


_known: dict[str, WordIds] = {}


def token_bytes(texts: list[str], tokenizer_file: str) -> list[bytes]:
    """Ids of each text as little-endian unsigned 32-bit numbers.

    The tokenizer must drop white space and never join text across it. Then a
    text's ids are those of its words in a row, and repeated words are looked up.
    """
    if tokenizer_file not in _known:
        _known[tokenizer_file] = WordIds(tokenizer_file)
    known = _known[tokenizer_file]
    known.forget()
    found, ends = [], []
    for text in texts:
        found.append(list(map(known.__getitem__, known.split(text))))
        ends.append(len(known.missed))
    missed, known.missed = known.missed, []
    ids_of = known.new(list(dict.fromkeys(missed)))
    known.update((word, ids) for word, ids in ids_of.items() if len(word) <= KNOWN_CHARS)
    out, start = [], 0
    for own, end in zip(found, ends):
        at = -1
        for word in missed[start:end]:
            at = own.index(None, at + 1)
            own[at] = ids_of[word]
        start = end
        out.append(b"".join(own))
    return out


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """One row for each piece of each document, with the number of the task that made it and its place there.

    A document is its text's ids and then ``end_id``; null text counts as
    empty, so each document has at least one token.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = []
                part = batch.iloc[at:at + 256]
                texts = ["" if t is None else t for t in part["text"].astype(object).where(part["text"].notna(), None)]
                for doc_id, ids in zip(part["doc_id"], token_bytes(texts, tokenizer_file)):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[start:start + 4 * capacity]
                        length = len(own) // 4
                        rows.append((doc_id, piece, start // 4, length, zlib.crc32(own), seen[length]))
                        seen[length] += 1
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "nth"])

    return (docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, PIECE_FIELDS + ", nth long")
            .withColumn("task", F.spark_partition_id()))


def fullest(lengths: list[tuple[int, int]], room: int) -> dict[int, int]:
    """The combination of ``(length, count)`` that fills ``room`` best: how many to take of each length.

    Bit i of a set tells whether a sum of i can be reached. The search goes on
    only until ``room`` itself can be, so it prefers the lengths listed first.
    """
    sums, steps = 1, []
    full, mask = 1 << room, (1 << room + 1) - 1
    for length, count in lengths:
        if length > room:
            continue
        for _ in range(min(count, room // length)):
            more = (sums | sums << length) & mask
            if more == sums:
                break
            steps.append((length, sums))
            sums = more
            if sums & full:
                break
        if sums & full:
            break
    at, taken = sums.bit_length() - 1, {}
    for length, before in reversed(steps):
        if not before >> at & 1:
            taken[length] = taken.get(length, 0) + 1
            at -= length
    return taken


def plan_sequences(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Where the pieces of each length go, as runs of pieces.

    Each sequence takes the longest piece left and the fullest combination of
    the others. A combination is used again while its pieces last. A run holds
    the pieces numbered from ``first`` on among those of ``length``; ``each`` of
    them lie side by side from ``offset`` on in one sequence, and the run's
    sequences are numbered from ``sequence`` on.
    """
    left, used, runs, sequence = dict(counts), dict.fromkeys(counts, 0), [], 0
    order = sorted(left, reverse=True)
    while order:
        longest = order[0]
        own = [(n, left[n] - (n == longest)) for n in order if left[n] > (n == longest)]
        chosen = fullest(own, capacity - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(left[n] // k for n, k in chosen.items())
        offset = 0
        for n, k in sorted(chosen.items(), reverse=True):
            runs.append((n, used[n], k, offset, sequence))
            offset += n * k
            used[n] += k * times
            left[n] -= k * times
        sequence += times
        order = [n for n in order if left[n]]
    return pd.DataFrame(runs, columns=["length", "first", "each", "offset", "sequence"]).sort_values(["length", "first"])


def pack(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Place every token of every document in sequences of at most ``capacity`` tokens.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns a row for
    each piece: ``doc_id``, ``piece``, ``start`` (tokens of its document before
    it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``. Null and
    empty texts are one end token. Repeated rows and rows without a ``doc_id``
    are packed like any others. An empty table gives no sequences. The file
    defaults to ``word_bpe_49k.json`` in the folder TOKENIZER_DIR names; every
    executor must find it there.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = stored(token_pieces(docs, tokenizer_file, capacity, end_id), "token-pieces")
    by_task = stored(pieces.groupBy("task", "length").count(), "piece-lengths")
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = plan_sequences(counts, capacity)
    keys = (plan["length"].to_numpy(np.int64) << 44) + plan["first"].to_numpy(np.int64)
    first, each, offset, sequence = (plan[c].to_numpy(np.int64) for c in ("first", "each", "offset", "sequence"))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            length, number = batch["length"].to_numpy(np.int64), batch.pop("number").to_numpy(np.int64)
            run = np.searchsorted(keys, (length << 44) + number, "right") - 1
            turn, side = np.divmod(number - first[run], each[run])
            yield batch.assign(sequence_id=sequence[run] + turn, offset=offset[run] + side * length)

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    numbered = by_task.select("task", "length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    return (pieces.join(numbered, ["task", "length"])
            .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("earlier") + F.col("nth")).alias("number"))
            .mapInPandas(place, PIECE_FIELDS + ", sequence_id long, offset long"))
