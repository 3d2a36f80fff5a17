"""Personal data in texts: fixed patterns, and a sequence model that finds more.

The patterns find e-mail and IP addresses, card and phone numbers that are
written by the book. A character-level bidirectional LSTM with CRF transitions,
trained from labelled spans, reads the texts too and adds what is written
otherwise. A long text is read in overlapping windows; where two windows
overlap, each decides about the characters nearer to its middle.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: The part of a number that its pattern leaves to check: parts up to 255, the Luhn sum, the count of digits.
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    # Starting only where a run of digits does changes no match and keeps long runs from being read again and again.
    "ip": re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
#: Each of the four kinds holds a digit or an at sign.
HINT = re.compile(r"[0-9@]")
#: Characters in a window, and how far the next one starts after it.
WINDOW, STEP = 96, 64
HIDDEN, TAGS = 16, len(KINDS) + 1
#: Windows that are read at once.
SOME = 256
#: Characters by themselves in the model's alphabet; letters, digits, spaces and all others are one class each.
SIGNS = "@.+-()_%:/,#"
CLASSES = len(SIGNS) + 6


#: A digit beside a number, with at most one joining sign between: the number is part of a longer one.
_GOES_ON = re.compile(r"[0-9][.-]?\Z"), re.compile(r"[.-]?[0-9]")


def luhn(digits: str) -> bool:
    twice = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[::-2]) + sum(n - 9 * (n > 9) for n in twice)) % 10 == 0


def _valid(kind: str, found: str) -> bool:
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found.split("."))
    digits = re.sub(r"[^0-9]", "", found)
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15


def pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Kind, start and end of all that the patterns find, by kind and then by start."""
    if not text or not HINT.search(text):
        return []
    found = []
    for kind, pattern in PATTERNS.items():
        if kind == "email":
            # Looking for the at sign first spares a search from every letter on.
            found += _emails(text) if "@" in text else []
        else:
            found += [(kind, *m.span()) for m in pattern.finditer(text) if _valid(kind, m[0])]
    return found


_BEFORE_AT = re.compile(r"[A-Za-z0-9._%+-]+\Z")


def _emails(text: str) -> list[tuple[str, int, int]]:
    """What the e-mail pattern finds from left to right, without its quadratic search in long runs."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and (text[start - 1].isascii() and text[start - 1].isalnum() or text[start - 1] in "._%+-"):
            start -= 1
        match = PATTERNS["email"].match(text, start) if start < at else None
        if match:
            found.append(("email", start, match.end()))
            free = match.end()
        at = text.find("@", max(at + 1, free))
    return found


@functools.cache
def _class_table() -> np.ndarray:
    table = np.full(0x250, CLASSES - 1, np.uint8)
    for code in range(0x250):
        sign = chr(code)
        if sign in SIGNS:
            table[code] = SIGNS.index(sign)
        elif sign.isdigit():
            table[code] = len(SIGNS)
        elif sign.isalpha():
            table[code] = len(SIGNS) + (1 if sign.islower() else 2)
        elif sign.isspace():
            table[code] = len(SIGNS) + 3
    return table


def character_classes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
    return _class_table()[np.minimum(codes, 0x24F)]


#: The class that fills the places after a text's end.
FILL = CLASSES - 2


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class SpanModel:
    """Weights of both LSTM directions, the tag scores and the CRF transitions."""

    weights: dict[str, np.ndarray]

    def _states(self, signs: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """Hidden states for windows of character classes (place, window), and what the backward pass needs."""
        w, n = self.weights, signs.shape[1]
        state, cell = np.zeros((n, HIDDEN), np.float32), np.zeros((n, HIDDEN), np.float32)
        out, trace = np.zeros((len(signs), n, HIDDEN), np.float32), []
        for t in range(len(signs)) if way == "f" else range(len(signs) - 1, -1, -1):
            gates = w["in" + way][signs[t]] + state @ w["re" + way]
            open_ = _sigmoid(gates[:, :3 * HIDDEN])
            new = np.tanh(gates[:, 3 * HIDDEN:])
            before, held = state, cell
            cell = open_[:, :HIDDEN] * held + open_[:, HIDDEN:2 * HIDDEN] * new
            flat = np.tanh(cell)
            state = open_[:, 2 * HIDDEN:] * flat
            out[t] = state
            trace.append((t, before, held, open_, new, flat))
        return out, trace

    def tag_scores(self, signs: np.ndarray) -> np.ndarray:
        both = np.concatenate([self._states(signs, "f")[0], self._states(signs, "b")[0]], axis=2)
        return both @ self.weights["tag"] + self.weights["tag0"]

    def decode(self, signs: np.ndarray) -> np.ndarray:
        """Best tags (place, window) by the Viterbi path; 0 is no personal data."""
        scores, move = self.tag_scores(signs), self.weights["move"]
        best, back = scores[0], np.zeros(scores.shape, np.int8)
        for t in range(1, len(signs)):
            ways = best[:, :, None] + move[None, :, :]
            back[t] = ways.argmax(axis=1)
            best = ways.max(axis=1) + scores[t]
        tags = np.zeros(signs.shape, np.int8)
        tags[-1] = best.argmax(axis=1)
        for t in range(len(signs) - 1, 0, -1):
            tags[t - 1] = np.take_along_axis(back[t], tags[t][:, None].astype(np.int64), axis=1)[:, 0]
        return tags

    def slopes(self, signs: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean CRF loss of the labelled ``tags``."""
        w, (length, n) = self.weights, signs.shape
        (ahead, trace_f), (behind, trace_b) = self._states(signs, "f"), self._states(signs, "b")
        both = np.concatenate([ahead, behind], axis=2)
        scores, move = both @ w["tag"] + w["tag0"], w["move"]
        alpha, beta = np.zeros_like(scores), np.zeros_like(scores)
        alpha[0] = scores[0]
        for t in range(1, length):
            alpha[t] = np.logaddexp.reduce(alpha[t - 1][:, :, None] + move[None], axis=1) + scores[t]
        for t in range(length - 2, -1, -1):
            beta[t] = np.logaddexp.reduce(move[None] + (scores[t + 1] + beta[t + 1])[:, None, :], axis=2)
        total = np.logaddexp.reduce(alpha[-1], axis=1)
        by_score = np.exp(alpha + beta - total[None, :, None])
        by_score -= np.eye(TAGS, dtype=np.float32)[tags]
        pairs = np.exp(alpha[:-1, :, :, None] + move + (scores[1:] + beta[1:])[:, :, None, :] - total[None, :, None, None])
        by_move = pairs.sum(axis=(0, 1))
        np.subtract.at(by_move, (tags[:-1].ravel(), tags[1:].ravel()), 1)
        by_score /= n
        found = {"move": by_move / n, "tag": np.tensordot(both, by_score, ((0, 1), (0, 1))), "tag0": by_score.sum(axis=(0, 1))}
        by_both = by_score @ w["tag"].T
        for way, trace, part in (("f", trace_f, by_both[:, :, :HIDDEN]), ("b", trace_b, by_both[:, :, HIDDEN:])):
            by_in, by_re = np.zeros_like(w["in" + way]), np.zeros_like(w["re" + way])
            by_state, by_cell = np.zeros((n, HIDDEN), np.float32), np.zeros((n, HIDDEN), np.float32)
            for t, before, held, open_, new, flat in reversed(trace):
                by_state = by_state + part[t]
                keep, add, out = open_[:, :HIDDEN], open_[:, HIDDEN:2 * HIDDEN], open_[:, 2 * HIDDEN:]
                by_cell = by_cell + by_state * out * (1 - flat ** 2)
                gates = np.concatenate([by_cell * held * keep * (1 - keep), by_cell * new * add * (1 - add),
                                        by_state * flat * out * (1 - out), by_cell * add * (1 - new ** 2)], axis=1)
                np.add.at(by_in, signs[t], gates)
                by_re += before.T @ gates
                by_state, by_cell = gates @ w["re" + way].T, by_cell * keep
            found |= {"in" + way: by_in, "re" + way: by_re}
        return found


def fit_spans(texts: list[str], spans: list[list[tuple[str, int, int]]], steps: int = 300, seed: int = 5) -> SpanModel:
    """Train on texts and their labelled spans; each text is cut after one window."""
    random = np.random.default_rng(seed)
    draw = lambda *shape: random.normal(0, 0.3, shape).astype(np.float32)
    weights = {"tag": draw(2 * HIDDEN, TAGS), "tag0": np.zeros(TAGS, np.float32), "move": np.zeros((TAGS, TAGS), np.float32)}
    for way in "fb":
        weights |= {"in" + way: draw(CLASSES, 4 * HIDDEN), "re" + way: draw(HIDDEN, 4 * HIDDEN)}
    signs, tags = np.full((WINDOW, len(texts)), FILL, np.uint8), np.zeros((WINDOW, len(texts)), np.int64)
    for i, (text, own) in enumerate(zip(texts, spans)):
        classes = character_classes(text[:WINDOW])
        signs[:len(classes), i] = classes
        for kind, start, end in own:
            tags[start:end, i] = KINDS.index(kind) + 1
    model = SpanModel(weights)
    mean, square = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    for step in range(1, steps + 1):
        some = random.choice(len(texts), min(64, len(texts)), replace=False)
        slopes = model.slopes(signs[:, some], tags[:, some])
        size = max(1.0, float(np.sqrt(sum((s ** 2).sum() for s in slopes.values()))) / 5)
        for k, slope in slopes.items():
            mean[k] = 0.9 * mean[k] + 0.1 * slope / size
            square[k] = 0.99 * square[k] + 0.01 * (slope / size) ** 2
            weights[k] -= 0.02 * (1 - step / (steps + 1)) * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)
    return model


def labelled_texts(n: int = 3000, seed: int = 3) -> tuple[list[str], list[list[tuple[str, int, int]]]]:
    """Texts made up for training, with their spans: personal data in usual and unusual spellings, and look-alikes."""
    random = np.random.default_rng(seed)
    digits = lambda k: "".join(map(str, random.integers(0, 10, k)))
    letters = lambda k: "".join(map(chr, random.integers(97, 123, k)))
    pick = lambda *options: options[random.integers(len(options))]

    def word() -> str:
        own = letters(random.integers(1, 12))
        return pick(own, own, own, own.title(), own.upper()) + pick("", "", "", ".", ",", "!!", "###")

    def item() -> tuple[str | None, str]:
        kind = pick(*KINDS, None)
        if kind == "email":
            name = pick(letters(5), f"{letters(4)}.{digits(2)}", f"{letters(3)}_{letters(4)}")
            return kind, f"{name}{pick('@', '@', '@', ' @ ')}{letters(6)}{pick('', digits(1))}.{pick('com', 'org', 'example.net')}"
        if kind == "ip":
            return kind, pick(".", ".", ".", " . ").join(str(random.integers(0, 256)) for _ in range(4))
        if kind == "card":
            number = digits(15)
            number += next(d for d in "0123456789" if luhn(number + d))
            return kind, pick("", "", " ", "-").join(number[i:i + 4] for i in range(0, 16, 4))
        if kind == "phone":
            return kind, pick("+1 ", "+44 ", "", "") + pick(f"({digits(3)}) {digits(3)}-{digits(4)}", f"{digits(3)}-{digits(3)}-{digits(4)}")
        return None, pick(digits(random.integers(1, 6)), f"{digits(1)}.{digits(1)}", f"{digits(4)}-{digits(2)}-{digits(2)}",
                          f"{digits(2)}:{digits(2)}", f"v{digits(1)}.{digits(2)}.{digits(1)}", f"{pick('978-', '979-', '')}{digits(1)}-{digits(4)}-{digits(4)}-{digits(1)}", letters(3) + digits(8) + letters(4) + digits(9))

    texts, spans = [], []
    for _ in range(n):
        text, own = "", []
        while len(text) < WINDOW:
            if random.random() < 0.2:
                kind, part = item()
                if kind and len(text) + len(part) <= WINDOW:
                    own.append((kind, len(text), len(text) + len(part)))
                elif kind:
                    break
                text += part + pick(" ", " ", ". ", ", ")
            else:
                text += word() + pick(" ", " ", " ", "\n")
        texts.append(text)
        spans.append(own)
    return texts, spans


def _last_window(text: str) -> int:
    return max(0, -(-(len(text) - WINDOW) // STEP))


def _windows(text: str) -> set[int]:
    """Numbers of the windows that hold a digit or an at sign."""
    last, numbers = _last_window(text), set()
    for match in HINT.finditer(text):
        at = match.start()
        numbers.update(range(max(0, -(-(at - WINDOW + 1) // STEP)), min(at // STEP, last) + 1))
    return numbers


def _decided(text: str, number: int) -> tuple[int, int]:
    """The places in a window that it decides about; the first one starts with the text, the last one ends with it."""
    margin = (WINDOW - STEP) // 2
    start = STEP * number
    return margin if number else 0, WINDOW - margin if number < _last_window(text) else len(text) - start


def model_spans(texts: list[str], model: SpanModel) -> list[list[tuple[str, int, int]]]:
    """Spans that the model finds in whole texts, reconciled over all windows.

    Only spans with a digit or an at sign can count, so reading starts with the
    windows that hold one. Where a span reaches the edge of what a window
    decides about, the window beyond is read too, and so on to the span's end.
    The result is the same as if all windows were read.
    """
    tags_of: list[dict[int, np.ndarray]] = [{} for _ in texts]
    places = [(i, number) for i, text in enumerate(texts) for number in sorted(_windows(text))]
    while places:
        beyond = set()
        for at in range(0, len(places), SOME):
            some = places[at:at + SOME]
            signs = np.full((WINDOW, len(some)), FILL, np.uint8)
            for column, (i, number) in enumerate(some):
                classes = character_classes(texts[i][STEP * number:STEP * number + WINDOW])
                signs[:len(classes), column] = classes
            for (i, number), tags in zip(some, model.decode(signs).T):
                low, high = _decided(texts[i], number)
                tags_of[i][number] = tags[low:high]
                if number and tags[low]:
                    beyond.add((i, number - 1))
                if number < _last_window(texts[i]) and tags[high - 1]:
                    beyond.add((i, number + 1))
        places = sorted((i, number) for i, number in beyond if number not in tags_of[i])
    return [_joined(text, windows) if windows else [] for text, windows in zip(texts, tags_of)]


def _joined(text: str, windows: dict[int, np.ndarray]) -> list[tuple[str, int, int]]:
    """Spans of one text from what its windows decided."""
    runs: list[list[int]] = []
    for number, tags in sorted(windows.items()):
        start = STEP * number + _decided(text, number)[0]
        for place in np.flatnonzero(tags):
            where, tag = int(start + place), int(tags[place])
            if runs and runs[-1][2] == where and runs[-1][0] == tag:
                runs[-1][2] += 1
            else:
                runs.append([tag, where, where + 1])
    found = []
    for tag, start, end in runs:
        own = text[start:end]
        start, end = start + len(own) - len(own.lstrip(" .,\n")), end - len(own) + len(own.rstrip(" .,\n"))
        if _plausible(KINDS[tag - 1], text[start:end], text[max(0, start - 2):start], text[end:end + 2]):
            found.append((KINDS[tag - 1], start, end))
    return found


def _plausible(kind: str, found: str, before: str, after: str) -> bool:
    """Whether a span passes the checks of its kind once white space is left out, and is no part of something longer."""
    if before[-1:].isalnum() or after[:1].isalnum():
        return False
    if kind == "email":
        return PATTERNS["email"].fullmatch("".join(found.split())) is not None
    if _GOES_ON[0].search(before) or _GOES_ON[1].match(after):
        return False
    return (kind != "ip" or PATTERNS["ip"].fullmatch("".join(found.split())) is not None) and _valid(kind, "".join(found.split()))


def all_spans(texts: list[str | None], model: SpanModel) -> list[tuple[list, list]]:
    """For each text, the spans of the patterns, and those with the model's added where they overlap none."""
    texts = [t or "" for t in texts]
    out = []
    for text, more in zip(texts, model_spans(texts, model)):
        base = pattern_spans(text)
        free = more
        if base and more:
            taken = bytearray(len(text))
            for _, start, end in base:
                taken[start:end] = b"\1" * (end - start)
            free = [s for s in more if not any(taken[s[1]:s[2]])]
        out.append((base, sorted(base + free, key=lambda s: (KINDS.index(s[0]), s[1]))))
    return out


@functools.cache
def default_model() -> SpanModel:
    return fit_spans(*labelled_texts())


def find(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """``doc_id`` and its personal data: ``base``, found by the patterns, and ``spans``, with what the model adds.

    Both are arrays of (kind, start, end) in code points, end exclusive, sorted
    by kind as in ``KINDS`` and by start. Needs ``doc_id`` and ``text``; other
    columns are ignored. Null and empty texts have no spans. Repeated rows and
    rows without a ``doc_id`` are read like any others.
    """
    model = model or default_model()
    span = "array<struct<kind:string,start:int,end:int>>"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        named = lambda spans: [dict(zip(("kind", "start", "end"), s)) for s in spans]
        for batch in batches:
            found = all_spans(list(batch["text"]), model)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "base": [named(b) for b, _ in found], "spans": [named(s) for _, s in found]})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, f"doc_id long, base {span}, spans {span}")


def masked(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """The documents with each piece of personal data replaced by its kind in angle brackets.

    All columns stay; where there is a column ``n_chars``, it follows the new
    text. Null texts stay null.
    """
    model = model or default_model()

    @F.pandas_udf("string")
    def mask(text: pd.Series) -> pd.Series:
        out = []
        for own, (_, spans) in zip(text, all_spans(list(text), model)):
            parts, at = [], 0
            for kind, start, end in sorted(spans, key=lambda s: s[1:]):
                if start >= at:
                    parts += [own[at:start], f"<{kind}>"]
                at = max(at, end)
            out.append("".join([*parts, own[at:]]) if parts else own)
        return pd.Series(out, dtype=object)

    changed = docs.withColumn("text", mask("text"))
    return changed.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else changed
