"""Quality scores by attention-based multiple-instance learning.

Only whole documents are labelled, yet a few bad passages may spoil one. Each
passage is encoded from measures of its text; a gated attention, learned from
the document labels, weighs the passages; the weighted sum of their codes gives
the document's score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words in a passage.
PASSAGE_WORDS = 128
MEASURES = 12
#: Sizes of a passage's code and of the attention's hidden layer.
CODE, GATE = 12, 8
_LETTERS, _UPPER, _MARKS, _ENDS = (re.compile(p) for p in (r"[^\W\d_]", r"[A-ZÀ-ÖØ-Þ]", r"[^\w\s.,]", r"[.!?]\s"))


def measures(text: str | None) -> np.ndarray:
    """A row of ``MEASURES`` numbers for each passage; a text without words has one passage of zeros."""
    words = (text or "").split()
    rows = []
    for at in range(0, len(words), PASSAGE_WORDS):
        own = words[at:at + PASSAGE_WORDS]
        n = len(own)
        passage = " ".join(own)
        size = len(passage)
        letters = max(1, len(_LETTERS.findall(passage)))
        short = sum(len(w) <= 3 for w in own)
        rows.append((
            len(set(own)) / n,
            sum(a == b for a, b in zip(own, own[1:])) / n,
            letters / size,
            len(_UPPER.findall(passage)) / letters,
            len(_MARKS.findall(passage)) / size * 4,
            sum(w.isupper() for w in own) / n,
            own.count("|") / n * 2,
            short / n,
            min(2.0, letters / n / 8),
            (len(_ENDS.findall(passage)) + 1) / n * 4,
            sum(map(str.isdigit, passage)) / size * 4,
            n / PASSAGE_WORDS,
        ))
    return np.array(rows or [(0.0,) * MEASURES], np.float32)


@dataclass
class QualityModel:
    """Weights of the passage encoder, the attention and the final score."""

    center: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, passages: np.ndarray, owner: np.ndarray, n: int) -> dict[str, np.ndarray]:
        """Scores of ``n`` documents; ``owner`` says whose each passage is."""
        w, x = self.weights, (passages - self.center) / self.scale
        code = np.tanh(x @ w["encode"] + w["encode0"])
        seen, gate = np.tanh(code @ w["look"]), 1 / (1 + np.exp(-(code @ w["gate"])))
        force = np.exp(np.clip((seen * gate) @ w["attend"], -30, 30))
        share = force / np.bincount(owner, force, minlength=n)[owner]
        whole = np.stack([np.bincount(owner, share * code[:, i], minlength=n) for i in range(code.shape[1])], axis=1)
        score = 1 / (1 + np.exp(-np.clip(whole @ w["score"] + w["score0"], -60, 60)))
        return {"x": x, "code": code, "seen": seen, "gate": gate, "share": share, "whole": whole, "score": score}

    def scores(self, texts: list[str | None]) -> np.ndarray:
        own = [measures(t) for t in texts]
        if not own:
            return np.zeros(0)
        return self.forward(np.concatenate(own), np.repeat(np.arange(len(own)), [len(p) for p in own]), len(own))["score"]


def fit_quality(rows: list[tuple[bool, np.ndarray]], odds: float = 1.0, steps: int = 600, seed: int = 7) -> QualityModel:
    """Fit on (good or not, measures of the passages) with Adam.

    ``odds`` tells how much more common good documents are than in the rows.
    With rows of one kind only, every document gets that kind's score, and 0.5
    without any rows.
    """
    random = np.random.default_rng(seed)
    draw = lambda *shape: random.normal(0, shape[0] ** -0.5, shape)
    weights = {"encode": draw(MEASURES, CODE), "encode0": np.zeros(CODE), "look": draw(CODE, GATE), "gate": draw(CODE, GATE),
               "attend": draw(GATE), "score": draw(CODE), "score0": np.zeros(1)}
    good = np.array([g for g, _ in rows], float)
    if len(set(good.tolist())) < 2:
        weights["score"] *= 0
        weights["score0"] += 0 if not len(good) else 6 if good[0] else -6
        return QualityModel(np.zeros(MEASURES), np.ones(MEASURES), weights)
    passages = np.concatenate([p for _, p in rows])
    owner = np.repeat(np.arange(len(rows)), [len(p) for _, p in rows])
    model = QualityModel(passages.mean(axis=0), passages.std(axis=0) + 1e-3, weights)
    mean, square = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    for step in range(1, steps + 1):
        f = model.forward(passages, owner, len(rows))
        error = (f["score"] - good) / len(rows)
        by_whole = error[:, None] * weights["score"][None, :]
        pull = (by_whole[owner] * f["code"]).sum(axis=1)
        by_force = f["share"] * (pull - np.bincount(owner, f["share"] * pull, minlength=len(rows))[owner])
        by_seen = by_force[:, None] * weights["attend"] * f["gate"] * (1 - f["seen"] ** 2)
        by_gate = by_force[:, None] * weights["attend"] * f["seen"] * f["gate"] * (1 - f["gate"])
        by_code = f["share"][:, None] * by_whole[owner] + by_seen @ weights["look"].T + by_gate @ weights["gate"].T
        by_code *= 1 - f["code"] ** 2
        slopes = {"encode": f["x"].T @ by_code, "encode0": by_code.sum(axis=0), "look": f["code"].T @ by_seen,
                  "gate": f["code"].T @ by_gate, "attend": (f["seen"] * f["gate"]).T @ by_force,
                  "score": f["whole"].T @ error, "score0": np.array([error.sum()])}
        for k, slope in slopes.items():
            slope = slope + 1e-4 * weights[k]
            mean[k] = 0.9 * mean[k] + 0.1 * slope
            square[k] = 0.99 * square[k] + 0.01 * slope ** 2
            weights[k] -= 0.02 * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)
    weights["score0"] += np.log(odds)
    return model


def fit_on_labels(docs: DataFrame, labels: DataFrame, per_class: int) -> QualityModel:
    """Fit on at most ``per_class`` good and as many bad labelled documents, the same ones each time."""
    known = labels.where("doc_id is not null and quality is not null").select(
        F.col("doc_id").cast("long"), (F.col("quality") > 0).alias("is_good"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = [known.where(F.col("is_good") == kind).orderBy(*order).limit(per_class) for kind in (True, False)]

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "is_good": batch["is_good"],
                                "passages": [measures(t).tobytes() for t in batch["text"]]})

    rows = (docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
            .mapInPandas(measure, "doc_id long, is_good boolean, passages binary").collect())
    rows.sort(key=lambda r: (r["doc_id"], r["is_good"], bytes(r["passages"])))
    total = {r["is_good"]: r["count"] for r in known.groupBy("is_good").count().collect()}
    odds = 1.0
    if len(total) == 2:  # one class may be sampled more thinly than the other
        odds = (total[True] / min(total[True], per_class)) / (total[False] / min(total[False], per_class))
    return fit_quality([(r["is_good"], np.frombuffer(r["passages"], np.float32).reshape(-1, MEASURES)) for r in rows], odds)


def quality(docs: DataFrame, labels: DataFrame, per_class: int = 3000) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every document, from its whole text.

    Needs ``doc_id`` and ``text`` in ``docs``, ``doc_id`` and ``quality`` in
    ``labels``; other columns are ignored, so that no score depends on a
    document's source or language. The model is fitted on at most ``per_class``
    labelled documents of each kind. Null and empty texts are scored as one
    empty passage. Repeated rows are scored each time, rows without a
    ``doc_id`` too.
    """
    model = fit_on_labels(docs, labels, per_class)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": model.scores(list(batch["text"]))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(score, "doc_id long, score double")
