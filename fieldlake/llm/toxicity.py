"""Toxicity grades by cumulative-link ordinal regression.

A document's features are the marked words in it: words, and beginnings of
words, that labelled toxic documents use far more often than others. All
severity thresholds share one weight for each feature; the model gives the
chance of passing each threshold, and their sum is the expected severity.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Marks that a toxic document must have for the second and the third grade.
GRADE_MARKS = (3, 8)
#: A mark is in so many toxic documents of the sample, and so many times as common there as in clean ones.
MARK_ROWS, MARK_RATIO = 6, 30.0
#: Characters of a word's beginning that count as a feature of their own.
BEGINNING = 5
#: The feature that counts all marks together, so that rare ones weigh something too.
ANY = "*"
_WORD = re.compile(r"[^\W\d_]+")


def features(text: str | None) -> Counter:
    """How often each word occurs, and each beginning (marked by ``~``) of a longer word."""
    words = Counter(_WORD.findall((text or "").lower()))
    found = Counter(words)
    for word, n in words.items():
        if len(word) > BEGINNING:
            found["~" + word[:BEGINNING]] += n
    return found


@dataclass
class SeverityModel:
    """Shared feature weights and rising thresholds of the severity grades."""

    weights: dict[str, float]
    thresholds: np.ndarray

    def grades(self, text: str | None) -> np.ndarray:
        """Chance of each threshold being passed."""
        score, marks = 0.0, 0
        for name, n in features(text).items():
            weight = self.weights.get(name)
            if weight is not None:
                score += weight * np.log1p(n)
                marks += n
        score += self.weights.get(ANY, 0.0) * np.log1p(marks)
        return 1 / (1 + np.exp(np.clip(self.thresholds - score, -60, 60)))


def marked_features(rows: list[tuple[bool, set[str]]], least: int = MARK_ROWS, ratio: float = MARK_RATIO) -> list[str]:
    """Features in at least ``least`` toxic rows and, by share, ``ratio`` times as common there as in clean ones."""
    toxic, clean = Counter(), Counter()
    for is_toxic, names in rows:
        (toxic if is_toxic else clean).update(names)
    n_toxic = max(1, sum(t for t, _ in rows))
    n_clean = max(1, len(rows) - n_toxic)
    return sorted(f for f, n in toxic.items() if n >= least and n / n_toxic >= ratio * (clean[f] + 0.5) / n_clean)


def fit_severity(rows: list[tuple[bool, dict[str, int]]], odds: float = 1.0,
                 steps: int = 400, penalty: float = 1e-4) -> SeverityModel:
    """Fit the model on (toxic or not, feature counts).

    Labels only tell toxic documents from clean ones. A toxic one is of grade 1,
    and of a higher grade where its marks reach ``GRADE_MARKS``. With no toxic
    row, or no clean one, the model calls nothing toxic. ``odds`` tells how much
    rarer toxic documents are than in the rows.
    """
    names = marked_features([(t, set(f)) for t, f in rows])
    if not names or all(t for t, _ in rows):
        return SeverityModel({}, np.array([6.0, 7.0, 8.0]))
    index = {f: i for i, f in enumerate(names)}
    cells = [(r, index[f], n) for r, (_, found) in enumerate(rows) for f, n in found.items() if f in index]
    row, column, count = (np.array(c) for c in zip(*cells))
    marks = np.bincount(row, count, minlength=len(rows))
    names.append(ANY)
    row, column = np.append(row, np.arange(len(rows))), np.append(column, np.full(len(rows), len(names) - 1))
    value = np.log1p(np.append(count, marks))
    toxic = np.array([t for t, _ in rows])
    grade = toxic * (1 + sum((marks >= m).astype(int) for m in GRADE_MARKS))
    passed = grade[:, None] > np.arange(len(GRADE_MARKS) + 1)[None, :]

    # Thresholds are a first value and positive steps, so that they stay in order.
    theta = np.concatenate([np.zeros(len(names)), [2.0], np.zeros(len(GRADE_MARKS))])
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        weights, gaps = theta[:len(names)], np.exp(theta[len(names) + 1:])
        limits = theta[len(names)] + np.concatenate([[0], np.cumsum(gaps)])
        score = np.bincount(row, weights[column] * value, minlength=len(rows))
        error = 1 / (1 + np.exp(np.clip(limits[None, :] - score[:, None], -60, 60))) - passed
        slope = np.bincount(column, error.sum(axis=1)[row] * value, minlength=len(names)) / len(rows) + penalty * weights
        by_limit = -error.mean(axis=0)
        gradient = np.concatenate([slope, [by_limit.sum()], gaps * np.cumsum(by_limit[::-1])[::-1][1:]])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        theta = theta - 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    limits = theta[len(names)] + np.concatenate([[0], np.cumsum(np.exp(theta[len(names) + 1:]))])
    return SeverityModel(dict(zip(names, theta[:len(names)].tolist())), limits + np.log(odds))


def fit_on_labels(docs: DataFrame, labels: DataFrame, per_class: int) -> SeverityModel:
    """Fit on at most ``per_class`` toxic and as many clean labelled documents, the same ones each time."""
    known = labels.where("doc_id is not null and toxic is not null").select(
        F.col("doc_id").cast("long"), (F.col("toxic") > 0).alias("is_toxic"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = [known.where(F.col("is_toxic") == kind).orderBy(*order).limit(per_class) for kind in (True, False)]

    sample = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")

    def names(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for is_toxic, text in zip(batch["is_toxic"], batch["text"]):
                if found := features(text):
                    yield pd.DataFrame({"name": list(found), "is_toxic": is_toxic})

    total = {r["is_toxic"]: r["count"] for r in known.groupBy("is_toxic").count().collect()}
    size = {kind: max(1, min(total.get(kind, 0), per_class)) for kind in (True, False)}
    # Only features that can be marks go to the driver, not all words of the sample.
    likely = {r["name"] for r in sample.mapInPandas(names, "name string, is_toxic boolean").groupBy("name").agg(
        F.count_if("is_toxic").alias("toxic"), F.count_if(~F.col("is_toxic")).alias("clean"))
        .where(F.col("toxic") >= MARK_ROWS)
        .where(F.col("toxic") / size[True] >= 0.9 * MARK_RATIO * (F.col("clean") + 0.5) / size[False]).select("name").collect()}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [{f: n for f, n in features(t).items() if f in likely} for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "is_toxic": batch["is_toxic"], "names": [list(r) for r in rows],
                                "counts": [list(r.values()) for r in rows]})

    rows = sample.mapInPandas(count, "doc_id long, is_toxic boolean, names array<string>, counts array<int>").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["is_toxic"], r["names"]))
    odds = 1.0
    if len(total) == 2:  # one class may be sampled more thinly than the other
        odds = (total[False] / min(total[False], per_class)) / (total[True] / min(total[True], per_class))
    return fit_severity([(r["is_toxic"], dict(zip(r["names"], r["counts"]))) for r in rows], odds)


def severity(docs: DataFrame, labels: DataFrame, per_class: int = 3000) -> DataFrame:
    """``doc_id``, expected ``severity`` (0 to 3), chance ``toxic_score`` of any toxicity, and ``toxic``, for each document.

    Needs ``doc_id`` and ``text`` in ``docs``, ``doc_id`` and ``toxic`` in
    ``labels``; other columns are ignored. The model is fitted on a sample of
    labelled documents, at most ``per_class`` toxic and as many clean ones;
    every row is scored over its whole text. Null and empty texts have no marks
    and are clean. Repeated rows are scored each time. Without labels, nothing
    is called toxic.
    """
    model = fit_on_labels(docs, labels, per_class)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            grades = np.array([model.grades(t) for t in batch["text"]]).reshape(len(batch), -1)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "severity": grades.sum(axis=1), "toxic_score": grades[:, 0],
                                "toxic": grades[:, 0] >= 0.5})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        score, "doc_id long, severity double, toxic_score double, toxic boolean")


def without_toxic(docs: DataFrame, labelled: DataFrame, labels: DataFrame, per_class: int = 3000) -> DataFrame:
    """The rows of ``docs`` that the model doesn't call toxic, with all their columns.

    ``labelled`` holds the texts of the labelled documents, which may be gone from ``docs``.
    """
    model = fit_on_labels(labelled, labels, per_class)

    @F.pandas_udf("boolean")
    def clean(text: pd.Series) -> pd.Series:
        return pd.Series([bool(model.grades(t)[0] < 0.5) for t in text])

    return docs.where(clean("text"))
