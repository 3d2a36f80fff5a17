"""Exact nearest vectors by inner product, with bounds from segment statistics.

A vector is cut into segments. From the mean and the deviation of each segment
follows a lower bound of the distance between two vectors, and so an upper
bound of their inner product. Bounds over few long segments sort out most
candidates of a query, bounds over more and shorter ones sort out others, and
only what is left is compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Queries that one pass over the candidates answers.
BLOCK_QUERIES = 8192
#: Queries and candidates compared at once in a task.
SOME_QUERIES, SOME_ROWS = 128, 1024


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Mean and deviation of each segment, both times the root of its length.

    The inner product of two such rows is at least that of the vectors.
    """
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    means = np.stack([p.mean(axis=1) * math.sqrt(p.shape[1]) for p in parts], axis=1)
    spreads = np.stack([p.std(axis=1) * math.sqrt(p.shape[1]) for p in parts], axis=1)
    return np.concatenate([means, spreads], axis=1)


def _best(query: np.ndarray, vec: np.ndarray, score: np.ndarray, top: int) -> np.ndarray:
    """Positions of the ``top`` highest scores of each query, ties to the smaller ``vec``."""
    order = np.lexsort((vec, -score, query))
    own = query[order]
    first = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))
    rank = np.arange(len(own)) - np.repeat(first, np.diff(np.append(first, len(own))))
    return order[rank < top]


def _searcher(ids: np.ndarray, queries: np.ndarray, top: int, levels: tuple[int, ...], scale: int):
    """A function that keeps the ``top`` best rows of its task for each query."""
    statistics = [segment_statistics(queries, s) for s in levels]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        floor = np.full(len(ids), -np.inf)
        kept = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        for batch in batches:
            batch = batch[batch["size"] == queries.shape[1]]
            for at in range(0, len(batch), SOME_ROWS):
                rows = batch.iloc[at:at + SOME_ROWS]
                vec = rows["vec_id"].to_numpy(np.int64)
                vectors = np.floor(np.stack(rows["vector"].to_list()).astype(float) * scale)
                own = [segment_statistics(vectors, s) for s in levels]
                for low in range(0, len(ids), SOME_QUERIES):
                    some = slice(low, low + SOME_QUERIES)
                    least = floor[some, None] * (1 - 1e-12) - 1e-6
                    near = statistics[0][some] @ own[0].T >= least
                    query, row = np.nonzero(near & (ids[some, None] != vec[None, :]))
                    for mine, theirs in zip(statistics[1:], own[1:]):
                        bound = np.einsum("ij,ij->i", mine[some][query], theirs[row])
                        left = bound >= least[query, 0]
                        query, row = query[left], row[left]
                    score = np.einsum("ij,ij->i", queries[some][query], vectors[row])
                    left = score >= floor[some][query]
                    found = (query[left] + low, vec[row[left]], score[left])
                    inside = (kept[0] >= low) & (kept[0] < low + SOME_QUERIES)
                    pool = [np.concatenate([k[inside], f]) for k, f in zip(kept, found)]
                    best = _best(*pool, top)
                    kept = tuple(np.concatenate([k[~inside], p[best]]) for k, p in zip(kept, pool))
                    count = np.bincount(pool[0][best], minlength=len(ids))
                    worst = np.full(len(ids), np.inf)
                    np.minimum.at(worst, pool[0][best], pool[2][best])
                    full = count >= top
                    floor[full] = worst[full]
        yield pd.DataFrame({"query_id": ids[kept[0]], "vec_id": kept[1], "score": kept[2].astype(np.int64)})

    return run


def nearest(vectors: DataFrame, is_query: str, top: int = 5, scale: int = 256,
            levels: tuple[int, ...] = (4, 16)) -> DataFrame:
    """The ``top`` rows with the highest inner product for each query.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.
    ``is_query`` is a SQL condition that picks the queries; all rows but the
    query's own are candidates. Components are multiplied by ``scale`` and
    rounded down, so scores are whole numbers. ``levels`` are the numbers of
    segments, coarse to fine. Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``; ties go to the smaller ``vec_id``.

    Rows without a ``vec_id``, with a null or empty vector, or with a component
    that is null or not finite take no part; vectors of different lengths are
    not compared. A repeated ``vec_id`` is one query for each different vector.
    Queries are read in blocks of a fixed size, each with one pass over all rows.
    """
    rows = (vectors.where("vec_id is not null and size(embedding) > 0")
            .where("forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
            .select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector"), F.size("embedding").alias("size")))
    queries = rows.where(is_query)
    sizes = [(r["size"], r["count"]) for r in queries.groupBy("size").count().collect()]
    schema = "query_id long, vec_id long, score long"
    found = vectors.sparkSession.createDataFrame([], schema)
    for size, count in sorted(sizes):
        blocks = math.ceil(count / BLOCK_QUERIES)
        for block in range(blocks):
            own = queries.where((F.col("size") == size) & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)).toPandas()
            if len(own):
                search = _searcher(own["vec_id"].to_numpy(np.int64),
                                   np.floor(np.stack(own["vector"].to_list()).astype(float) * scale), top, levels, scale)
                found = found.union(rows.mapInPandas(search, schema))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))
