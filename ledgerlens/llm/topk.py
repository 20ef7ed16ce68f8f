"""Exact top-k search by integer inner product, with MaxScore pruning.

Vectors are lists of terms (dimensions) with integer weights.  Query and
candidate vectors meet in blocks.  Within a block each query's terms are ordered
by the most they can add to any score there.  The terms whose bounds together
stay below the query's k-th best score so far cannot bring a new hit on their
own; they are non-essential.  All candidates are scored on the essential terms,
and only those that can still compete are scored on the others.  The blocks'
lists are merged per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of a block of queries, and of a block of candidates.
QUERY_BLOCK, CANDIDATE_BLOCK = 2048, 16384
#: Candidates that are scored at a time, between updates of the k-th best scores.
_STEP = 2048


def quantized(vector: Column, scale: int = 64) -> Column:
    """``floor(scale * x)`` of every component, taken in double precision."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def usable(vector: Column) -> Column:
    """Whether the vector is there and all its components are finite numbers."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(fine, F.lit(False))


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(rows), width), dtype=np.float64)
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def block_top_k(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best ``k`` candidates of each query in one block: query rows, candidate ids and scores.

    Ties go to the smaller id, and a query is no candidate of its own.
    Scores are exact as long as they stay below 2**53.
    """
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    kind = np.float32 if np.abs(queries).sum(axis=1).max(initial=0) * np.abs(vectors).max(initial=0) < 2**24 else np.float64
    queries, vectors = queries.astype(kind), vectors.astype(kind)
    # The most that each term can add: its query weight times the largest or smallest weight among the candidates.
    bounds = np.maximum(queries * vectors.max(axis=0), queries * vectors.min(axis=0)) if len(vectors) else queries
    terms = np.argsort(-np.median(np.abs(bounds), axis=0), kind="stable")  # one order for the block, so that a matrix product scores it
    queries, vectors, bounds = queries[:, terms], vectors[:, terms], bounds[:, terms]
    rest = np.concatenate((np.cumsum(bounds[:, ::-1], axis=1)[:, ::-1], np.zeros((len(queries), 1), kind)), axis=1)
    best = np.full((len(queries), k), -np.inf)
    best_ids = np.full((len(queries), k), -1, dtype=np.int64)
    for first in range(0, len(vectors), _STEP):
        some, some_ids = vectors[first : first + _STEP], ids[first : first + _STEP]
        floor = best[:, -1]
        # Essential terms: up to where the others' bounds no longer reach most queries' k-th best score.
        split = int(np.quantile((rest >= floor[:, None]).sum(axis=1), 0.9)) if np.isfinite(floor).all() else queries.shape[1]
        split = min(queries.shape[1], max(split, 1))
        scores = queries[:, :split] @ some[:, :split].T
        row, col = np.nonzero(scores > (floor - rest[:, split]).astype(kind)[:, None])
        full = scores[row, col].astype(np.float64)
        if split < queries.shape[1] and len(row):
            full += np.einsum("ij,ij->i", queries[row, split:], some[col, split:], dtype=np.float64)
        keep = (full > floor[row]) & (query_ids[row] != some_ids[col])
        row, col, full = row[keep], col[keep], full[keep]
        if not len(row):
            continue
        touched = np.unique(row)
        all_rows = np.concatenate((np.repeat(touched, k), row))
        all_scores = np.concatenate((best[touched].ravel(), full))
        all_ids = np.concatenate((best_ids[touched].ravel(), some_ids[col]))
        by = np.lexsort((all_ids, -all_scores, all_rows))
        all_rows, all_scores, all_ids = all_rows[by], all_scores[by], all_ids[by]
        starts = np.searchsorted(all_rows, touched)
        top = starts[:, None] + np.arange(k)
        best[touched], best_ids[touched] = all_scores[top], all_ids[top]
    row, col = np.nonzero(np.isfinite(best))
    return row, best_ids[row, col], best[row, col].astype(np.int64)


def top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: each query's ``k`` best other vectors.

    ``vectors`` has ``vec_id`` and ``terms``, an array of whole numbers; shorter
    arrays count as if filled with zeros.  Of rows that share an id, the one with
    the smallest array counts.  Ties go to the smaller id.
    """
    rows = vectors.where(F.col("vec_id").isNotNull()).groupBy("vec_id").agg(F.min("terms").alias("terms"), F.max(is_query).alias("is_query"))
    n, queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
    query_blocks, blocks = -(-queries // QUERY_BLOCK), -(-n // CANDIDATE_BLOCK)
    dealt = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(max(1, count)))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(max(1, count) - 1)))
    asked = rows.where("is_query").select("vec_id", "terms", dealt(query_blocks).cast("int").alias("q"), every(blocks).alias("c"))
    found = rows.select("vec_id", "terms", dealt(blocks).cast("int").alias("c"), every(query_blocks).alias("q"))

    def search(asked: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        width = max([0, *map(len, asked["terms"]), *map(len, found["terms"])])
        ids = asked["vec_id"].to_numpy(dtype=np.int64)
        row, vec_id, score = block_top_k(_matrix(asked["terms"], width), ids, _matrix(found["terms"], width), found["vec_id"].to_numpy(dtype=np.int64), k)
        return pd.DataFrame({"query_id": ids[row], "vec_id": vec_id, "score": score})

    shards = asked.groupBy("q", "c").cogroup(found.groupBy("q", "c")).applyInPandas(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return shards.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(embeddings: DataFrame, k: int = 20, query_every: int = 20) -> DataFrame:
    """Nearest other embeddings of every ``query_every``-th id, over all usable rows."""
    vectors = embeddings.where(usable(F.col("embedding"))).select("vec_id", quantized(F.col("embedding")).alias("terms"))
    return top_k(vectors, F.col("vec_id") % query_every == 0, k)
