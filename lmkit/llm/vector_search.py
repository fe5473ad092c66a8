"""Exact top-k search by inner product, one term at a time.

Vectors are quantised to integers. A block of candidates is held as postings:
for each term (component) the candidates' weights. The queries are a sparse
matrix whose rows scatter their weighted postings into a dense array of
scores; each block keeps its best k per query, and the kept rows are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lmkit.runtime import ship_package

CELLS = 4 << 20


def quantise(vector: Column, scale: int = 1024) -> Column:
    """``floor(scale * x)`` of every component; null unless all are finite."""
    values = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(values, lambda x: F.floor(x * scale)))


def _matrix(lists: pa.Array) -> np.ndarray:
    """Rows of integers, padded with zeros: a component that a vector lacks adds nothing."""
    sizes = np.diff(lists.offsets.to_numpy())
    matrix = np.zeros((len(lists), int(sizes.max(initial=0))), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return matrix


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id, in order."""
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))[:k]]


def _scorer(query_ids: np.ndarray, queries: np.ndarray, k: int):
    """``mapInArrow`` function: the k best candidates of each partition for each query."""
    terms = [(term, np.flatnonzero(queries[:, term])) for term in range(queries.shape[1])]

    def score(batches):
        kept = {}
        step = max(1, CELLS // max(1, len(query_ids)))
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                block = batch.slice(start, step)
                ids, candidates = block.column(0).to_numpy(), _matrix(block.column(1))
                scores = np.zeros((len(query_ids), len(ids)), np.int64)
                for term, rows in terms:
                    if term < candidates.shape[1] and len(rows):
                        postings = np.flatnonzero(candidates[:, term])
                        if len(postings) == len(ids) and len(rows) == len(query_ids):
                            scores += queries[:, term, None] * candidates[None, :, term]
                        else:
                            scores[np.ix_(rows, postings)] += queries[rows, term, None] * candidates[None, postings, term]
                for i, query in enumerate(query_ids):
                    others = np.flatnonzero(ids != query)
                    top = others[_best(scores[i, others], ids[others], k)]
                    old = kept.get(i, (ids[:0], scores[i, :0]))
                    both = np.concatenate([old[0], ids[top]]), np.concatenate([old[1], scores[i, top]])
                    best = _best(both[1], both[0], k)
                    kept[i] = both[0][best], both[1][best]
        for i, (ids, scores) in kept.items():
            yield pa.RecordBatch.from_pydict(
                {"query_id": np.full(len(ids), query_ids[i]), "vec_id": ids, "score": scores.astype(np.int64)}
            )

    return score


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, query_block: int = 4096) -> DataFrame:
    """The ``k`` best other vectors of every query vector, over all rows.

    ``vectors``: ``vec_id`` and ``vector``, an array of integers whose inner
    products fit a long. Queries are taken in blocks of ``query_block``, each
    broadcast to one scan of the candidates, so driver and tasks hold one
    block however many queries there are. Returns ``query_id``, ``rank`` (from
    1), ``vec_id``, ``score``; equal scores go to the smaller id. Rows with a
    null id or vector take no part; of rows that repeat an id, each is a
    candidate of its own and none a candidate of its own id; repeated queries
    are answered once. Shorter vectors count as padded with zeros.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "vector").dropna()
    queries = vectors.where(is_query).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    found, last = None, None
    while True:
        rest = queries if last is None else queries.where(F.col("vec_id") > last)
        block = rest.orderBy("vec_id").limit(query_block).toArrow().combine_chunks()
        if block.num_rows or found is None:
            ids = block.column("vec_id").to_numpy().astype(np.int64)
            matrix = _matrix(block.column("vector").combine_chunks()) if len(ids) else np.zeros((0, 0), np.int64)
            part = vectors.mapInArrow(_scorer(ids, matrix, k), "query_id long, vec_id long, score long")
            found = part if found is None else found.union(part)
        if block.num_rows < query_block:
            break
        last = int(ids[-1])
    ordered = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("cost"), "vec_id"))), 1, k)
    return (
        found.groupBy("query_id")
        .agg(ordered.alias("best"))
        .select("query_id", F.posexplode("best").alias("position", "hit"))
        .select(
            "query_id",
            (F.col("position") + 1).cast("int").alias("rank"),
            F.col("hit.vec_id").alias("vec_id"),
            (-F.col("hit.cost")).alias("score"),
        )
    )
