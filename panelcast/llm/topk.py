"""Exact top-k search by inner product, term at a time.

Vectors are cut into blocks.  Each pair of a query block and a candidate
block is one row of work: the candidates' components are laid out as one
posting list per dimension, every query scatters its weighted postings into a
dense score array, and the k best of the block are kept.  A last step merges
the blocks' winners.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.common import saved

SCALE = 1024
QUERY_BLOCK = 1024
BLOCK_SCHEMA = "block long, ids binary, lengths binary, weights binary"


def integer_weights(vector: Column, scale: int = SCALE) -> Column:
    """``floor(scale * x)`` of every component, with x taken as a double."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def usable(vector: Column) -> Column:
    """Whether a vector is present and all its components are finite numbers."""
    finite = F.forall(
        vector,
        lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")),
    )
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per Arrow batch of (id, weights): ids, vector lengths and all weights as bytes."""
    partition = TaskContext.get().partitionId()
    for number, batch in enumerate(batches):
        if not batch.num_rows:
            continue
        ids = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8")
        lists = batch.column(1)
        lengths = np.diff(lists.offsets.to_numpy()).astype("<i8")
        weights = lists.flatten().to_numpy(zero_copy_only=False).astype("<i8")
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([(partition << 32) + number], pa.int64()),
                pa.array([ids.tobytes()], pa.binary()),
                pa.array([lengths.tobytes()], pa.binary()),
                pa.array([weights.tobytes()], pa.binary()),
            ],
            names=["block", "ids", "lengths", "weights"],
        )


def unpack(ids: bytes, lengths: bytes, weights: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids, and each non-zero component as (row, dimension, weight)."""
    keys, sizes = np.frombuffer(ids, "<i8"), np.frombuffer(lengths, "<i8")
    values = np.frombuffer(weights, "<i8")
    rows = np.repeat(np.arange(len(sizes)), sizes)
    dims = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    there = values != 0
    return keys, rows[there], dims[there], values[there]


def postings(rows: np.ndarray, dims: np.ndarray, values: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Per dimension, the candidates that have it and their weights."""
    order = np.argsort(dims, kind="stable")
    terms, starts = np.unique(dims[order], return_index=True)
    return {
        int(term): (rows[part], values[part])
        for term, part in zip(terms, np.split(order, starts[1:]), strict=True)
    }


def best_in_block(scores: np.ndarray, ids: np.ndarray, own: int, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the smaller id, without the query's own row."""
    others = np.flatnonzero(ids != own)
    if len(others) > k:
        floor = np.partition(scores[others], len(others) - k)[len(others) - k]
        above, level = others[scores[others] > floor], others[scores[others] == floor]
        need = k - len(above)
        if len(level) > need:
            level = level[np.argpartition(ids[level], need - 1)[:need]]
        others = np.concatenate([above, level])
    return others


def exact_top_k(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The k highest-scoring other vectors of every query, over all vectors.

    ``vectors`` holds an integer id and an array of numbers; further columns
    are ignored.  ``is_query`` marks the rows to search for.  Scores are inner
    products of the integer weights; vectors of different lengths meet in
    their common dimensions.  NULL vectors, vectors with a NULL or non-finite
    component and rows without an id take no part.  An id that occurs
    repeatedly counts once, with its smallest vector.  An empty table gives an
    empty result, an empty vector scores 0 everywhere.

    Returns ``query_id, rank, vec_id, score`` with ranks from 1.
    """
    rows = (
        vectors.where(F.col(id_col).isNotNull() & usable(F.col(vector_col)))
        .groupBy(F.col(id_col).cast("long").alias("id"), is_query.alias("is_query"))
        .agg(F.min(integer_weights(F.col(vector_col))).alias("weights"))
    )
    queries = rows.where("is_query").select("id", "weights")
    n_blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    query_blocks = saved(queries.repartition(n_blocks).mapInArrow(pack_blocks, BLOCK_SCHEMA), "query-blocks")
    candidates = saved(rows.select("id", "weights").mapInArrow(pack_blocks, BLOCK_SCHEMA), "vector-blocks")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                ids, *components = unpack(pair["ids"], pair["lengths"], pair["weights"])
                lists = postings(*components)
                query_ids, q_rows, q_dims, q_values = unpack(pair["q_ids"], pair["q_lengths"], pair["q_weights"])
                bounds = np.searchsorted(q_rows, np.arange(len(query_ids) + 1))
                found = []
                for row, query in enumerate(query_ids):
                    scores = np.zeros(len(ids), np.int64)
                    terms = slice(bounds[row], bounds[row + 1])
                    for term, weight in zip(q_dims[terms].tolist(), q_values[terms], strict=True):
                        if term in lists:
                            where, values = lists[term]
                            if len(where) == len(ids):  # every candidate has this dimension
                                scores += weight * values
                            else:
                                scores[where] += weight * values
                    best = best_in_block(scores, ids, query, k)
                    found.append((np.full(len(best), query), ids[best], scores[best]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(column)) for column in zip(*found, strict=True)],
                    names=["query_id", "vec_id", "score"],
                )

    # pairs of blocks, not of rows: a block holds thousands of vectors
    pairs = candidates.crossJoin(
        query_blocks.select(
            F.col("block").alias("q_block"),
            F.col("ids").alias("q_ids"),
            F.col("lengths").alias("q_lengths"),
            F.col("weights").alias("q_weights"),
        )
    )
    winners = pairs.drop("block", "q_block").mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        winners.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
