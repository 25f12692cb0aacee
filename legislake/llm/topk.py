"""Exact top-k search by inner product through distributed score histograms.

Vectors are packed into blocks once and stay where they are; every task scores blocks of queries against
its own vectors. A histogram of the scores, summed over all tasks, gives each query's kth score. A task
counts only what reaches its own k highest scores, as nothing below them can matter. A second pass keeps
what lies above the kth score, and of the ties only as many small ids as can count.

Components x count as floor(64 * x). Vectors that are null or hold null or non-finite
components take no part; vectors meet only those of their own length. A query skips rows
with its own id. With fewer than k candidates all are returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from legislake.session import scratch_path

QUERY_BLOCK = 2048
VECTOR_BLOCK = 4096
NONE = np.iinfo(np.int64).min


def finite(vector: Column) -> Column:
    """Whether an array column is present and all its components are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(vector.isNotNull() & ~bad, F.lit(False))


def _pack(batches: Iterator[pa.RecordBatch], block: int) -> Iterator[pa.RecordBatch]:
    """Blocks of vectors of one length: their integer components in the smallest type that holds them, and the other columns."""
    for batch in batches:
        lengths = batch["vector"].value_lengths().to_numpy()
        for size in np.unique(lengths):
            alike = batch.filter(pa.array(lengths == size))
            for at in range(0, alike.num_rows, block):
                part = alike.slice(at, block)
                parts = np.floor(64 * part["vector"].flatten().to_numpy().astype(np.float64))
                top = np.abs(parts).max(initial=0)
                kind = next((k for k in ("int8", "int16", "int32") if top <= np.iinfo(k).max), "float64")
                numbers = {name: [part[name].to_numpy().tobytes()] for name in ("vec_id", "edge", "above")}
                yield pa.record_batch({"dims": pa.array([size], pa.int32()), "kind": [kind], "parts": [parts.astype(kind).tobytes()], **numbers})


def _scores(queries: np.ndarray, query_ids: np.ndarray, others: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """All inner products; a query's own id scores less than any other. `query_ids` ascend."""
    top = float(np.abs(queries).max(initial=0)) * float(np.abs(others).max(initial=0)) * max(1, queries.shape[1])
    exact = np.float32 if top < 2**24 else np.float64 if top < 2**53 else np.int64
    scores = queries.astype(exact) @ others.astype(exact).T
    at = np.minimum(np.searchsorted(query_ids, ids), len(query_ids) - 1)
    own = np.flatnonzero(query_ids[at] == ids)
    scores[at[own], own] = NONE
    return scores


def _raise(best: np.ndarray, row: np.ndarray, value: np.ndarray) -> None:
    """Merge values into the highest ones of their rows; `best` holds each row's in ascending order."""
    k = best.shape[1]
    order = np.lexsort((-value, row))
    row, value = row[order], value[order]
    touched, first, count = np.unique(row, return_index=True, return_counts=True)
    place = np.arange(len(row)) - np.repeat(first, count)
    new = np.full((len(touched), k), NONE)
    kept = place < k
    new[np.repeat(np.arange(len(touched)), count)[kept], place[kept]] = value[kept]
    best[touched] = np.sort(np.concatenate([best[touched], new], axis=1), axis=1)[:, k:]


class _Queries:
    """A block of queries with the k best values each has met in this task."""

    def __init__(self, pair: dict, k: int):
        self.ids = np.frombuffer(pair["q_vec_id"], np.int64)
        order = np.argsort(self.ids)
        self.ids = self.ids[order]
        self.parts = np.frombuffer(pair["q_parts"], pair["q_kind"]).reshape(len(order), pair["q_dims"])[order]
        self.edge, self.above = (np.frombuffer(pair[f"q_{name}"], np.int64)[order] for name in ("edge", "above"))
        self.best = np.full((len(order), k), NONE)


def _met(batches: Iterator[pa.RecordBatch], known: dict[bytes, _Queries], k: int) -> Iterator[tuple[_Queries, np.ndarray, np.ndarray]]:
    """Every block of queries with the ids and scores of every block of vectors of the same length."""
    for batch in batches:
        for at in range(batch.num_rows):
            pair = {name: batch[name][at].as_py() for name in batch.schema.names}
            if pair["q_dims"] != pair["dims"]:
                continue
            name = pair["q_vec_id"]
            if name not in known:
                known[name] = _Queries(pair, k)
            ids = np.frombuffer(pair["vec_id"], np.int64)
            others = np.frombuffer(pair["parts"], pair["kind"]).reshape(len(ids), pair["dims"])
            yield known[name], ids, _scores(known[name].parts, known[name].ids, others, ids)


def top_k(vectors: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """`query_id`, `rank` from 1, `vec_id` and `score` of the k highest inner products of each
    query, ties to the smaller id. `vectors` has `vec_id` and `embedding`; `queries` selects its query rows."""
    spark = vectors.sparkSession
    rows = vectors.where(finite(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
        F.coalesce(queries, F.lit(False)).alias("asks"),
        F.lit(0).cast("long").alias("edge"),
        F.lit(0).cast("long").alias("above"),
    )

    def packed(part: DataFrame, name: str, block: int) -> DataFrame:
        path = scratch_path(spark, name)
        blocks = part.select("vec_id", "vector", "edge", "above").mapInArrow(
            lambda batches: _pack(batches, block), "dims int, kind string, parts binary, vec_id binary, edge binary, above binary"
        )
        blocks.write.parquet(path)
        return spark.read.parquet(path)

    asks = rows.where("asks").dropDuplicates(["vec_id"])
    others = packed(rows, "vectors", VECTOR_BLOCK).select("dims", "kind", "parts", "vec_id")

    def meeting(asked: DataFrame) -> DataFrame:
        blocks = packed(asked, "queries", QUERY_BLOCK)
        return others.crossJoin(blocks.select(*[F.col(c).alias(f"q_{c}") for c in blocks.columns]))

    def histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, _Queries] = {}
        for block, _, scores in _met(batches, known, k):
            if scores.shape[1] > k:  # only a block's k highest scores can count
                low = block.best[:, 0] == NONE
                if low.any():
                    scores[low] = np.where(scores[low] >= np.partition(scores[low], -k, axis=1)[:, -k, None], scores[low], NONE)
            row, column = np.nonzero(scores > block.best[:, :1].astype(scores.dtype))
            if len(row):
                _raise(block.best, row, scores[row, column].astype(np.int64))
        for block in known.values():
            row, column = np.nonzero(block.best > NONE)
            found, n = np.unique(np.stack([block.ids[row], block.best[row, column]]), axis=1, return_counts=True)
            yield pa.record_batch({"vec_id": found[0], "score": found[1], "n": n})

    downwards = Window.partitionBy("vec_id").orderBy(F.desc("score"))
    kth = (
        meeting(asks).mapInArrow(histogram, "vec_id long, score long, n long")
        .groupBy("vec_id", "score").agg(F.sum("n").alias("n"))
        .withColumn("above", F.sum("n").over(downwards) - F.col("n")).where(F.col("above") < k)
        .groupBy("vec_id").agg(F.min("score").alias("edge"), F.max("above").alias("above"))
    )

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, _Queries] = {}
        found = lambda query, ids, score: pa.record_batch({"query_id": query, "vec_id": ids, "score": score})
        for block, ids, scores in _met(batches, known, k):
            row, column = np.nonzero(scores >= block.edge[:, None].astype(scores.dtype))
            score = scores[row, column].astype(np.int64)
            higher = score > block.edge[row]
            yield found(block.ids[row[higher]], ids[column[higher]], score[higher])
            # `best` holds the smallest ids of the ties, turned round to be the highest.
            turned = ~ids[column]
            tie = ~higher & (turned > block.best[row, 0])
            if tie.any():
                _raise(block.best, row[tie], turned[tie])
        for block in known.values():
            wanted = np.arange(k) >= block.above[:, None]
            row, column = np.nonzero(wanted & (block.best > NONE))
            yield found(block.ids[row], ~block.best[row, column], block.edge[row])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        meeting(asks.drop("edge", "above").join(kth, "vec_id")).mapInArrow(select, "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
