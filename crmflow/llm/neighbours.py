"""Nearest vectors by a block matrix join with int8 products.

Query blocks meet candidate blocks in tiles. Vectors rounded to int8 give every
distance in a tile up to a known error; only pairs that this error leaves in
the running are measured again on the original vectors, in double precision,
so the result is that of a full search.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmflow.session import stored

BLOCK_ROWS = 8192   # candidates in a tile
QUERY_ROWS = 4096   # queries in a tile
STRIP = 512         # queries multiplied at once


def usable(vector: Column) -> Column:
    """True for vectors with finite components that are not all zero."""
    infinite = float("inf")
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite)), F.lit(False)) \
        & F.coalesce(F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = rows.column("vector").combine_chunks()
    return rows.column("id").to_numpy(), vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _quantise(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes, the step of each row and how far the codes lie from the row."""
    step = np.abs(x).max(axis=1, keepdims=True) / 127
    codes = np.rint(x / step).astype(np.int8)
    return codes, step, np.linalg.norm(x - codes * step, axis=1)


def search_tile(k: int):
    """The k nearest candidates of a tile for each of its queries."""
    def task(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        kind = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
        if not candidates.num_rows or not queries.num_rows:
            return kind.empty_table()
        (ids, x), (query_ids, y) = _matrix(candidates), _matrix(queries)
        cx, sx, ex = _quantise(x)
        cy, sy, ey = _quantise(y)
        # Products of int8 codes are whole numbers, exact in single precision up to about 1,000 components.
        exact = np.float32 if x.shape[1] <= 1000 else np.float64
        cx, norm_x = cx.astype(exact), ((cx * sx) ** 2).sum(axis=1)
        out = []
        for at in range(0, len(y), STRIP):
            part = slice(at, at + STRIP)
            product = (cy[part].astype(exact) @ cx.T) * (sy[part] * sx.T)
            square = ((cy[part] * sy[part]) ** 2).sum(axis=1)[:, None] + norm_x - 2 * product
            distance = np.sqrt(np.maximum(square, 0))
            # Rounding of the sums themselves adds a little to the error.
            error = ey[part, None] + ex + 1e-6 * (1 + np.sqrt(norm_x.max())) + 1e-6 * distance
            distance[query_ids[part, None] == ids] = np.inf
            upper = distance + error
            bound = np.partition(upper, k - 1, axis=1)[:, k - 1:k] if upper.shape[1] > k else np.full((len(upper), 1), np.inf)
            maybe = (distance - error <= bound) & np.isfinite(distance)
            for q in range(len(upper)):
                left = np.flatnonzero(maybe[q])
                true = np.sqrt(((x[left] - y[at + q]) ** 2).sum(axis=1))
                out += [(int(query_ids[at + q]), i, d) for d, i in heapq.nsmallest(k, zip(true.tolist(), ids[left].tolist()))]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kind.types)], schema=kind) if out else kind.empty_table()
    return task


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` nearest other vectors of every query, by Euclidean distance.

    ``vectors`` has vec_id (unique) and embedding. Returns query_id, rank (from
    1), vec_id and score (the distance), ties to the smaller vec_id. Vectors
    that are NULL, empty, all zero or not finite take no part; vectors of
    different length are never compared.
    """
    rows = stored(vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector"),
                                 is_query.alias("asks")).where(usable(F.col("vector"))), "vectors")
    n, asked = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks, query_blocks = max(1, -(-n // BLOCK_ROWS)), max(1, -(-asked // QUERY_ROWS))
    numbered = lambda c: F.explode(F.sequence(F.lit(0), F.lit(c - 1)))
    spread = lambda c: F.pmod(F.xxhash64("id"), F.lit(c)).cast("int")
    key = ["dimensions", "block", "query_block"]
    sized = rows.withColumn("dimensions", F.size("vector"))
    candidates = sized.select("id", "vector", "dimensions", spread(blocks).alias("block"), numbered(query_blocks).alias("query_block"))
    queries = sized.where("asks").select("id", "vector", "dimensions", numbered(blocks).alias("block"), spread(query_blocks).alias("query_block"))
    found = candidates.groupBy(*key).cogroup(queries.groupBy(*key)).applyInArrow(
        search_tile(k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
