"""Nearest vectors by inner product, from tiles of a quantised matrix product."""

from __future__ import annotations

import heapq
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finflow.llm.tables import read


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = table["vector"].combine_chunks()
    return table["id"].to_numpy(), vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _quantised(vectors: np.ndarray) -> tuple[np.ndarray, ...]:
    """Scale, int8 codes, and the lengths of the vectors, of their coded form and of what the codes leave out."""
    scale = np.abs(vectors).max(axis=1, keepdims=True) / 127
    codes = np.rint(vectors / scale).astype(np.int8)
    length = lambda x: np.sqrt((x * x).sum(axis=1))
    return scale[:, 0], codes, length(vectors), length(codes * scale), length(vectors - codes * scale)


def _tiles(queries: pa.Table, rows: pa.Table, k: int, at_once: int) -> list[np.ndarray]:
    """Ids of the queries, of their nearest among ``rows`` and the exact products, ``at_once`` queries a tile."""
    others, x = _matrix(rows)
    order = np.argsort(others, kind="stable")
    others, x = others[order], x[order]
    # Of equal vectors only those with the k + 1 smallest ids can be in any answer, and of one id's only k.
    _, same = np.unique(x.view(f"V{x.itemsize * x.shape[1]}")[:, 0], return_inverse=True)
    by_class = np.argsort(same, kind="stable")
    first = np.r_[True, np.diff(same[by_class]) > 0]
    new = first | np.r_[True, np.diff(others[by_class]) != 0]
    place, number = np.arange(len(same)), np.cumsum(new)
    turn = number - number[np.flatnonzero(first)][np.cumsum(first) - 1]
    copy = place - np.flatnonzero(new)[number - 1]
    keep = np.sort(by_class[(turn <= k) & (copy < k)])
    others, x = others[keep], x[keep].astype(np.float64)
    # Products of int8 codes are whole numbers that floats of this width hold exactly.
    exact = np.float32 if x.shape[1] * 127 * 127 < 1 << 24 else np.float64
    scale, codes, length, _, lost = _quantised(x)
    held = others, x, scale, codes.astype(exact).T, length, lost
    found = [_tile(queries.slice(at, at_once), k, *held) for at in range(0, queries.num_rows, at_once)]
    return [np.concatenate(parts) for parts in zip(*found)]


def _tile(queries: pa.Table, k: int, others: np.ndarray, x: np.ndarray, xs: np.ndarray, xc: np.ndarray, xn: np.ndarray, xe: np.ndarray) -> tuple[np.ndarray, ...]:
    """One tile: codes first, then again on the vectors what may be among the ``k`` best."""
    ids, q = _matrix(queries)
    q = q.astype(np.float64)
    qs, qc, _, qn, qe = _quantised(q)
    about = (qc.astype(xc.dtype) @ xc).astype(np.float64) * qs[:, None] * xs
    slack = (np.outer(qn, xe) + np.outer(qe, xn)) * (1 + 1e-9) + 1e-12 * np.outer(qn + qe, xn)
    about[ids[:, None] == others] = -np.inf
    lower = about - slack
    least = np.partition(lower, -k, axis=1)[:, -k] if lower.shape[1] > k else np.full(len(q), -np.inf)
    at, near = np.nonzero((about + slack >= least[:, None]) & (about > -np.inf))
    score = np.concatenate([np.empty(0), *((q[at[i:i + 200_000]] * x[near[i:i + 200_000]]).sum(axis=1) for i in range(0, len(at), 200_000))])
    order = np.lexsort((others[near], -score, at))
    at, near, score = at[order], near[order], score[order]
    first = np.searchsorted(at, at)
    best = np.arange(len(at)) - first < k
    return ids[at[best]], others[near[best]], score[best]


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "vec_id", vector: str = "embedding",
    queries_per_tile: int = 1024, rows_per_tile: int = 8192, fan_in: int = 32, queries_per_task: int = 32_768,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` largest inner products of each query, itself left out.

    Queries and vectors are dealt into blocks, and each pair of blocks is one task's
    share of the matrix product.  A vector is sent once for every
    ``queries_per_task`` queries, which the task goes through in tiles.  A tile is first computed on int8 codes, whose error is
    bounded by the lengths of what the codes leave out; pairs that may still be
    among the ``k`` best are computed again in double precision on the original
    vectors.  Answers are therefore exact.  Tiles' lists are merged by heaps,
    ``fan_in`` at a time, so that no task holds more than that many.

    Ties go to the smaller id.  Vectors that are null, zero, or hold null or
    non-finite components take no part, nor do rows without an id.  Vectors of
    different sizes aren't compared.  A query finds every row with another id;
    repeated rows are found as often as they occur, a repeated query is asked once.
    """
    usable = (F.forall(vector, lambda v: v.isNotNull() & (F.abs(v) < float("inf"))) & F.exists(vector, lambda v: v != 0))

    def rows(table: DataFrame) -> DataFrame:
        return table.where(F.col(id_column).isNotNull() & usable).select(
            F.col(id_column).cast("long").alias("id"), F.col(vector).alias("vector"), F.size(vector).alias("size"))

    vectors, queries = rows(vectors), rows(queries).dropDuplicates(["id"])
    across = max(1, -(-vectors.count() // rows_per_tile))
    down = max(1, -(-queries.count() // queries_per_task))
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select("*", block(down).alias("q")).select("*", every(across).alias("part"))
    right = vectors.select("*", block(across).alias("part")).select("*", every(down).alias("q"))
    names = ["q", "part", "query_id", "vec_id", "score"]
    schema = "q int, part int, query_id long, vec_id long, score double"
    kinds = pa.schema([("q", pa.int32()), ("part", pa.int32()), ("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def tile(queries: pa.Table, rows: pa.Table) -> pa.Table:
        if not queries.num_rows or not rows.num_rows:
            return kinds.empty_table()
        found = _tiles(queries, rows, k, queries_per_tile)
        place = [np.full(len(found[0]), queries[c][0].as_py(), dtype=np.int32) for c in ("q", "part")]
        return pa.table([*place, *found], names=names)

    def merge(lists: pa.Table) -> pa.Table:
        q, part, query, row, score = (lists[c].to_numpy() for c in names)
        order = np.lexsort((row, -score, part, query))
        query, part, row, score = query[order], part[order], row[order], score[order]
        starts = np.flatnonzero(np.r_[True, (np.diff(query) != 0) | (np.diff(part) != 0)])
        sorted_lists: dict[int, list] = {}
        for a, b in zip(starts, np.r_[starts[1:], len(query)]):
            sorted_lists.setdefault(int(query[a]), []).append(zip((-score[a:b]).tolist(), row[a:b].tolist()))
        best = [(q[0], part[0] // fan_in, one, found, -minus) for one, some in sorted_lists.items()
                for minus, found in islice(heapq.merge(*some), k)]
        return pa.table(list(map(list, zip(*best))), schema=kinds)

    lists = left.groupBy("size", "q", "part").cogroup(right.groupBy("size", "q", "part")).applyInArrow(tile, schema)
    while across > 1:
        lists = lists.groupBy("q", F.floor(F.col("part") / fan_in).alias("set")).applyInArrow(merge, schema)
        across = -(-across // fan_in)
    lists = lists.groupBy("query_id").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("minus"), "vec_id"))).alias("best"))
    return lists.select("query_id", F.posexplode("best")).select(
        "query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", (-F.col("col.minus")).alias("score"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, among all others."""
    vectors = read(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
