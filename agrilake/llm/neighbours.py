"""Nearest vectors of a query set, by hashing to buckets and, where those can't tell, by comparing everything.

Vectors are projected at random to a few numbers, which are cut into steps; equal steps make a
bucket, in several tables. A vector lies in one bucket of each table. A query also visits the
buckets beside its own, those first whose borders are nearest to it. Vectors met are measured exactly.

The steps' width sets the distance within which a table finds nearly all neighbours. Queries start
at a small distance. Those whose last neighbour lies within it are done; the others go on to a wider
one, and at last are compared with all vectors. Hashing parts vectors only while
neighbours are much nearer than strangers, so the distances follow from those between strangers.

In the comparison with all, vectors stay where they are: queries travel to them in blocks, and each
task keeps only the nearest few it has seen for each query. One matrix product gives rough distances of
many pairs at a time, so that few need measuring exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from agrilake.llm.lattice_dedup import valid_vectors
from agrilake.sources.storage import written

# Queries sent to all tasks at once, and rows times queries compared at a time.
QUERY_BLOCK, COMPARED = 8192, 4_000_000
# Tables, projections in each, and buckets a query visits in each.
TABLES, HASHES, PROBES = 6, 20, 64
# Width of a step over the distance it is meant for. With the numbers above, a neighbour at just that
# distance is found with a chance of about 0.98, and a vector four times as far hardly ever.
STEP = 6.0
# Distances the tables are made for, as shares of the usual distance between two vectors.
REACHES = [1 / 16, 1 / 4]
# Vectors whose distances give the usual one.
SAMPLE = 1000
# Vectors in a bucket from which a query that visits it goes on to the next distance.
CROWDED = 10_000

_MIX = np.random.default_rng(11).integers(1, 1 << 62, HASHES + 1, dtype=np.int64) | 1
# Every choice among the eight likeliest moves to a bucket beside.
_MOVES = (np.arange(256)[:, None] >> np.arange(8)) & 1


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def bucket_keys(rows: np.ndarray, width: float, table: int, probes: int) -> np.ndarray:
    """The keys of each row's ``probes`` likeliest buckets in a table, its own first."""
    draw = np.random.default_rng([table, rows.shape[1]])
    axes, shift = draw.normal(size=(rows.shape[1], HASHES)), draw.uniform(size=HASHES)
    at = rows @ axes / width + shift
    steps = np.floor(at)
    own = (steps.astype(np.int64) * _MIX[:HASHES]).sum(axis=1) + table * _MIX[HASHES:]
    if probes == 1:
        return own[:, None]
    # A neighbour is the likelier beyond a border, the nearer that is; chances multiply, so squares add up.
    borders = np.hstack([at - steps, steps + 1 - at]) ** 2
    nearest_borders = np.argsort(borders, axis=1)[:, :8]
    axis, upwards = nearest_borders % HASHES, nearest_borders >= HASHES
    cost = np.take_along_axis(borders, nearest_borders, axis=1) @ _MOVES.T
    for i in range(8):
        for j in range(i):
            # Nothing lies beyond both borders of one projection.
            cost[np.ix_(axis[:, i] == axis[:, j], (_MOVES[:, i] & _MOVES[:, j]) == 1)] = np.inf
    likeliest = np.argsort(cost, axis=1, kind="stable")[:, :probes]
    moves = np.where(upwards, _MIX[axis], -_MIX[axis]) @ _MOVES.T
    return own[:, None] + np.take_along_axis(moves, likeliest, axis=1)


def _in_buckets(rows: DataFrame, width: float, probes: int, name: str) -> DataFrame:
    """``key`` and the vector's id as ``name``, for each bucket of each table."""

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2048):
                part = batch.slice(start, 2048)
                ids, vectors = part.column("vec_id").to_numpy(), _matrix(part.column("embedding"))
                for table in range(TABLES):
                    keys = bucket_keys(vectors, width, table, probes)
                    columns = [pa.array(keys.ravel()), pa.array(np.repeat(ids, keys.shape[1]))]
                    yield pa.RecordBatch.from_arrays(columns, ["key", name])

    return rows.select("vec_id", "embedding").mapInArrow(hashed, f"key long, {name} long")


@F.pandas_udf(DoubleType())
def _distance(a: pd.Series, b: pd.Series) -> pd.Series:
    if not len(a):
        return pd.Series(dtype="float64")
    x, y = (np.stack(v.to_numpy()).astype(np.float64) for v in (a, b))
    return pd.Series(np.sqrt(((x - y) ** 2).sum(axis=1)))


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _from_buckets(vectors: DataFrame, queries: DataFrame, reach: float, k: int) -> DataFrame:
    """The ``k`` nearest of the vectors that each query meets in buckets made for a distance."""
    index = _in_buckets(vectors, STEP * reach, 1, "vec_id")
    visited = _in_buckets(queries, STEP * reach, PROBES, "query_id")
    visited = written(visited.join(index.groupBy("key").count(), "key"))
    crowded = visited.where(F.col("count") > CROWDED).select("query_id").distinct()
    visited = visited.join(crowded, "query_id", "left_anti").select("key", "query_id")
    pairs = visited.join(index, "key").where("query_id != vec_id").select("query_id", "vec_id").distinct()
    asked = queries.select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("asked"))
    met = pairs.join(vectors, "vec_id").join(asked, "query_id")
    return _ranked(met.select("query_id", "vec_id", _distance("embedding", "asked").alias("score")), k)


def _from_all(vectors: DataFrame, queries: DataFrame, k: int) -> list[DataFrame]:
    """The ``k`` nearest of all vectors, for one block of queries after the other."""
    found = []
    blocks = -(-queries.count() // QUERY_BLOCK)
    for block in range(blocks):
        asked = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        if asked.num_rows:
            near = vectors.mapInArrow(_search(asked, k), "query_id long, vec_id long, score double")
            found.append(written(_ranked(near, k)))
    return found


def usual_distance(vectors: DataFrame) -> float:
    """The median distance between different vectors of a sample, 0 if there are none."""
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("embedding").toArrow()
    rows = _matrix(sample.column("embedding").combine_chunks())
    apart = np.concatenate([np.sqrt(((rows[:i] - rows[i]) ** 2).sum(axis=1)) for i in range(len(rows))])
    return float(np.median(apart[apart > 0])) if (apart > 0).any() else 0.0


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest vectors of each query, or all if there are fewer.

    Both tables have ``vec_id`` and ``embedding``. ``score`` is the Euclidean distance in double
    precision; ties go to the smaller ``vec_id``, and a query is never its own neighbour. Vectors that
    are null, zero or have a missing or infinite number take no part, nor do those of another length
    than most. Of queries that repeat an id, one is asked.
    """
    vectors, queries = (
        valid_vectors(rows.select(F.col("vec_id").cast("long"), "embedding")).where("vec_id is not null") for rows in (vectors, queries)
    )
    length = vectors.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if length is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    vectors, queries = (rows.where(F.size("embedding") == length["length"]) for rows in (vectors, queries))
    rest = written(queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding")))
    found, usual = [], usual_distance(vectors)
    for reach in [share * usual for share in REACHES if usual]:
        near = written(_from_buckets(vectors, rest, reach, k))
        done = near.where((F.col("rank") == k) & (F.col("score") <= reach)).select("query_id")
        found.append(near.join(done, "query_id", "left_semi"))
        rest = written(rest.join(done, rest["vec_id"] == done["query_id"], "left_anti"))
    found += _from_all(vectors, rest, k)
    result = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    for part in found:
        result = result.union(part)
    return result


def _search(asked: pa.Table, k: int) -> callable:
    query_ids = asked.column("vec_id").to_numpy()
    queries = _matrix(asked.column("embedding").combine_chunks())

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0), np.empty(0, dtype=np.int64)) for _ in query_ids]
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, rows = batch.column("vec_id").to_numpy(), _matrix(batch.column("embedding"))
            step = max(1, COMPARED // len(query_ids))
            for a in range(0, len(ids), step):
                part, part_ids = rows[a : a + step], ids[a : a + step]
                candidate = query_ids[:, None] != part_ids
                # Rough distances leave the few that can be among the nearest; those are measured exactly.
                rough = (queries**2).sum(1)[:, None] + (part**2).sum(1) - 2 * queries @ part.T
                rough[~candidate] = np.inf
                margin = 1e-9 * (1 + (queries**2).sum(1) + (part**2).sum(1).max())
                limits = np.partition(rough, min(k, len(part)) - 1, axis=1)[:, min(k, len(part)) - 1] + margin
                for i in range(len(queries)):
                    near = np.flatnonzero((rough[i] <= limits[i]) & candidate[i])
                    if len(near):
                        scores = np.sqrt(((part[near] - queries[i]) ** 2).sum(axis=1))
                        scores, near_ids = np.append(best[i][0], scores), np.append(best[i][1], part_ids[near])
                        order = np.lexsort([near_ids, scores])[:k]
                        best[i] = scores[order], near_ids[order]
        counts = [len(scores) for scores, _ in best]
        columns = [
            pa.array(np.repeat(query_ids, counts)),
            pa.array(np.concatenate([i for _, i in best])),
            pa.array(np.concatenate([s for s, _ in best])),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

    return search
