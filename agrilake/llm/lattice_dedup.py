"""Groups of vectors that point the same way, found by hashing to lattice cells.

Vectors are scaled to length 1, projected at random to eight numbers and sent to the nearest
points of the lattice E8, in several tables. Vectors that meet in a cell are compared exactly.
The lattice gets finer as the number of vectors grows, so that a cell holds about as many at
every size. Near vectors then share a cell less often; as many tables are made as it takes to
find the same share of them.

Angles are a metric, which keeps large groups of near-copies from being compared pair by pair.
Near-copies first gather around one of them, in a ball so narrow that all its members link.
Only the balls' centres are hashed. The angle between two centres and the balls' widths mostly
decide whether all or none of their members link; where they don't, the members are compared.

Looser copies stand alone, and very many may share a cell. Such a cell is compared in blocks by
separate tasks, which return numbers of links and only the links that connect.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from agrilake.llm.components import components
from agrilake.llm.lattice import nearest_cells
from agrilake.sources.storage import written

# Members of a ball are at least this near its centre; two of them are then within twice the angle.
BALL_COSINE = 0.99
# The size of a lattice step for this many vectors, and the chance to miss a pair at the limit.
STEP, VECTORS, MISSED = 2.0, 50_000, 0.01
# Cells a vector is sent to in each table: the nearest and its nearest neighbour.
PROBES = 2
# Members of two touching balls compared at a time, and rows of a cell from which it is split.
CHUNK, CELL = 2048, 4096
_MIX = np.random.default_rng(5).integers(1, 1 << 62, 33, dtype=np.int64) | 1


def valid_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector isn't null or zero and has only finite numbers."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(column).isNotNull() & finite & F.exists(column, lambda x: x != 0))


def unit_rows(values: pa.Array | pd.Series) -> np.ndarray:
    """Vectors as rows of length 1, in double precision."""
    if isinstance(values, pd.Series):
        rows = np.stack(values.to_numpy()).astype(np.float64)
    else:
        rows = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)
    # Scaled first, so that very large or small numbers keep their direction.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _cell_keys(unit: np.ndarray, step: float, seed: int, blocks: int, n: int) -> np.ndarray:
    """One number for each of a row's ``n`` nearest cells; several blocks of eight numbers make finer cells."""
    size = unit.shape[1]
    axes = np.linalg.qr(np.random.default_rng([seed, size]).normal(size=(max(size, 8 * blocks), max(size, 8 * blocks))))[0]
    keys = np.full((len(unit), n), seed, dtype=np.int64)
    for block in range(blocks):
        spread = unit @ axes[:size, 8 * block : 8 * block + 8] * np.sqrt(size) / step
        keys = keys * _MIX[32] + (nearest_cells(spread, n) * _MIX[8 * block : 8 * block + 8]).sum(axis=2)
    return keys ^ (keys >> 29)


def tables_for(cosine: float, size: int, step: float) -> int:
    """Tables after which a pair at ``cosine`` has shared no cell with a chance of ``MISSED``.

    The chance in one table is measured on random pairs of vectors with ``size`` numbers.
    """
    if size < 2 or cosine >= 1:
        return 1
    met = []
    for seed in range(16):
        draw = np.random.default_rng([seed, 1])
        a, b = draw.normal(size=(2, 4096, size))
        a /= np.linalg.norm(a, axis=1, keepdims=True)
        b -= (a * b).sum(axis=1, keepdims=True) * a
        b = cosine * a + np.sqrt(1 - cosine**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
        a, b = (_cell_keys(x, step, seed, 1, PROBES) for x in (a, b))
        met.append((a[:, :, None] == b[:, None, :]).any(axis=(1, 2)).mean())
    return int(np.ceil(np.log(MISSED) / np.log1p(-min(max(np.mean(met), 1e-4), 1 - 1e-9))))


def _with_cells(rows: DataFrame, step: float, seeds: list[int], blocks: int, n: int) -> DataFrame:
    """Every row once for each of its cells, with the cell's ``key`` and its ``keys`` in all tables so far."""

    def keyed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            unit, so_far = unit_rows(batch.column("embedding")), np.empty((batch.num_rows, 0), dtype=np.int64)
            for seed in seeds:
                keys = _cell_keys(unit, step, seed, blocks, n)
                so_far = np.hstack([so_far, keys])
                ends = pa.array(np.arange(len(keys) + 1) * so_far.shape[1], pa.int32())
                listed = pa.ListArray.from_arrays(ends, pa.array(so_far.ravel()))
                for i in range(n):
                    yield batch.append_column("key", pa.array(keys[:, i])).append_column("keys", listed)

    schema = StructType([*rows.schema.fields, StructField("key", LongType()), StructField("keys", ArrayType(LongType()))])
    return rows.mapInArrow(keyed, schema)


def _balls(rows: DataFrame) -> DataFrame:
    """Add ``ball``, the id of the vector at its centre, and ``width``, the angle to it."""
    keyed = written(_with_cells(rows, 1.2, [0], 2, 1).drop("keys"))
    first = keyed.groupBy("key").agg(F.min("vec_id").alias("vec_id"))
    centres = keyed.join(first, ["key", "vec_id"])
    centres = centres.select("key", F.col("vec_id").alias("centre"), F.col("embedding").alias("middle"))

    @F.pandas_udf("double")
    def cosine(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series((unit_rows(a) * unit_rows(b)).sum(axis=1))

    near = keyed.join(centres, "key").withColumn("cosine", cosine("embedding", "middle"))
    inside = F.col("cosine") >= BALL_COSINE
    return near.select(
        "vec_id",
        "embedding",
        F.when(inside, F.col("centre")).otherwise(F.col("vec_id")).alias("ball"),
        F.when(inside, F.acos(F.least("cosine", F.lit(1.0)))).otherwise(0.0).alias("width"),
    )


def _large_balls(rows: DataFrame) -> DataFrame:
    """Only balls with many members stay; vectors of the others stand alone and are compared exactly."""
    sizes = written(rows.groupBy("ball").agg(F.count(F.lit(1)).alias("members")))
    least = max(2, int(np.sqrt(sizes.agg(F.sum("members")).first()[0] or 0)))
    large = F.col("members").isNotNull()
    return rows.join(sizes.where(F.col("members") >= least), "ball", "left").select(
        "vec_id",
        "embedding",
        F.when(large, F.col("ball")).otherwise(F.col("vec_id")).alias("ball"),
        F.when(large, F.col("width")).otherwise(0.0).alias("width"),
    )


def _in_blocks(cells: DataFrame) -> DataFrame:
    """Cells with many rows are dealt into chunks, each of which meets every other in a block ``i, j`` of its own."""
    large = cells.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / CELL).cast("int").alias("chunks")).where("chunks > 1")
    rows = cells.join(written(large), "key", "left").withColumn("chunks", F.coalesce("chunks", F.lit(1)))
    rows = rows.withColumn("own", F.pmod(F.hash("ball"), F.col("chunks")))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).drop("chunks")
    return rows.withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")}).drop("other")


def _cell_links(limit: float) -> callable:
    """For a block of a cell, rows ``a, b, n``.

    Vectors that stand alone get the number ``n`` of links to others, without ``b``, and as many
    links with ``n`` 0 as connect them. Pairs with a wider ball have ``n`` -1 and are judged later.
    A pair counts only in the first cell that it shares.
    """
    angle = np.arccos(limit)

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("ball")
        ids, widths, members = (rows[c].to_numpy() for c in ("ball", "width", "members"))
        own, i, j, key = rows["own"].to_numpy(), rows["i"].iloc[0], rows["j"].iloc[0], rows["key"].iloc[0]
        if len(ids) < 2:
            return pd.DataFrame({"a": [], "b": [], "n": []}).astype("Int64")
        unit, keys = unit_rows(rows["embedding"]), np.stack(rows["keys"].to_numpy())
        # Of this table's cells only those before this one matter; the others get numbers that match nothing.
        low = np.iinfo(np.int64).min
        before = [np.hstack([keys[:, :-PROBES], np.where(keys[:, -PROBES:] < key, keys[:, -PROBES:], low + k)]) for k in (0, 1)]
        left, right = np.flatnonzero(own == i), np.flatnonzero(own == j)
        counts, names, found = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids)), []
        for start in range(0, len(left), CHUNK):
            part = left[start : start + CHUNK]
            cosines = unit[part] @ unit[right].T
            near, alone = cosines >= limit, (widths[part, None] == 0) & (widths[right] == 0)
            if not alone.all():
                reach = angle + widths[part, None] + widths[right] + 1e-7
                near = np.where(alone, near, np.arccos(np.clip(cosines, -1, 1)) <= reach)
            if i == j:
                near &= ids[part, None] < ids[right]
            if not near.any():
                continue
            for table in range(0, keys.shape[1], PROBES):
                for p in range(table, table + PROBES):
                    for q in range(table, table + PROBES):
                        near &= before[0][part, p][:, None] != before[1][right, q]
            x, y = np.nonzero(near & ~alone)
            found.append(pd.DataFrame({"a": ids[part[x]], "b": ids[right[y]], "n": -1}))
            near &= alone
            counts[part] += near @ members[right]
            counts[right] += members[part] @ near
            tied = []
            for row in np.flatnonzero(near.any(axis=1)):
                others = right[near[row]]
                groups, first = np.unique(names[others], return_index=True)
                new = groups != names[part[row]]
                if new.any():
                    tied += [(ids[part[row]], ids[o]) for o in others[first[new]]]
                    names[np.isin(names, groups)] = names[part[row]]
            found.append(pd.DataFrame(np.array(tied, dtype=np.int64).reshape(-1, 2), columns=["a", "b"]).assign(n=0))
        some = counts > 0
        found.append(pd.DataFrame({"a": ids[some], "b": pd.array([None] * int(some.sum()), "Int64"), "n": counts[some]}))
        return pd.concat([f.astype("Int64") for f in found])

    return links


def _member_links(limit: float) -> callable:
    def count(rows: pd.DataFrame) -> pd.DataFrame:
        left, right = rows[rows["side"] == 0], rows[rows["side"] == 1]
        if not len(left) or not len(right):
            return pd.DataFrame({"a": [], "b": [], "vec_id": [], "n": []}).astype("int64")
        linked = unit_rows(left["embedding"]) @ unit_rows(right["embedding"]).T >= limit
        counts = np.concatenate([linked.sum(axis=1), linked.sum(axis=0)])
        ids = np.concatenate([left["vec_id"], right["vec_id"]])
        found = pd.DataFrame({"a": rows["a"].iloc[0], "b": rows["b"].iloc[0], "vec_id": ids, "n": counts})
        return found[found["n"] > 0]

    return count


def similar_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vec_id, embedding``.

    ``n_links`` counts the other vectors found at ``cosine`` or more, ``component_id`` is the
    smallest ``vec_id`` that links reach, and ``kept`` marks that vector. Vectors that are null,
    zero or have a missing or infinite number link with nothing and are kept. At a cosine of
    exactly 0.9 about 99 of 100 pairs are found, and practically all from 0.95 on. ``vec_id`` must be unique;
    rows without one are left as they are. All vectors must have the same length.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding")
    rows = written(_large_balls(written(_balls(valid_vectors(vectors).where("vec_id is not null")))))
    balls = rows.groupBy("ball").agg(F.count(F.lit(1)).alias("members"), F.max("width").alias("width"))
    centres = rows.where("vec_id = ball").select("ball", "embedding").join(balls, "ball")
    balls = written(centres)
    count, size = balls.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    step = STEP * max(1.0, count / VECTORS) ** (-1 / 8)
    tables = tables_for(cosine, size or 1, step)
    cells = _with_cells(balls.select("ball", "members", "width", "embedding"), step, [*range(1, tables + 1)], 1, PROBES)
    compared = written(_in_blocks(cells).groupBy("key", "i", "j").applyInPandas(_cell_links(cosine), "a long, b long, n long"))
    near = compared.where("n < 0").select("a", "b").distinct()

    sizes = balls.select("ball", "members", "width", F.col("embedding").alias("middle"))
    a, b = (sizes.toDF(*[f"{side}_{c}" for c in sizes.columns]) for side in "ab")
    both = near.join(a, near["a"] == a["a_ball"]).join(b, near["b"] == b["b_ball"])

    @F.pandas_udf("double")
    def exact(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series((unit_rows(x) * unit_rows(y)).sum(axis=1))

    between = F.acos(F.greatest(F.lit(-1.0), F.least("exact", F.lit(1.0))))
    widths, limit = F.col("a_width") + F.col("b_width"), float(np.arccos(cosine))
    # Single vectors are decided by their cosine itself, wider balls with a margin for rounding.
    single = widths == 0
    state = F.when(single, F.when(F.col("exact") >= cosine, "all").otherwise("none"))
    state = state.when(between + widths <= limit - 1e-7, "all").when(between - widths > limit + 1e-7, "none").otherwise("some")
    judged = both.withColumn("exact", exact("a_middle", "b_middle")).withColumn("state", state)
    judged = written(judged.where("state != 'none'").select("a", "b", "a_members", "b_members", "state"))
    whole = judged.where("state = 'all'")

    # Members of touching balls meet chunk by chunk.
    some = judged.where("state = 'some'")
    chunks = [F.ceil(F.col(f"{side}_members") / CHUNK).cast("int") for side in "ab"]
    sides = []
    for side, name in enumerate("ab"):
        own, other = chunks[side], chunks[1 - side]
        members = some.join(rows.select("vec_id", "embedding", F.col("ball").alias(name)), name)
        members = members.withColumn("own", F.pmod(F.hash("vec_id"), own))
        members = members.withColumn("other", F.explode(F.sequence(F.lit(0), other - 1)))
        i, j = (F.col("own"), F.col("other")) if side == 0 else (F.col("other"), F.col("own"))
        sides.append(members.select("a", "b", i.alias("i"), j.alias("j"), F.lit(side).alias("side"), "vec_id", "embedding"))
    met = sides[0].union(sides[1]).groupBy("a", "b", "i", "j")
    partly = written(met.applyInPandas(_member_links(cosine), "a long, b long, vec_id long, n long"))

    links = whole.select("a", "b").union(partly.select("a", "b")).union(compared.where("n = 0").select("a", "b")).distinct()
    named = components(links).withColumnRenamed("node", "ball")
    of_ball = whole.select(F.col("a").alias("ball"), F.col("b_members").alias("n"))
    of_ball = of_ball.union(whole.select("b", "a_members")).union(compared.where("b is null").select("a", "n")).groupBy("ball").agg(F.sum("n").alias("by_ball"))
    of_member = partly.groupBy("vec_id").agg(F.sum("n").alias("by_member"))
    ball_facts = balls.select("ball", "members").join(of_ball, "ball", "left").join(named, "ball", "left")
    found = rows.select("vec_id", "ball").join(ball_facts, "ball").join(of_member, "vec_id", "left")
    n_links = F.col("members") - 1 + F.coalesce("by_ball", F.lit(0)) + F.coalesce("by_member", F.lit(0))
    found = found.select("vec_id", n_links.alias("n"), F.coalesce("component", "ball").alias("component"))
    component = F.coalesce("component", "vec_id")
    return vectors.select("vec_id").join(found, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
