"""Nearest vectors and groups of near-copies against comparing everything."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from agrilake.llm import lattice_dedup, neighbours
from agrilake.llm.lattice import nearest_cells

SCHEMA = "vec_id long, embedding array<float>, label string, key int"


def made_up_vectors(seed: int = 3) -> list[tuple]:
    """Strangers, one large group of near-copies, pairs near the limit, repeats, and rows without a direction."""
    draw = np.random.default_rng(seed)
    rows = [draw.normal(size=64) for _ in range(1500)]
    rows += [rows[0] + 0.1 * draw.normal(size=64) for _ in range(400)]
    rows += [rows[i] + 0.45 * draw.normal(size=64) for i in range(10, 210)]
    rows += [rows[300]] * 30
    vectors = [(i, r.astype(np.float32).tolist(), "x", 1) for i, r in enumerate(rows)]
    odd = [None, [0.0] * 64, [float("nan")] + [1.0] * 63, [None] + [1.0] * 63, [float("inf")] + [1.0] * 63]
    return vectors + [(10_000 + i, v, None, None) for i, v in enumerate(odd)]


def test_groups_of_near_copies(spark):
    rows = made_up_vectors()
    found = lattice_dedup.similar_vectors(spark.createDataFrame(rows, SCHEMA).repartition(7)).toPandas().set_index("vec_id")
    x = np.array([r[1] for r in rows[:-5]], dtype=np.float64)
    x /= np.linalg.norm(x, axis=1)[:, None]
    links = x @ x.T >= 0.9
    np.fill_diagonal(links, False)
    n = found["n_links"].to_numpy()
    assert len(found) == len(rows)
    found = found.sort_index()
    n = found["n_links"].to_numpy()[: len(x)]
    assert (n <= links.sum(axis=1)).all() and n.sum() >= 0.98 * links.sum()
    assert (found["component_id"][1500:1900] == 0).all() and (found["component_id"][2100:2130] == 300).all()
    assert (found["kept"] == (found["component_id"] == found.index)).all()
    assert (found["n_links"][-5:] == 0).all() and found["kept"][-5:].all()


def test_large_cells_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(lattice_dedup, "CELL", 100)
    draw = np.random.default_rng(2)
    x = draw.normal(size=64) + 0.25 * draw.normal(size=(900, 64))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = lattice_dedup.similar_vectors(rows).orderBy("vec_id").toPandas()
    x /= np.linalg.norm(x, axis=1)[:, None]
    links = (x @ x.T >= 0.9).sum(axis=1) - 1
    assert (found["n_links"] <= links).all() and found["n_links"].sum() >= 0.99 * links.sum()
    assert (found["component_id"] == 0).all()
    cells = lattice_dedup._with_cells(rows.withColumnRenamed("vec_id", "ball"), 2.0, [1], 1, lattice_dedup.PROBES)
    assert lattice_dedup._in_blocks(cells).groupBy("key", "i", "j").count().agg(F.max("count")).first()[0] < 300


@pytest.mark.parametrize("vectors", [50_000, 2_000_000, 20_000_000])
def test_share_of_pairs_found_at_every_size(vectors):
    step = lattice_dedup.STEP * (vectors / lattice_dedup.VECTORS) ** (-1 / 8)
    draw = np.random.default_rng(8)
    a, b = np.linalg.qr(draw.normal(size=(4000, 64, 2)))[0].transpose(2, 0, 1)
    b = 0.9 * a + np.sqrt(1 - 0.9**2) * b
    met = np.zeros(len(a), dtype=bool)
    for seed in range(1, lattice_dedup.tables_for(0.9, 64, step) + 1):
        x, y = (lattice_dedup._cell_keys(v, step, seed, 1, lattice_dedup.PROBES) for v in (a, b))
        met |= (x[:, :, None] == y[:, None, :]).any(axis=(1, 2))
    assert met.mean() > 0.985


def test_nearest_against_all_distances(spark, data_root):
    vectors = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")
    queries = vectors.where("vec_id % 100 = 0")
    found = neighbours.nearest(vectors, queries).toPandas().sort_values(["query_id", "rank"])
    table = vectors.select("vec_id", "embedding").toPandas()
    ids, x = table["vec_id"].to_numpy(), np.stack(table["embedding"]).astype(np.float64)
    hits = 0
    for query, rows in found.groupby("query_id"):
        apart = np.sqrt(((x - x[ids == query]) ** 2).sum(axis=1))
        apart[ids == query] = np.inf
        hits += len(set(rows["vec_id"]) & set(ids[np.lexsort([ids, apart])[:10]]))
        assert rows["score"].tolist() == pytest.approx([apart[ids == i][0] for i in rows["vec_id"]])
        assert rows["rank"].tolist() == list(range(1, 11)) and rows["score"].is_monotonic_increasing
    assert found["query_id"].nunique() == queries.count() and hits == len(found)


def test_neighbours_at_any_distance(spark):
    # Mostly tight groups of copies, and some vectors whose neighbours are far away.
    draw = np.random.default_rng(5)
    x = np.concatenate([np.repeat(draw.normal(size=(60, 64)), 20, axis=0) + 0.001 * draw.normal(size=(1200, 64)), 5 * draw.normal(size=(300, 64))])
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>").repartition(4)
    found = neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0")).toPandas()
    for i in range(0, 1500, 50):
        apart = ((x - x[i]) ** 2).sum(axis=1)
        apart[i] = np.inf
        assert found[found["query_id"] == i].sort_values("rank")["vec_id"].tolist() == np.argsort(apart)[:10].tolist()
    few = vectors.where("vec_id % 250 = 0")
    assert neighbours.nearest(few, few).count() == 6 * 5


def test_buckets_find_near_vectors(spark):
    # Groups at several distances among strangers: tables must find them without comparing everything.
    draw = np.random.default_rng(6)
    centres = draw.normal(size=(90, 64))
    widths = np.repeat([0.01, 0.05, 0.2], 30)[:, None, None]
    x = np.concatenate([(centres[:, None] + widths * draw.normal(size=(90, 20, 64))).reshape(-1, 64), draw.normal(size=(2000, 64))])
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>").repartition(4)
    usual = neighbours.usual_distance(vectors)
    assert 10 < usual < 12.5
    asked = vectors.where("vec_id % 20 = 0 and vec_id < 1800")
    found = neighbours._from_buckets(vectors, asked, usual / 4, 10).toPandas()
    hits = 0
    for i in range(0, 1800, 20):
        apart = ((x - x[i]) ** 2).sum(axis=1)
        apart[i] = np.inf
        hits += len(set(found[found["query_id"] == i]["vec_id"]) & set(np.argsort(apart)[:10]))
    assert hits >= 0.95 * 900


def test_share_of_neighbours_met_at_a_distance():
    draw = np.random.default_rng(7)
    a, apart = draw.normal(size=(4000, 64)), draw.normal(size=(4000, 64))
    apart /= np.linalg.norm(apart, axis=1, keepdims=True)
    near, far = (
        np.any([
            (neighbours.bucket_keys(a, neighbours.STEP, t, neighbours.PROBES) == neighbours.bucket_keys(a + r * apart, neighbours.STEP, t, 1)).any(axis=1)
            for t in range(neighbours.TABLES)
        ], axis=0).mean()
        for r in (1, 4)
    )
    assert near > 0.95 and far < 0.005


def test_queries_in_crowded_buckets_are_compared_with_all(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CROWDED", 50)
    rows = made_up_vectors()
    vectors = spark.createDataFrame(rows + [(20_000, [1.0, 2.0], "other length", 1)], SCHEMA).repartition(5)
    found = neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0")).toPandas()
    x = np.array([r[1] for r in rows[:-5]], dtype=np.float64)
    assert found["query_id"].nunique() == len(range(0, len(x), 100))
    for i in range(1500, 1900, 100):
        apart = ((x - x[i]) ** 2).sum(axis=1)
        apart[i] = np.inf
        assert found[found["query_id"] == i].sort_values("rank")["vec_id"].tolist() == np.argsort(apart)[:10].tolist()


def test_ties_go_to_the_smaller_id(spark):
    rows = made_up_vectors()
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = neighbours.nearest(vectors, vectors.where(F.col("vec_id").isin(2110, 10_001)), k=5).collect()
    assert [(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in sorted(found, key=lambda r: r["rank"])] == [
        (2110, i + 1, v, 0.0) for i, v in enumerate([300, 2100, 2101, 2102, 2103])
    ]


def test_no_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert lattice_dedup.similar_vectors(none).count() == 0 and neighbours.nearest(none, none).count() == 0


def test_lattice_points_are_the_nearest():
    draw = np.random.default_rng(1)
    x = draw.normal(size=(300, 8)) * 2
    first = nearest_cells(x, 4)[:, 0] / 2
    # Points of E8 near the origin of each: sums of its shortest vectors.
    ints = np.array([[a if k == i else b if k == j else 0 for k in range(8)] for i in range(8) for j in range(i) for a in (-1, 1) for b in (-1, 1)])
    halves = np.array([[s / 2 for s in signs] for signs in np.ndindex(*[2] * 8) for signs in [[2 * v - 1 for v in signs]] if sum(v < 0 for v in signs) % 2 == 0])
    assert len(ints) + len(halves) == 240
    for point, cell in zip(x, first):
        others = cell + np.concatenate([ints, halves])
        assert ((point - cell) ** 2).sum() <= ((point - others) ** 2).sum(axis=1).min() + 1e-9
