"""Mixing sources: targets, fit and repeatability."""

from __future__ import annotations

import re

import numpy as np
import pytest

from agrilake.llm import mixing


def expected_targets(sizes: dict, share: float = 1.5, most: float = 2.0) -> dict:
    """Share out the budget by weight, stop sources at their limit, and share the excess again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode("utf-32-be")) + [None] * (None in sizes)
    weight = {s: mixing.WEIGHTS[i % 3] for i, s in enumerate(names)}
    stopped: dict = {}
    while True:
        open_sources = [s for s in names if s not in stopped]
        left = share * sum(sizes.values()) - sum(stopped.values())
        level = left / sum(weight[s] for s in open_sources) if open_sources else 0
        over = [s for s in open_sources if level * weight[s] > most * sizes[s]]
        if not over:
            return stopped | {s: level * weight[s] for s in open_sources}
        stopped |= {s: most * sizes[s] for s in over}


@pytest.mark.parametrize("table", ["small_dir", "odd_dir"])
def test_each_source_meets_its_target(spark, request, table):
    docs = spark.read.parquet(f"{request.getfixturevalue(table)}/documents.parquet")
    mixed = mixing.mix(docs).toPandas()
    texts = dict(docs.select("doc_id", "text").toPandas().itertuples(index=False))
    assert len(mixed) == docs.count()
    for r in mixed.itertuples():
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")) and 0 <= r.copies <= 2
    mixed["source"] = mixed["source"].astype(object).where(mixed["source"].notna(), None)
    groups = {s if isinstance(s, str) else None: g for s, g in mixed.groupby("source", dropna=False)}
    targets = expected_targets({s: int(g["size"].sum()) for s, g in groups.items()})
    for source, g in groups.items():
        assert g["target"].iloc[0] == pytest.approx(targets[source]) and g["target"].nunique() == 1
        shortest = g["size"][g["size"] > 0].min()
        assert abs((g["size"] * g["copies"]).sum() - targets[source]) <= max(shortest / 2 + 1, 0.002 * targets[source])
    again = mixing.mix(docs.repartition(5)).toPandas()
    assert dict(zip(mixed["doc_id"], mixed["copies"])) == dict(zip(again["doc_id"], again["copies"]))


@pytest.mark.parametrize("seed", range(8))
def test_fit_stays_within_counts_and_budget(seed):
    draw = np.random.default_rng(seed)
    lengths = np.unique(draw.integers(0, 3000, 200))
    counts = draw.integers(1, 9, len(lengths))
    budget = int((lengths * counts).sum() * draw.random())
    taken = mixing.fit_counts(lengths, counts, budget)
    assert (taken >= 0).all() and (taken <= counts).all()
    assert abs(budget - (lengths * taken).sum()) <= 1


def test_no_words_and_no_rows(spark):
    schema = "doc_id long, text string, source string, size string, target int, key string"
    rows = [(1, None, None, "a", 1, "k"), (1, None, None, "a", 1, "k"), (None, "", "s", None, None, None)]
    mixed = mixing.mix(spark.createDataFrame(rows, schema)).collect()
    assert len(mixed) == 3 and all(r["target"] == 0 and r["size"] == 0 for r in mixed)
    assert mixing.mix(spark.createDataFrame([], schema)).count() == 0
