"""Groups of similar documents against comparing all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from agrilake.llm import jaccard_join, paragraph_dedup
from agrilake.llm.shingles import shingle_sets
from agrilake.sources.storage import written


def plain_set(text: str | None, words: int) -> set:
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def brute_force(docs: list[tuple], words: int, percent: int) -> dict:
    sets = {d: plain_set(t, words) for d, t in docs}
    name = {d: d for d in sets}
    ids, where = sorted(sets), {}
    for d in ids:
        for s in sets[d]:
            where.setdefault(s, []).append(d)
    for a in ids:
        for b in {b for s in sets[a] for b in where[s] if b > a}:
            shared = len(sets[a] & sets[b])
            if 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared) and name[a] != name[b]:
                low, high = sorted((name[a], name[b]))
                name = {d: low if n == high else n for d, n in name.items()}
    return {d: (len(sets[d]), name[d]) for d in ids}


def found_groups(docs) -> dict:
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in docs.collect()}


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80)])
def test_groups_of_the_odd_documents(spark, odd_dir, words, percent):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text")
    expected = brute_force([tuple(r) for r in docs.collect()], words, percent)
    assert found_groups(jaccard_join.similar_documents(docs, words, percent)) == expected


def changed_copies(n: int, seed: int = 1) -> list[tuple]:
    """Made-up documents: chains of copies, each changing one more word of the one before, and strangers."""
    draw = random.Random(seed)
    docs, words = [], []
    for i in range(n):
        if i % 40 == 0:
            words = [f"w{draw.randrange(10**6)}" for _ in range(60)]
        elif i % 3:
            words = [*words]
            words[draw.randrange(60)] = f"w{draw.randrange(10**6)}"
        docs.append((i, " ".join(words)))
    return docs


def test_large_region_gives_the_same_groups(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "REGION_SHINGLES", 600)
    docs = changed_copies(240)
    found = jaccard_join.similar_documents(spark.createDataFrame(docs, "doc_id long, text string"), 4, 85)
    assert found_groups(found) == brute_force(docs, 4, 85)


def test_region_links_connect_what_is_similar():
    docs = changed_copies(400, seed=2)
    expected = brute_force(docs, 4, 85)
    links = jaccard_join.join_region(shingle_sets([t for _, t in docs], 4), np.ones(len(docs), dtype=bool), 85)
    name = list(range(len(docs)))
    for a, b in links:
        low, high = sorted((name[a], name[b]))
        name = [low if n == high else n for n in name]
    assert name == [expected[i][1] for i in range(len(docs))]


def test_texts_without_words_and_clashing_columns(spark):
    schema = "doc_id long, text string, node int, region string, keys int"
    rows = [(3, None, 1, "a", 1), (4, " \n", 1, "a", 1), (5, "One two", 1, "a", 1), (6, "one  TWO", 1, "a", 1)]
    rows += [(None, "one two", 1, "a", 1), (6, "one  TWO", 1, "a", 1)]
    found = jaccard_join.similar_documents(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r["doc_id"] or 0, r["n_shingles"], r["component_id"] or 0) for r in found) == [
        (0, 1, 0), (3, 0, 3), (4, 0, 4), (5, 1, 5), (6, 1, 5), (6, 1, 5),
    ]
    assert jaccard_join.similar_documents(spark.createDataFrame([], schema)).count() == 0


def test_membership_filter_keeps_all_members(spark):
    rows = spark.range(-3000, 3000).selectExpr("id AS doc")
    nodes = spark.range(-3000, 3000, 7).selectExpr("id AS node")
    kept = [r["doc"] for r in jaccard_join.maybe_in(rows, "doc", nodes).collect()]
    assert len(kept) == len(set(kept)) < 1000
    assert set(kept) >= set(range(-3000, 3000, 7))
    assert jaccard_join.maybe_in(rows, "doc", nodes.where("false")).isEmpty()


@pytest.mark.parametrize("step", [jaccard_join.similar_documents, paragraph_dedup.repeated_passages])
def test_no_task_needs_two_python_processes(spark, monkeypatch, step):
    plans = []

    def recorded(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return written(df)

    monkeypatch.setattr(jaccard_join, "written", recorded)
    monkeypatch.setattr(paragraph_dedup, "written", recorded)
    text = " ".join(f"word{i}" for i in range(60))
    step(spark.createDataFrame([(1, text), (2, text + " end"), (3, "other")], "doc_id long, text string")).collect()
    assert any("MapInArrow" in plan for plan in plans)
    assert not any("MapInArrow" in plan and "ArrowEvalPython" in plan for plan in plans)


def test_small_regions_are_compared_together():
    texts = [text for _, text in changed_copies(400, seed=3)]
    sets, region = shingle_sets(texts, 4), np.arange(400) // 7
    found = {tuple(pair) for pair in jaccard_join.join_few(sets, region, 80).tolist()}
    plain = [set(s.tolist()) for s in sets]
    pairs = [(i, j) for j in range(400) for i in range(j) if region[i] == region[j]]
    assert found == {(i, j) for i, j in pairs if 100 * len(plain[i] & plain[j]) >= 80 * len(plain[i] | plain[j])}
    assert found
