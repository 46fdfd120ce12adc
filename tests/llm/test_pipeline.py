"""The corpus pipeline, and passages that repeat."""

from __future__ import annotations

import random

import numpy as np

import corpus_pipeline
from agrilake.llm import jaccard_join, paragraph_dedup, pii


def test_each_stage_takes_effect(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").cache()
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept[name] = docs = stage(spark, docs, small_dir).cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    total = spark.read.parquet(f"{small_dir}/documents.parquet").count()
    assert 0.8 * total < kept["toxicity"].count() < total
    groups = jaccard_join.similar_documents(kept["near_duplicates"])
    assert groups.where("doc_id != component_id").count() == 0
    assert kept["personal_data"].count() == kept["near_duplicates"].count()
    assert pii.with_spans(kept["personal_data"]).where("size(certain_spans) > 0").count() == 0
    assert kept["source_mix"].groupBy("doc_id").count().agg({"count": "max"}).first()[0] == 2


def test_stages_on_odd_rows_and_none(spark, small_dir):
    schema = "doc_id long, text string, lang string, source string, n_chars long, size int, _x string"
    rows = [(1, None, None, None, None, 1, "a"), (None, "some text", "en", None, 9, None, None)]
    rows += [(2, "", "en", "s", 0, 1, "b"), (3, "one two three", "en", "s", 13, 1, "c"), (3, "one two three", "en", "s", 13, 1, "c")]
    rows += [(4, "word " * 40_000, "en", "s", 200_000, 1, "d")]
    for data in (rows, []):
        docs = spark.createDataFrame(data, schema)
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, small_dir)
            assert docs.count() >= (len(data) > 0)


def test_run(spark, small_dir):
    packed = corpus_pipeline.run(spark, small_dir)
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0


def test_passages_that_share_several_keys_are_compared_once(spark):
    regions = {1: [7, 8], 2: [8, 7], 3: [7, 8, 9], 4: [9, 8], 5: [7, 9, 8], 6: [8, 9]}
    rows = spark.createDataFrame([(r, n) for r, nodes in regions.items() for n in nodes], "region long, node long")
    left = {tuple(r) for r in paragraph_dedup.regions_apart(rows).collect()}
    assert left == {(r, n) for r in (1, 3, 4) for n in regions[r]}
    assert paragraph_dedup.regions_apart(rows.limit(0)).count() == 0


def test_repeated_passages_are_found_and_cut(spark):
    # Made-up documents: one passage of 55 words stands inside other text, on a line of its own, and changed a little.
    draw = random.Random(4)

    def words(n: int) -> str:
        found = [f"w{draw.randrange(10**5)}" for _ in range(n)]
        return " ".join(w + "." if i % 9 == 8 else w for i, w in enumerate(found))

    shared = words(54) + "."
    close = shared.replace(shared.split()[30], "other")
    texts = [words(30) + " " + shared + " " + words(40), words(80) + "\n" + shared + "\n" + words(9), close, words(200), None, ""]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, start string")
    repeats = paragraph_dedup.repeated_passages(docs).cache()
    found = repeats.toPandas()
    assert set(found["doc_id"]) >= {0, 1} and not {3, 4, 5} & set(found["doc_id"])
    for r in found.itertuples():
        passage = texts[r.doc_id][r.start : r.end].split()
        assert sum(w in shared for w in passage) >= 0.8 * len(passage) and r.first_doc_id <= r.doc_id
    assert (~found["removed"]).sum() == len(found[["first_doc_id", "first_start"]].drop_duplicates())
    left = {r["doc_id"]: r["text"] for r in paragraph_dedup.without_passages(docs, repeats).collect()}
    assert left[0] == texts[0] and len(left[1]) < len(texts[1]) - len(shared) / 3
    assert len(left) == 6 and left[3] == texts[3] and left[4] is None
    assert paragraph_dedup.repeated_passages(docs.limit(0)).count() == 0


def test_every_repeated_run_of_fifty_words_is_found(spark):
    # Made-up texts: runs of 50 words inside other text, with sentences of any length, in short lines, or without sentence ends.
    draw = random.Random(6)

    def words(n: int, ends: list[str]) -> str:
        return "".join(f"w{draw.randrange(10**5)}{draw.choice(ends)}" for _ in range(n))

    texts = []
    for i in range(240):
        ends = [[" "], [" "] * 6 + ["\n"], [" "] * 12 + [". "], [" "] * 25 + [".) "]][i % 4]
        shared = words(50, ends)
        texts += [words(draw.randrange(60), ends) + shared + words(draw.randrange(60), ends) for _ in range(2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = paragraph_dedup.repeated_passages(docs).where("removed").toPandas()
    assert set(found["doc_id"]) == set(range(1, 480, 2)) and (found["first_doc_id"] == found["doc_id"] - 1).all()


def test_text_that_stands_once_is_kept(spark):
    # Made-up text: passages that begin one short sentence apart are similar, but only because they overlap.
    text = "Yes. " + " ".join(f"w{i}" for i in range(18)) + ". No. " + " ".join(f"v{i}" for i in range(18)) + "."
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert paragraph_dedup.repeated_passages(docs).count() == 0


def test_passages_after_very_many_others():
    text = "\n".join(f"{i} b c d e f g h i j k l" for i in range(300_000))
    places, _ = paragraph_dedup.passages([text], 5, 24)
    assert len(places) > 300_000 * 12 / 26 and len(text[places[-1, 2] :].split()) < 26
    assert all(len(text[start:end].split()) == 24 for _, start, end in places[:: 10_000])


def test_groups_are_those_of_all_pairs(spark):
    # Made-up texts: copies of some runs of words, many with a word changed near an end.
    draw = random.Random(8)
    runs = [[f"w{draw.randrange(10**6)}" for _ in range(60)] for _ in range(12)]
    texts = []
    for _ in range(150):
        run = list(draw.choice(runs))
        run[draw.choice([0, 1, 24, 30, 58, 59])] = f"x{draw.randrange(40)}"
        texts.append(" ".join([f"v{draw.randrange(10**6)}" for _ in range(draw.randrange(5))] + run))
    places, values = paragraph_dedup.passages(texts, 5, 24)
    sets = [set(v.tolist()) for v in values]
    group = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if group[i] != group[j] and 100 * shared >= 80 * (len(sets[i]) + len(sets[j]) - shared):
                group = [group[j] if g == group[i] else g for g in group]
    first = {}
    for (doc, start, _), g in sorted(zip(places.tolist(), group)):
        first.setdefault(g, (doc, start))
    expected = {(doc, start): first[g] for (doc, start, _), g in zip(places.tolist(), group)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r["doc_id"], r["start"]): (r["first_doc_id"], r["first_start"]) for r in paragraph_dedup.repeated_passages(docs).collect()}
    assert all(expected[place] == owner for place, owner in found.items())
    # Every passage that another document has too is found, or one of its group that it overlaps.
    ends = {(doc, start): end for doc, start, end in places.tolist()}
    several = {owner for (doc, _), owner in expected.items() if doc != owner[0]}
    for (doc, start), owner in expected.items():
        near = [s for (d, s), o in found.items() if d == doc and o == owner and s < ends[doc, start] and start < ends[d, s]]
        assert bool(near) == (owner in several)


def test_regions_to_compare_hold_different_passages_in_different_places(spark):
    # Each region's passages as document, start, end and node.
    regions = {
        1: [(1, 0, 90, 7), (2, 0, 90, 8)],
        2: [(1, 0, 90, 7), (1, 40, 130, 8)],
        3: [(1, 0, 90, 7), (1, 90, 180, 8)],
        4: [(1, 0, 90, 7), (2, 5, 95, 7), (3, 0, 90, 7)],
        5: [(-(1 << 62), 0, 90, -7), (1 << 62, 10, 100, -8)],
        6: [(4, 0, 90, 7)],
    }
    rows = [(*passage, region) for region, held in regions.items() for passage in held]
    keys = spark.createDataFrame(rows, "doc_id long, start int, end int, node long, region long")
    assert {r["region"] for r in paragraph_dedup.shared_regions(keys).collect()} == {1, 3, 5}


def test_marks_let_all_regions_and_few_others_through(spark):
    numbers = np.random.default_rng(2).integers(-(1 << 63), 1 << 63, 60_000)
    regions, others = numbers[:20_000], numbers[20_000:]
    marks = paragraph_dedup.region_marks(spark.createDataFrame([(int(n),) for n in regions], "region long"))
    assert paragraph_dedup.marked(regions, marks).all()
    assert paragraph_dedup.marked(others, marks).mean() < 0.01
    assert not paragraph_dedup.marked(others, paragraph_dedup.region_marks(spark.range(0).toDF("region"))).any()


def test_passages_are_cut_twice_at_most(spark, monkeypatch):
    cuts = []
    cut = paragraph_dedup._cut
    monkeypatch.setattr(paragraph_dedup, "_cut", lambda *args, **kwargs: cuts.append(args) or cut(*args, **kwargs))
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert paragraph_dedup.repeated_passages(docs).count() == 0 and len(cuts) == 2
