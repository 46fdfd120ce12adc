"""Toxicity: the automaton against edit distances, and accuracy on held-out labels."""

from __future__ import annotations

import itertools

import pytest

from agrilake.llm import queries, toxicity


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_accepts_one_edit_after_the_first_letter():
    terms = ["abcab", "abbba", "cab"]
    automaton = toxicity.build_automaton(terms)
    for n in range(1, 7):
        for word in map("".join, itertools.product("abc", repeat=n)):
            _, _, kinds, _ = toxicity.find_terms(word, automaton)
            close = any(len(t) >= 5 and edits(word[1:], t[1:]) == 1 and word[0] == t[0] for t in terms)
            assert kinds.tolist() == ([2] if word in terms else [1] if close else []), word


def test_stems_match_what_begins_with_them():
    automaton = toxicity.build_automaton(["clown"], ["abcd"])
    starts, ends, kinds, n_words = toxicity.find_terms("abcd Abcdé abc xabcd clown clowns", automaton)
    assert dict(zip(starts.tolist(), kinds.tolist())) == {0: 3, 5: 3, 21: 2, 27: 1} and n_words == 6


def test_quotation_counts_less_than_abuse(spark):
    # Made-up sentences for the test.
    texts = ["you are an idiot and a moron", 'he wrote "idiot" and "moron" on it', "a plain text", "", None, "you idiott"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    score = toxicity.toxicity_score(docs["text"], toxicity.fit(docs, labels))
    scores = [r[0] for r in docs.orderBy("doc_id").select(score).collect()]
    assert scores[0] > 0.7 > scores[1] and scores[5] > scores[2]
    assert scores[2] == scores[3] == scores[4] < 0.3


def test_held_out_accuracy(spark, data_root):
    table_dir = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{table_dir}/labels.parquet").select("doc_id", "toxic")
    rows = queries.toxicity_scores(spark, table_dir).where("held_out").join(labels, "doc_id").toPandas()
    assert ((rows["score"] >= 0) & (rows["score"] <= 1)).all()
    assert (rows["predicted"] == rows["toxic"]).mean() > 0.97
    caught = rows[rows["toxic"] == 1]["predicted"].mean()
    false_alarms = rows[rows["toxic"] == 0]["predicted"].mean()
    # Abuse in other languages is learned from about forty labelled documents each.
    assert caught > 0.9 and false_alarms < 0.01


# Made-up words that mark a text as abusive, ordinary words, and what joins words, by script.
SCRIPTS = {
    "cyrillic": (["Дурбан", "дурбаны", "дурбанка"], ["дом", "Река", "поле", "ветер", "город", "книга", "утро", "снег"], " "),
    "chinese": (["坏坏坏", "坏坏坏人", "坏坏坏事"], ["天气", "河流", "城市", "早上", "书本", "山水", "学校", "花园"], "，"),
    "no words": (["", "!"], ["", "1 2", "..."], " "),
}


@pytest.mark.parametrize("script", SCRIPTS)
@pytest.mark.parametrize("others", [*SCRIPTS, "latin"])
def test_abuse_is_learned_in_any_script(spark, script, others):
    abusive, plain, space = SCRIPTS[script]
    clean = ["house", "river", "field", "wind", "town", "book", "snow", "morning"] if others == "latin" else SCRIPTS[others][1]
    rows = []
    for i in range(60):
        words = [plain[i % len(plain)], abusive[i % len(abusive)], plain[i * 5 % len(plain)], abusive[i * 3 % len(abusive)]]
        rows.append((2 * i, space.join(words), 1))
        rows.append((2 * i + 1, " ".join(clean[i // step % len(clean)] for step in (1, 8, 3, 5)), 0))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    found = docs.select("toxic", toxicity.toxicity_score(docs["text"], model).alias("score")).collect()
    assert len(found) == len(rows) and all(0 <= r["score"] <= 1 for r in found)
    if "no words" not in (script, others):
        assert all((r["score"] >= 0.7) == bool(r["toxic"]) for r in found)
