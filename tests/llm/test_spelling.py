"""Spelling variants against comparing all pairs of words."""

from __future__ import annotations

import numpy as np
import pytest

from agrilake.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    short, long = sorted([a, b], key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(counts: dict[str, int], times: int = 5) -> dict[str, tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= times * counts[word] else None
    rows = {}
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows[word] = (form[word], root, counts[word], len(near[word]), counts[form[word]] if form[word] else None)
    return rows


def made_up_words(seed: int, size: int) -> list[str]:
    """Words of few syllables, with many anagrams, and words one or two edits away from them."""
    draw = np.random.default_rng(seed)
    words = {"".join(draw.choice(["th", "er", "in", "é", "ll", "ñ", "j"], draw.integers(2, 6))) for _ in range(size)}
    for word in sorted(words):
        for _ in range(draw.integers(0, 3)):
            at, letter = draw.integers(0, len(word)), draw.choice(list("thexé÷"))
            word = word[:at] + draw.choice([letter, ""]) + word[at + draw.integers(0, 2) :]
            words.add(word)
    return sorted(words - {""})


@pytest.mark.parametrize("seed", range(3))
def test_near_words_are_those_of_all_pairs(seed, monkeypatch):
    monkeypatch.setattr(spelling, "LEAF_PAIRS", [2048, 1, 50][seed])
    words = made_up_words(seed, 250)
    a, b = spelling.near_words(words, np.zeros(len(words), dtype=bool))
    found = sorted((min(i, j), max(i, j)) for i, j in zip(a.tolist(), b.tolist()))
    assert found == [(i, j) for i in range(len(words)) for j in range(i + 1, len(words)) if one_edit(words[i], words[j])]


@pytest.mark.parametrize("part_words", [4096, 12, 1])
def test_variants_in_one_part_or_many(spark, monkeypatch, part_words):
    monkeypatch.setattr(spelling, "PART_WORDS", part_words)
    draw = np.random.default_rng(part_words)
    words = {w: int(n) for w, n in zip(made_up_words(9, 60), 5 * draw.integers(1, 5, 1000) ** 4)}
    words |= {"x" * 3000: 7, "x" * 2999: 70, "spelled": 40_000}
    rows = spark.createDataFrame([*words.items(), (None, 9), ("rarely", 4)], "word string, n long")
    found = spelling.spelling_variants(rows).collect()
    assert {r["word"]: tuple(r)[1:] for r in found} == expected(words)
    assert len(found) == len(words)


def test_word_counts_of_odd_texts(spark):
    texts = ["Spelling spelling, SPELLING's", None, "", "ÀÉÎõöÿ àéîõöÿ short", "spelling\x00spelling1spelling_x", "日本語日本語 a×bcd÷e"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    found = {r["word"]: r["n"] for r in spelling.word_counts(docs).collect()}
    assert found == {"spelling": 6, "ÀÉÎõöÿ": 1, "àéîõöÿ": 1, "a×bcd÷e": 1}
    assert spelling.spelling_variants(spelling.word_counts(docs.limit(0))).count() == 0
