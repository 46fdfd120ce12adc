"""Personal data against Python's regular expressions, and the judgement of proposals."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from agrilake.llm import pii, queries

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Made-up texts for the test; none of the numbers or addresses belongs to anyone.
TEXTS = [
    "a@b.c_d@e.f x.y+z@mail.example.com, no@dot and @a.b",
    "1.2.3.4.5.6.7.8 256.1.1.1 001.002.003.0255 9.9.9.9",
    "4111 1111 1111 1111 and 4111-1111-1111-1112, 5500 0000 0000 0004.",
    "+1 (988) 555-2485 +12 34 +49 30 1234567890123456 ü +1.2.3.4.5.6.7.8.9",
    "é" * 50 + "𝄞 anna@example.org 10.0.0.1",
    "", None, "no data here", "1 " * 4000, "a" * 30_000, "a.b@" * 2000, "ask tel. (415) 555-0134 or lee [at] shop [dot] org",
    "the date 2020-11-12 and 12 34 56",
]


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text: str) -> list[tuple]:
    found = []
    for place, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if (
                kind == "email"
                or kind == "ip" and all(int(p) <= 255 for p in m.group().split("."))
                or kind == "card" and 12 <= len(digits) <= 19 and luhn(digits)
                or kind == "phone" and 9 <= len(digits) <= 15
            ):
                found.append((m.start(), place, m.end()))
    return sorted(found)


def named(spans: list[tuple]) -> str:
    return ",".join(f"{pii.KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def test_certain_spans_of_odd_texts(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, spans string")
    for row in pii.with_spans(docs).collect():
        expected = plain_spans(row["text"] or "")
        assert [tuple(s) for s in row["certain_spans"]] == expected, row["text"]
        assert set(map(tuple, row["spans"])) >= set(expected)


@pytest.mark.parametrize("table", ["small_dir", "odd_dir"])
def test_personal_data_of_documents(spark, request, table):
    table_dir = request.getfixturevalue(table)
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{table_dir}/documents.parquet").collect()}
    rows = queries.personal_data(spark, table_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = plain_spans(texts[row["doc_id"]])
        assert row["base_sha256"] == hashlib.sha256(named(expected).encode()).hexdigest()
        assert [row[f"n_{k}"] for k in pii.KINDS] == [sum(s[1] == i for s in expected) for i in range(4)]
        assert set(row["spans"].split(",")) >= set(named(expected).split(","))


def test_trees_select_spelled_out_data(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS[-2:])), "doc_id long, text string")
    found = pii.with_spans(docs).withColumn("redacted", pii.redacted(F.col("text"), F.col("spans"))).orderBy("doc_id")
    personal, other = (r["redacted"] for r in found.collect())
    assert personal == "ask tel. [PHONE] or [EMAIL]" and other == TEXTS[-1]


def test_numbers_beside_other_numbers(spark):
    # Made-up texts with a well-known test card number and private addresses.
    texts = ["é 12 4111111111111111", "4111 1111 1111 1111 12 27 x", "300.10.0.0.1", "no 7.10.0.0.1 here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in pii.with_spans(docs).withColumn("redacted", pii.redacted(F.col("text"), F.col("spans"))).collect()}
    for i, (kind, start, end) in enumerate([(2, 5, 21), (2, 0, 19), (1, 4, 12), (1, 5, 13)]):
        assert (start, kind, end) in set(map(tuple, found[i]["spans"])), texts[i]
    assert found[0]["redacted"] == "é 12 [CARD]" and found[2]["redacted"] == "300.[IP]"


def test_judgement_on_other_examples(spark):
    later = pii.example_spans(spark, 24_000).where("id >= 12000")
    seen = pii.features(*map(F.col, ["kind", "value", "before", "after"]))
    rows = later.select(pii.is_selected(F.col("kind"), seen).alias("chosen"), "label").toPandas()
    assert rows[rows["chosen"]]["label"].mean() > 0.98 and rows[rows["label"] == 1]["chosen"].mean() > 0.8


def test_tables_of_numbers_stay(spark):
    # Made-up rows of random numbers, and the same rows with a valid card number among words after them.
    draw = random.Random(4)
    layouts = [lambda: 4, lambda: 16, lambda: draw.randint(1, 7), lambda: 3]
    rows = [" ".join(str(draw.randrange(10 ** (n - 1), 10**n)) for n in [size() for _ in range(20)]) for size in layouts for _ in range(500)]
    planted = [f"{row} paid with 12 4111 1111 1111 1111 today" for row in rows]
    docs = spark.createDataFrame(list(enumerate(rows + planted)), "doc_id long, text string")
    found = [r["spans"] for r in pii.with_spans(docs).orderBy("doc_id").collect()]
    assert sum(map(bool, found[:2000])) < 20
    for text, spans in zip(planted, found[2000:]):
        at = text.index("4111 1111 1111 1111 today")
        assert (at, 2, at + 19) in set(map(tuple, spans))


def test_parts_of_long_texts(spark):
    # Made-up addresses and numbers with words, punctuation and line ends between them.
    draw = random.Random(9)
    pieces = ["a.b@c.de", "10.1.2.3", "4111 1111 1111 1111", "+1 (988) 555-2485", "word", "é", "x - 7", "lee (at) shop.com"]
    text = "".join(draw.choice(pieces) + draw.choice([" ", " ", ", ", "\n"]) for _ in range(6000))
    row = pii.with_spans(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [tuple(s) for s in row["certain_spans"]] == plain_spans(text)


def test_overlapping_spans_leave_nothing(spark):
    spans = F.expr("array(struct(2 AS start, 3 AS kind, 6 AS end), struct(4 AS start, 2 AS kind, 8 AS end))")
    text = spark.createDataFrame([("ab123456cd",)], "text string")
    assert text.select(pii.redacted(F.col("text"), spans)).first()[0] == "ab[PHONE]cd"
