"""Packing, token counts and token files against the tokenizer library."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from agrilake.llm import packing, queries, token_counts, token_files
from agrilake.llm.encoding import Encoder

# Made-up texts with odd white space, marks, case and special strings.
ODD_TEXTS = [
    "", "a  b", " a", "a ", "a\n\nb", "x<|endoftext|> y", "it's a, b.. c.,", "a\x1cb c", "é x.", "\x00 a b",
    "Σας ΣΑΣ. ok", "don't. can't, 'tis", "12. 3,4 5.", "a\tb c\r\nd", "ſ İi. K", "日本. 語, a", "\n", "a \n b", "ª. ².",
    "word " * 5000, "x" * 9000, "MECLİSİ. İ.", "a\n\n<|endoftext|> b", "a\n\n\nb", "a\n\n b", "\na", " \na", "a\n b", "a\u3000b", "a, b\nc.",
]
FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def library_ids(file: str, texts: list[str]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file))
    return [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").orderBy("doc_id")
    return [r["text"] or "" for r in docs.select("text").collect()]


@pytest.mark.parametrize("file", FILES)
def test_encoder_gives_the_library_ids(file, texts):
    encoder = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], file))
    for batch in (ODD_TEXTS, texts, ODD_TEXTS):
        found = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(batch)]
        assert found == library_ids(file, batch)


@pytest.mark.parametrize("file", FILES)
def test_signs_after_a_word_are_encoded_once(file, monkeypatch):
    encoder = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], file))
    asked, whole = [], encoder._whole
    monkeypatch.setattr(encoder, "_whole", lambda texts: asked.extend(texts) or whole(texts))
    batch = ["house&&& Garden&&& house,$$$ garden.", "été... it's house&&&"]
    for _ in range(2):
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(batch)] == library_ids(file, batch)
    assert sorted(t.strip() for t in asked) == ["&&&", ",$$$", ".", "...", "it's"]


def test_cutting_leaves_no_words_in_memory():
    path = os.path.join(os.environ["TOKENIZER_DIR"], FILES[0])
    encoder = Encoder(path)
    before = encoder.encode(["some words, some more"])
    assert encoder._known
    encoder.forget()
    assert not encoder._known and encoder.encode(["some words, some more"]) == before


def test_every_sequence_is_filled_without_gaps(spark, small_dir, texts):
    placed = queries.packed_sequences(spark, small_dir).toPandas()
    expected = library_ids(FILES[0], texts)
    by_doc = placed.sort_values(["doc_id", "piece"]).groupby("doc_id")
    assert len(by_doc) == len(texts)
    for doc_id, rows in by_doc:
        ids = expected[doc_id] + [0]
        assert rows["length"].sum() == len(ids)
        assert (len(rows) == 1) == (len(ids) <= 2048) and (rows["length"].iloc[1:] == 2048).all()
        for _, r in rows.iterrows():
            assert r["ids_crc32"] == crc(ids[r["start"] : r["start"] + r["length"]])
    for _, rows in placed.sort_values("offset").groupby("sequence_id"):
        assert rows["offset"].tolist() == [0, *rows["length"].cumsum().tolist()[:-1]]
        assert rows["length"].sum() <= 2048
    assert placed["sequence_id"].nunique() <= 1.01 * placed["length"].sum() / 2048 + 1


@pytest.mark.parametrize("seed", range(6))
def test_plan_uses_every_piece_once(seed):
    draw = np.random.default_rng(seed)
    room = 64
    counts = draw.integers(0, [3, 50, 100_000][seed % 3], room + 1) * (draw.random(room + 1) < 0.6)
    counts[0] = 0
    used = np.zeros_like(counts)
    plan = packing.plan_sequences(counts)
    for times, lengths in plan:
        assert times > 0 and sum(lengths) <= room
        np.add.at(used, lengths, times)
    assert (used == counts).all()


def test_packing_empty_and_repeated_documents(spark):
    schema = "doc_id long, text string, length string, offset int"
    tokenizer = queries.tokenizer_file(FILES[0])
    rows = [(1, None, "x", 1), (1, None, "x", 1), (None, "some words", None, None), (2, "", "y", 2)]
    pieces = packing.cut_pieces(spark.createDataFrame(rows, schema), tokenizer).cache()
    placed = packing.place_pieces(pieces).collect()
    assert len(placed) == 4 and {r["sequence_id"] for r in placed} == {0}
    assert packing.place_pieces(packing.cut_pieces(spark.createDataFrame([], schema), tokenizer)).count() == 0


def test_token_counts_of_prefixes(spark):
    rows = [(i, t, "extra") for i, t in enumerate(ODD_TEXTS)] + [(99, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, counts string")
    counted = token_counts.prefix_counts(docs, queries.tokenizer_file(FILES[1]))
    ends, counts = F.col("ends"), F.col("counts")
    found = counted.select(
        "*",
        token_counts.total_tokens(counts).alias("total"),
        token_counts.characters_within(ends, counts, 3).alias("fits"),
    ).collect()
    for r in found:
        text = ODD_TEXTS[r["doc_id"]] if r["doc_id"] < 99 else ""
        assert r["n_bytes"] == len(text.encode()) and r["ends"][-1] == len(text)
        prefixes = [text[:end] for end in r["ends"][:50]]
        assert r["counts"][:50] == [len(ids) for ids in library_ids(FILES[1], prefixes)]
        assert r["total"] == len(library_ids(FILES[1], [text])[0])
        assert len(library_ids(FILES[1], [text[: r["fits"]]])[0]) <= 3


def test_token_files_round_trip(spark, small_dir, texts):
    index = queries.token_file_index(spark, small_dir).orderBy("doc_id").collect()
    start = 0
    for r, ids in zip(index, library_ids(FILES[1], texts), strict=True):
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids) + 1, crc(ids + [1]))
        start += len(ids) + 1


@pytest.mark.parametrize("n", [1, 31, 32_768, 32_769, 100_001])
def test_segment_round_trip(n):
    draw = np.random.default_rng(n)
    ids = np.minimum(draw.zipf(1.3, n), 49_407).astype("<u4")
    segment = token_files.encode_segment(ids) | {"n_tokens": n}
    assert (token_files.decode_segment(segment) == ids).all()
    segment["checksums"][0] ^= 1
    with pytest.raises(ValueError, match="checksum"):
        token_files.decode_segment(segment)


@pytest.mark.parametrize("largest", [9, token_files.MOST_COUNTED, 2**32 - 1])
def test_segment_with_ids_of_any_size(largest):
    ids = np.array([3, largest, 0, 3, largest - 1, 3], dtype="<u4")
    segment = token_files.encode_segment(ids) | {"n_tokens": len(ids)}
    assert np.frombuffer(segment["symbols"], "<u4").tolist() == [0, 3, largest - 1, largest]
    assert (token_files.decode_segment(segment) == ids).all()


def test_token_files_of_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(docs, str(tmp_path / "none"), queries.tokenizer_file(FILES[1]), end_id=1)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_plan_stays_short_with_many_pieces():
    counts = np.zeros(2049, dtype=np.int64)
    counts[[1000, 524, 300]] = 100_000, 150_000, 70_000
    plan = packing.plan_sequences(counts)
    placed = np.zeros_like(counts)
    for times, lengths in plan:
        assert sum(lengths) <= 2048
        np.add.at(placed, lengths, times)
    assert (placed == counts).all() and len(plan) < 20
