"""Aligned tokens against a plain walk over both libraries' tokens."""

from __future__ import annotations

import hashlib
import json
import os
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from agrilake.llm import alignment, queries
from agrilake.llm.encoding import byte_letters

# Made-up texts with odd spaces, special tokens' names and characters that one tokenizer rewrites.
ODD_TEXTS = [None, "", " ", "a", "  two  spaces ", "<|endoftext|> </s> <s>", "日本語 🙂", "a\n\nb\tc\r\n", "▁x", "é é", "\x00", "word " * 3000, "x" * 5000]


def file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected(texts: list[str | None]) -> list[tuple]:
    first = Tokenizer.from_file(file("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=file("piece_bpe_32k.model"))
    with open(file("byte_bpe_50k.json"), encoding="utf-8") as f:
        names = {i: token for token, i in json.load(f)["model"]["vocab"].items()}
    letters = {letter: byte for byte, letter in byte_letters().items()}
    documents, counts = [], Counter()
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in names[i]) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, second.id_to_piece(i)) for i in b)]
        if b"".join(a_bytes) != b"".join(b_bytes) or b"".join(a_bytes) != (" " + (text or "")).encode():
            a = b = a_bytes = b_bytes = []
        a_ends, b_ends = np.cumsum([*map(len, a_bytes)]).tolist(), np.cumsum([*map(len, b_bytes)]).tolist()
        groups, links, i, j = [], [], 0, 0
        for end in sorted(set(a_ends) & set(b_ends)):
            p, q = a_ends.index(end, i) + 1, b_ends.index(end, j) + 1
            groups.append(",".join(map(str, a[i:p])) + "|" + ",".join(map(str, b[j:q])))
            links.append((a[p - 1], b[q - 1]))
            i, j = p, q
        counts.update(links)
        documents.append((len(a), len(b), groups, links))
    best = defaultdict(int)
    for (_, second_id), n in counts.items():
        best[second_id] = max(best[second_id], n)
    return [
        (a, b, len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for a, b, groups, links in documents
    ]


@pytest.mark.parametrize("piece", [1, 7, 256])
def test_common_ends(piece):
    draw = np.random.default_rng(piece)
    for size in [0, 1, 5, 400]:
        a, b = (np.flatnonzero(draw.random(size * 2) < share) for share in (0.5, 0.2))
        i, j = alignment.common_ends(a, b, piece)
        assert a[i].tolist() == b[j].tolist() == np.intersect1d(a, b).tolist()


def test_whole_tables_and_odd_texts(spark, small_dir, tmp_path):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    rows = [(r["doc_id"], r["text"]) for r in docs] + [(1_000_000 + i, t) for i, t in enumerate(ODD_TEXTS)] + [(1_000_003, "a")]
    spark.createDataFrame([(*r, "mine") for r in rows], "doc_id long, text string, links string").write.parquet(f"{tmp_path}/documents.parquet")
    found = sorted(tuple(r) for r in queries.aligned_token_groups(spark, str(tmp_path)).collect())
    assert found == sorted((doc_id, *values) for (doc_id, _), values in zip(rows, expected([t for _, t in rows])))


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.aligned_token_groups(spark, str(tmp_path)).count() == 0


def test_links_are_counted_in_little_memory():
    # Made-up links of 2,000 long texts in one batch, between few distinct ids.
    links = np.random.default_rng(3).integers(0, 50, (2000, 1000, 2), dtype=np.uint32)
    batch = pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in links], pa.binary())], ["links"])
    tracemalloc.start()
    (counted,) = alignment.count_links([batch, batch])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 2 * links.nbytes
    pairs, n = np.unique(links.reshape(-1, 2).astype(np.int64) @ [1 << 32, 1], return_counts=True)
    assert counted.column("pair").to_pylist() == pairs.tolist()
    assert counted.column("n").to_pylist() == (2 * n).tolist()
