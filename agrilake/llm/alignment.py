"""Tokens of two tokenizers aligned over the same text.

Both tokenizers cut a text's bytes into tokens. Where a token of each ends at the same byte, the
tokens since the last such place form a group, the smallest stretch that both write whole.

The places are found by merging the two sorted lists of token ends. Binary searches along the
diagonals of the merge cut it into pieces of equal work that don't depend on each other, however
long single texts are. All pieces are merged side by side, step by step. Each gives the ends it
finds in both lists; put in order, these also close the groups that reach over pieces.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrilake.llm.encoding import byte_letters, encoder, in_slices

# Steps of the merge in one piece.
PIECE = 256
# Characters aligned at a time.
ALIGNED_CHARACTERS = 500_000
# Rows whose links are counted at a time: a batch of long texts holds many millions of links.
COUNTED_ROWS = 500

ALIGNED = "doc_id long, n_a long, n_b long, groups string, links binary"


class _Tokenizers:
    """Both tokenizers with the bytes of all their tokens."""

    def __init__(self, byte_level: str, pieces: str):
        from sentencepiece import SentencePieceProcessor

        self.a = encoder(byte_level, plain_specials=True)
        with open(byte_level, encoding="utf-8") as file:
            spec = json.load(file)
        vocab = spec["model"]["vocab"]
        # Without a normalizer, byte-level tokens spell the text's own bytes; they can only lack some.
        self.a_rewrites = spec.get("normalizer") is not None
        letters = {letter: byte for byte, letter in byte_letters().items()}
        self.a_bytes = [b""] * (max(vocab.values()) + 1)
        for token, place in vocab.items():
            self.a_bytes[place] = bytes(letters[c] for c in token) if all(c in letters for c in token) else b""
        self.b = SentencePieceProcessor(model_file=pieces)
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in ((i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size()))
        ]
        self.a_sizes, self.b_sizes = (np.array([*map(len, t)]) for t in (self.a_bytes, self.b_bytes))
        # Every token as it is written inside a side of a group, and at the side's end.
        self.written = [f"{i}{end}" for i in range(len(self.a_bytes)) for end in ",|"]
        self.written += [f"{i}{end}" for i in range(len(self.b_bytes)) for end in ",;"]


@cache
def _tokenizers(byte_level: str, pieces: str) -> _Tokenizers:
    return _Tokenizers(byte_level, pieces)


def common_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``a`` and in ``b`` of all numbers that both hold; both must ascend strictly."""
    work = len(a) + len(b)
    diagonals = np.arange(0, work, piece)
    # How many of ``a`` the merge has taken where it crosses each diagonal.
    low, high = np.maximum(0, diagonals - len(b)), np.minimum(diagonals, len(a))
    padded_a, padded_b = (np.append(x, np.iinfo(np.int64).max - i) for i, x in enumerate((a, b)))
    while (low < high).any():
        middle = (low + high) // 2
        further = (low < high) & (padded_a[middle] <= padded_b[np.maximum(diagonals - middle - 1, 0)])
        low, high = np.where(further, middle + 1, low), np.where(further | (low >= high), high, middle)
    i, j = low, diagonals - low
    found_a, found_b = np.full((piece, len(i)), -1), np.full((piece, len(i)), -1)
    for step in range(piece):
        next_a, next_b = padded_a[i], padded_b[j]
        both = next_a == next_b
        found_a[step, both], found_b[step, both] = i[both], j[both]
        takes_a = next_a <= next_b
        i, j = np.minimum(i + takes_a, len(a)), np.minimum(j + ~takes_a, len(b))
    found_a, found_b = found_a.T.ravel(), found_b.T.ravel()
    return found_a[found_a >= 0], found_b[found_b >= 0]


def _align(texts: list[str], tools: _Tokenizers) -> tuple[np.ndarray, np.ndarray, list[str], list[bytes]]:
    """Tokens of each text by both tokenizers, its groups as text, and its linked pairs of ids."""
    spaced = [" " + t for t in texts]
    a = [np.frombuffer(ids, "<u4") for ids in tools.a.encode(spaced)]
    b = [np.array(ids, dtype="<u4") for ids in tools.b.encode(texts, num_threads=1)]
    empty = np.empty(0, dtype="<u4")
    for i, text in enumerate(spaced):
        raw = text.encode()
        spelled = [(tools.b_bytes, b[i])] + [(tools.a_bytes, a[i])] * tools.a_rewrites
        if (
            len(text) == 1
            or tools.a_sizes[a[i]].sum() != len(raw)
            or any(b"".join(map(of.__getitem__, ids.tolist())) != raw for of, ids in spelled)
        ):
            a[i] = b[i] = empty
    sizes_a, sizes_b = np.array([*map(len, a)]), np.array([*map(len, b)])
    # One line of bytes for all texts: each begins where the one before ends.
    a, b = np.concatenate(a), np.concatenate(b)
    at_a, at_b = common_ends(np.cumsum(tools.a_sizes[a]), np.cumsum(tools.b_sizes[b]))

    # A group's tokens of the first tokenizer come before those of the second.
    ends_a, ends_b = np.zeros(len(a), dtype=bool), np.zeros(len(b), dtype=bool)
    ends_a[at_a] = ends_b[at_b] = True
    before_b = np.append(0, at_b + 1)[np.cumsum(ends_a) - ends_a]
    before_a = (at_a + 1)[np.cumsum(ends_b) - ends_b]
    codes = np.empty(len(a) + len(b), dtype=np.int64)
    codes[np.arange(len(a)) + before_b] = 2 * a.astype(np.int64) + ends_a
    codes[np.arange(len(b)) + before_a] = 2 * (b.astype(np.int64) + len(tools.a_bytes)) + ends_b
    parts = list(map(tools.written.__getitem__, codes.tolist()))
    bounds = np.cumsum([0, *(sizes_a + sizes_b)]).tolist()
    groups = ["".join(parts[s:e])[:-1] for s, e in zip(bounds, bounds[1:])]

    pairs = np.column_stack([a[at_a], b[at_b]]).astype("<u4")
    cuts = np.searchsorted(at_a, np.cumsum([0, *sizes_a])).tolist()
    return sizes_a, sizes_b, groups, [pairs[s:e].tobytes() for s, e in zip(cuts, cuts[1:])]


def aligned_tokens(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """``doc_id, n_a, n_b, groups, links`` per row: both tokenizers' tokens over each whole text.

    ``byte_level`` is a byte-level tokenizer's file, ``pieces`` a sentencepiece model that puts a
    space before a text; the first gets that space too. Names of special tokens are plain text.
    ``groups`` lists the groups' ids as ``a1,a2|b1;a3|b2,b3``. ``links`` holds, for each group, the
    two ids that end it, as unsigned 32-bit numbers.

    Null and empty texts have no tokens, nor do texts that a tokenizer doesn't give back byte for
    byte. Repeated rows get equal results; an empty table gives an empty one.
    """

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for s, e in in_slices(texts, ALIGNED_CHARACTERS):
                found = _align(texts[s:e], _tokenizers(byte_level, pieces))
                types = [pa.int64(), pa.int64(), pa.string(), pa.binary()]
                columns = [batch.column("doc_id").slice(s, e - s), *map(pa.array, found, types)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "groups", "links"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(align, ALIGNED)


def _few_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, COUNTED_ROWS):
            yield batch.slice(start, COUNTED_ROWS)


def count_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``pair, n`` of all batches together, in memory that grows with the distinct pairs only."""
    pairs, n = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    found, held = [], 0
    for batch in _few_rows(batches):
        found.append(np.unique(_pairs(batch.column("links")), return_counts=True))
        held += len(found[-1][0])
        if held > len(pairs) + 500_000:
            pairs, n = _summed([(pairs, n), *found])
            found, held = [], 0
    pairs, n = _summed([(pairs, n), *found])
    yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])


def _summed(counts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    pairs, place = np.unique(np.concatenate([p for p, _ in counts]), return_inverse=True)
    return pairs, np.bincount(place, np.concatenate([n for _, n in counts]), len(pairs)).astype(np.int64)


def link_counts(aligned: DataFrame) -> DataFrame:
    """``pair, n``: how often each pair of ids is linked; ``pair`` is both ids in one number, the first on top.

    Of two linked tokens one is the end of the other, so there are at most twice as many pairs as
    both vocabularies have bytes, however long the texts are.
    """
    return aligned.select("links").mapInArrow(count_links, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def _pairs(links: pa.Array) -> np.ndarray:
    ids = np.frombuffer(b"".join(links.to_pylist()), "<u4").astype(np.int64)
    return (ids[::2] << 32) | ids[1::2]


def scored_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` and ``count_sum`` in place of ``links``.

    ``n_best`` counts the links whose pair is the most frequent one of its second id in the whole
    table, ties included; ``count_sum`` adds up the frequencies of all links' pairs. ``aligned`` is
    read twice, so give it a written table.
    """
    counted = link_counts(aligned).orderBy("pair").toArrow()  # bounded by the vocabularies
    pairs, n = counted.column("pair").to_numpy(), counted.column("n").to_numpy()
    second = pairs & 0xFFFFFFFF
    highest = np.zeros(int(second.max(initial=0)) + 1, dtype=np.int64)
    np.maximum.at(highest, second, n)
    best = n == highest[second]
    kept = [c for c in aligned.columns if c != "links"]
    schema = aligned.select(*kept, *[F.lit(0).cast("long").alias(c) for c in ("n_links", "n_best", "count_sum")]).schema

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_rows(batches):
            links = batch.column("links")
            at = np.searchsorted(pairs, _pairs(links))
            bounds = np.cumsum([0, *(len(x) // 8 for x in links.to_pylist())])
            sums = [np.concatenate([[0], np.cumsum(x[at])])[bounds] for x in (best, n)]
            columns = [*[batch.column(c) for c in kept], *[pa.array(np.diff(x), pa.int64()) for x in (bounds, *sums)]]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return aligned.mapInArrow(score, schema)
