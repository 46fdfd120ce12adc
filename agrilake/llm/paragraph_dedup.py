"""Passages that repeat across documents, found by MinHash banding.

A passage is a run of some words. Passages begin at words picked by their hash among those around
them, so that a text gets the same ones wherever it stands, and every repeated run of 50 words
holds at least one whole passage.

Each passage gets a few band keys from the least hashes of its shingles. Passages that share a key
are compared exactly, those similar enough are linked, and each group of linked passages keeps
its first one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrilake.llm import shingles
from agrilake.llm.components import components
from agrilake.llm.encoding import in_slices
from agrilake.llm.jaccard_join import linked_sets, maybe_in
from agrilake.sources.storage import written

# Among so many words in a row, one begins a passage; with 24 words a passage fits into any run of 49.
WINDOW = 26
# Least hashes in a band. Unrelated passages share no shingle, so few are enough.
BAND_ROWS = 2
# Chance to miss a pair of different passages at the limit; equal ones are never missed.
MISSED = 0.002
# Where in a region's number the bits begin that place its marks in the filter.
MARK_SHIFTS = (0, 11, 22, 33)


def passages(texts: list[str], words: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """All passages of the texts: ``text, start, end`` (characters), and their shingles, sorted.

    A text of fewer than ``size`` words has none.
    """
    full, hashes, bounds = shingles.running_shingles(texts, words)
    chars = np.frombuffer("\n".join(texts).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    space = np.concatenate([[True], (chars == 32) | ((chars >= 9) & (chars <= 13)), [True]])
    begins, ends = np.flatnonzero(space[:-1] & ~space[1:]), np.flatnonzero(~space[:-1] & space[1:])
    picked = [np.empty(0, dtype=np.int64)]
    for first, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        places = stop - first - size + 1
        if places > 0:
            windows = np.lib.stride_tricks.sliding_window_view(full[first : first + places], min(WINDOW, places))
            picked.append(np.unique(first + np.arange(len(windows)) + windows.argmin(axis=1)))
    starts = np.concatenate(picked)
    text = np.searchsorted(bounds, starts, side="right") - 1
    offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])[text]
    places = np.column_stack([text, begins[starts] - offsets, ends[starts + size - 1] - offsets])
    return places, np.sort(full[starts[:, None] + np.arange(size - words + 1)], axis=1)


def band_keys(values: np.ndarray, similarity: float) -> np.ndarray:
    """Keys of each passage, enough that a pair at ``similarity`` shares one but for ``MISSED``."""
    bands = shingles.bands_for(similarity, BAND_ROWS, MISSED)
    keys = np.zeros((len(values), bands), dtype=np.uint64)
    for i in range(bands * BAND_ROWS):
        factor = np.uint64((2 * i + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        keys[:, i // BAND_ROWS] += shingles.mixed((values * factor).min(axis=1) + np.uint64(i))
    return shingles.mixed(keys).view(np.int64)


def region_marks(regions: DataFrame) -> np.ndarray:
    """A Bloom filter of ``regions``: 16 bits or more for each, of which it sets four, but 64 MB at most."""
    bits = min(29, max(16, (16 * regions.count()).bit_length()))
    bit = F.explode(F.array(*[F.shiftright("region", s).bitwiseAND(F.lit((1 << bits) - 1)) for s in MARK_SHIFTS])).alias("bit")
    ones = F.expr("bit_or(shiftleft(1L, CAST(bit & 63 AS int)))").alias("ones")
    words = regions.select(bit).groupBy(F.expr("shiftright(bit, 6)").alias("word")).agg(ones).toArrow()
    marks = np.zeros((1 << bits) // 64, dtype=np.int64)
    marks[words.column("word").to_numpy()] = words.column("ones").to_numpy()
    return marks


def marked(keys: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Which keys may be regions of ``marks``: all that are, and few others."""
    found = np.ones(keys.shape, dtype=bool)
    for shift in MARK_SHIFTS:
        bit = keys >> shift
        found &= (marks[(bit >> 6) & (len(marks) - 1)] >> (bit & 63)) & 1 == 1
    return found


def _cut(docs: DataFrame, words: int, size: int, percent: int, marks: np.ndarray | None = None) -> DataFrame:
    """Every passage's place and ``node``, which equal passages share, with its ``keys`` for ``percent``.

    With ``marks`` only the marked keys stay, and passages that have any come with their distinct shingles.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ids = batch.column("text").to_pylist(), batch.column("doc_id").to_numpy()
            for a, b in in_slices(texts, 1_000_000):
                places, values = passages(texts[a:b], words, size)
                new = np.ones(values.shape, dtype=bool)
                new[:, 1:] = values[:, 1:] != values[:, :-1]
                node = pa.array(shingles.mixed((shingles.mixed(values) * new).sum(axis=1, dtype=np.uint64)).view(np.int64))
                keys = band_keys(values, percent / 100)
                kept = np.ones(keys.shape, dtype=bool) if marks is None else marked(keys, marks)
                ends = pa.array(np.cumsum([0, *kept.sum(axis=1)]), pa.int32())
                columns = [pa.array(ids[a:b][places[:, 0]]), *(pa.array(places[:, i], pa.int32()) for i in (1, 2)), node]
                columns.append(pa.ListArray.from_arrays(ends, pa.array(keys[kept])))
                if marks is not None:
                    held = [v[n].astype("<u8").tobytes() if k else None for v, n, k in zip(values, new, kept.any(axis=1))]
                    columns += [pa.array(new.sum(axis=1)), pa.array(held, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names[: len(columns)])

    names = ["doc_id", "start", "end", "node", "keys", "n_shingles", "shingles"]
    texts = docs.where("text is not null and doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    keyed = "doc_id long, start int, end int, node long, keys array<long>"
    return texts.mapInArrow(cut, keyed if marks is None else f"{keyed}, n_shingles long, shingles binary")


def shared_regions(keys: DataFrame) -> DataFrame:
    """The regions of ``doc_id, start, end, node, region`` with different nodes that don't all overlap in one place.

    Every passage of the table is shuffled here once for each of its keys, so little is kept of it:
    32 bits of its node, and where it lies on one long line that holds all documents, placed by hash.
    Two documents lie in the same place there, or two nodes look alike, with a chance near one in a million.
    """
    short, line = (F.col(c).bitwiseAND(F.lit(0xFFFFFFFF)).alias("node") for c in ("node", "_line"))
    keys = keys.withColumn("_line", F.xxhash64("doc_id"))
    lying = keys.select("region", short, (line + F.col("start")).alias("start"), (line + F.col("end")).alias("end"))
    different = F.expr("min(node) != max(node) AND max(start) >= min(end)")
    return lying.groupBy("region").agg(different.alias("different")).where("different").select("region")


def _apart(spans: pd.Series) -> pd.Series:
    """Each document's spans in order, without those that overlap one before."""
    kept = []
    for row in spans:
        end, apart = 0, []
        for span in sorted(row, key=lambda s: s["start"]):
            if span["start"] >= end:
                apart.append(span)
                end = span["end"]
        kept.append(apart)
    return pd.Series(kept, dtype=object)


def regions_apart(chosen: DataFrame) -> DataFrame:
    """``chosen`` without the regions whose nodes are all those of another region, which stays.

    Similar passages share several keys and would be compared once for each. ``chosen`` has distinct
    rows of ``region`` and ``node``. Regions are told apart by 128 bits over their nodes.
    """
    nodes = [F.expr(f"bit_xor(xxhash64(node, {seed}))").alias(f"nodes_{seed}") for seed in (0, 1)]
    named = chosen.groupBy("region").agg(*nodes)
    return chosen.join(named.groupBy("nodes_0", "nodes_1").agg(F.min("region").alias("region")), "region", "left_semi")


def repeated_passages(docs: DataFrame, words: int = 5, percent: int = 80, size: int = 24) -> DataFrame:
    """Passages of ``size`` words that stand in the table more than once, one row each.

    Returns ``doc_id, start, end`` (characters, end exclusive), ``first_doc_id`` and
    ``first_start``, where the group's first passage stands, and ``removed``, false for that one.
    Passages link at ``percent`` similarity of their ``words``-word shingles; ``size`` must not be
    below ``words``. Passages of different groups may overlap. Null texts and rows without
    ``doc_id`` have no passages, and an empty table gives none. ``doc_id`` must be unique.
    """
    # Equal passages are one node. Only different ones that share a key need comparing, and only
    # where they don't all overlap in one place.
    # The texts are cut twice: writing all keys and shingles would take several times their size.
    keys = _cut(docs, words, size, percent).select("doc_id", "start", "end", "node", F.explode("keys").alias("region"))
    shared = written(shared_regions(keys))
    found = written(_cut(docs, words, size, percent, region_marks(shared)))
    near = found.select("node", F.explode("keys").alias("region")).distinct()
    chosen = written(regions_apart(written(near.join(shared, "region"))))
    sets = found.where("shingles is not null").select("node", "n_shingles", "shingles")
    sets = maybe_in(sets, "node", chosen).dropDuplicates(["node"])
    members = written(chosen.join(written(sets), "node").select("region", "node", "n_shingles", "shingles"))
    named = written(components(linked_sets(members, percent)))

    places = found.select("doc_id", "start", "end", "node").join(named, "node", "left")
    places = written(places.select("doc_id", "start", "end", F.coalesce("component", "node").alias("component")))
    several = written(places.groupBy("component").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("component"))
    apart = F.pandas_udf(_apart, "array<struct<start: int, end: int>>")
    by_doc = places.join(several, "component").groupBy("component", "doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    places = written(by_doc.select("component", "doc_id", F.explode(apart("spans")).alias("span")))
    place = F.struct("doc_id", "span.start")
    first = written(places.groupBy("component").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    return places.join(first, "component").select(
        "doc_id",
        "span.start",
        "span.end",
        F.col("first.doc_id").alias("first_doc_id"),
        F.col("first.start").alias("first_start"),
        (place != F.col("first")).alias("removed"),
    )


def without_passages(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    """``docs`` with the removed passages cut out of ``text``; all other columns and rows stay."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        kept = []
        for text, removed in zip(texts, spans):
            if text is not None and removed is not None:
                parts, at = [], 0
                for s in removed:  # spans may overlap
                    parts.append(text[at : s["start"]])
                    at = max(at, s["end"])
                text = "".join([*parts, text[at:]]) if at else text
            kept.append(text)
        return pd.Series(kept, dtype=object)

    spans = F.array_sort(F.collect_list(F.struct("start", "end"))).alias("_removed")
    by_doc = repeats.where("removed").groupBy(F.col("doc_id").alias("_doc")).agg(spans)
    joined = docs.join(by_doc, F.col("doc_id") == F.col("_doc"), "left")
    return joined.withColumn("text", cut("text", "_removed")).select(docs.columns)
