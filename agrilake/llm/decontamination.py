"""Passages of benchmark texts found inside documents, by Wu and Manber's multi-pattern search.

Texts become lower-case words with single spaces between them. The patterns are all windows of
some consecutive words of the benchmark items. A table tells for the last few bytes before any
position how far the next possible end of a pattern's beginning is, and the search jumps that
far. Where it can't jump, a bucket of patterns with the same suffix is looked up, and those are
compared byte by byte.

Patterns of similar length share a search, so that a short one doesn't shorten all jumps. Many
stretches of text are searched side by side, each with its own position.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrilake.llm.encoding import in_slices
from agrilake.llm.shingles import mixed
from agrilake.sources.storage import written

# Bytes of item texts searched for in one pass over the documents; more items take more passes.
PASS_BYTES = 4_000_000
# Bits of the hash that picks a jump.
JUMP_BITS = 20
# Bytes that one position has to cover.
STRETCH = 1024

_LETTERS = frozenset(b"abcdefghijklmnopqrstuvwxyz0123456789")
_WORDS_ONLY = bytes(c if c >= 128 or c in _LETTERS else 32 for c in range(256))
_PAD = b"\n" * 8
_ODD = np.uint64(0x9E3779B97F4A7C15)
_EDGE = pa.list_(pa.int32())


def spaced_words(text: str) -> bytes:
    """A text's words in UTF-8, A-Z in lower case, with one space before, between and after them."""
    words = text.encode("utf-8").lower().translate(_WORDS_ONLY).split()
    return b" %b " % b" ".join(words) if words else b" "


def _joined(texts: list[str]) -> tuple[bytes, np.ndarray, np.ndarray]:
    """All texts' words on a line each, the places of all spaces, and each text's first space (one more at the end)."""
    lines = [spaced_words(t) for t in texts]
    data = _PAD + b"\n".join(lines) + _PAD
    spaces = np.flatnonzero(np.frombuffer(data, np.uint8) == 32)
    return data, spaces, np.cumsum([0, *(line.count(b" ") for line in lines)])


def _eights(data: bytes) -> np.ndarray:
    """The eight bytes from each place on as one number."""
    return np.ndarray(len(data) - 7, dtype="<u8", buffer=data, strides=(1,))


def _window_names(data: bytes, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the bytes between places; equal stretches have equal ones."""
    steps = np.full(len(data) + 1, _ODD, dtype=np.uint64)
    back = np.full(len(data) + 1, pow(int(_ODD), -1, 1 << 64), dtype=np.uint64)
    steps[0] = back[0] = 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((np.frombuffer(data, np.uint8) + np.uint64(1)) * np.cumprod(steps)[:-1], out=sums[1:])
    return mixed((sums[ends] - sums[begins]) * np.cumprod(back)[begins])


class _Search:
    """Tables for patterns of similar length, given by their places in ``data``."""

    def __init__(self, data: bytes, begins: np.ndarray, lengths: np.ndarray, names: np.ndarray):
        self.shortest = least = int(lengths.min())
        block = min(8, least // 2 + 1)
        self.spare = np.uint64(8 * (8 - block))
        eights = _eights(data)
        self.jumps = np.full(1 << JUMP_BITS, least - block + 1, dtype=np.int32)
        # Later blocks allow shorter jumps and overwrite earlier ones.
        for end in range(block, least + 1):
            self.jumps[self._slot(eights, begins + end)] = least - end
        keys = self._bucket(eights, begins)
        order = np.argsort(keys, kind="stable")
        self.keys, self.begins, self.lengths, self.names = keys[order], begins[order], lengths[order], names[order]

    def _slot(self, eights: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return ((eights[ends - 8] >> self.spare) * _ODD) >> np.uint64(64 - JUMP_BITS)

    def _bucket(self, eights: np.ndarray, begins: np.ndarray) -> np.ndarray:
        suffix = eights[begins + self.shortest - 8] >> self.spare
        return mixed(suffix * _ODD + (eights[begins] if self.shortest >= 8 else np.uint64(0)))

    def occurrences(self, text: bytes, own: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Where patterns begin in ``text``, and their names; ``own`` is the data the tables were made from."""
        eights, stop = _eights(text), len(text) - 7
        at = np.arange(8 + self.shortest, stop, STRETCH)
        ends = np.minimum(at + STRETCH, stop)
        stops = [np.empty(0, dtype=np.int64)]
        while len(at):
            jump = self.jumps[self._slot(eights, at)]
            stops.append(at[jump == 0])
            at = at + np.maximum(jump, 1)
            on = at < ends
            at, ends = at[on], ends[on]
        begins = np.concatenate(stops) - self.shortest
        keys = self._bucket(eights, begins)
        first = np.searchsorted(self.keys, keys, "left")
        many = np.searchsorted(self.keys, keys, "right") - first
        begins = np.repeat(begins, many)
        patterns = np.arange(len(begins)) + np.repeat(first - np.cumsum(many) + many, many)
        places = zip(begins.tolist(), self.begins[patterns].tolist(), self.lengths[patterns].tolist())
        same = np.fromiter((text[a : a + n] == own[b : b + n] for a, b, n in places), bool, len(begins))
        return begins[same], self.names[patterns[same]]


class Windows:
    """All windows of ``words`` consecutive words of some items, ready to be searched for."""

    def __init__(self, item_ids: list[str], texts: list[str], words: int):
        self.data, spaces, firsts = _joined(texts)
        self.item_ids = np.array(item_ids, dtype=object)
        sizes = np.diff(firsts) - 1
        # An item of fewer words is one window.
        held = np.minimum(sizes, words)
        windows = np.where(sizes > 0, sizes - held + 1, 0)
        item = np.repeat(np.arange(len(texts)), windows)
        opening = np.arange(len(item)) + np.repeat(firsts[:-1] - np.cumsum(windows) + windows, windows)
        begins, ends = spaces[opening], spaces[opening + held[item]] + 1
        _, chosen, name = np.unique(_window_names(self.data, begins, ends), return_index=True, return_inverse=True)
        # The items that hold each distinct window.
        owners = np.unique(np.column_stack([name, item]), axis=0)
        self.owners, self.owned = owners[:, 1], np.searchsorted(owners[:, 0], np.arange(len(chosen) + 1))
        self.held = held[item[chosen]]
        lengths = (ends - begins)[chosen]
        magnitude = np.log2(lengths).astype(int)
        self.searches = [
            _Search(self.data, begins[chosen][magnitude == m], lengths[magnitude == m], np.flatnonzero(magnitude == m))
            for m in np.unique(magnitude)
        ]

    def find(self, texts: list[str], known: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
        """Per text: its number of words, edges of the runs of words that are hit, and the items found.

        Edges are word numbers, each run's first and the one after its last in turn. ``known`` holds
        edges found before, which stay hit.
        """
        data, spaces, firsts = _joined(texts)
        steps = np.zeros(len(spaces) + 1, dtype=np.int64)
        found = [np.empty((0, 2), dtype=np.int64)]
        for search in self.searches:
            begins, names = search.occurrences(data, self.data)
            word = np.searchsorted(spaces, begins)
            np.add.at(steps, word, 1)
            np.add.at(steps, word + self.held[names], -1)
            found.append(np.unique(np.column_stack([np.searchsorted(firsts, word, "right") - 1, names]), axis=0))
        for i, edges in enumerate(known):
            np.add.at(steps, firsts[i] + edges[::2], 1)
            np.add.at(steps, firsts[i] + edges[1::2], -1)
        # A text's last space opens no word, so no run reaches the next text.
        hit = np.concatenate([[False], np.cumsum(steps)[:-1] > 0])
        edges = np.flatnonzero(hit[1:] != hit[:-1])
        bounds = np.searchsorted(edges, firsts)
        runs = [edges[a:b] - start for a, b, start in zip(bounds, bounds[1:], firsts)]
        pairs = np.concatenate(found)
        pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
        bounds = np.searchsorted(pairs[:, 0], np.arange(len(texts) + 1))
        items = [self._items(pairs[a:b, 1]) for a, b in zip(bounds, bounds[1:])]
        return np.diff(firsts) - 1, runs, items

    def _items(self, names: np.ndarray) -> np.ndarray:
        if not len(names):
            return self.item_ids[:0]
        return self.item_ids[np.unique(np.concatenate([self.owners[self.owned[n] : self.owned[n + 1]] for n in names]))]


def _lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    ends = pa.array(np.cumsum([0, *map(len, arrays)]), pa.int32())
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate(arrays), kind))


def _search_pass(windows: Windows) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            known = [np.array(e, dtype=np.int64) for e in batch.column("hit_edges").to_pylist()]
            before = batch.column("item_ids").to_pylist()
            for a, b in in_slices(texts):
                sizes, runs, items = windows.find(texts[a:b], known[a:b])
                items = [np.append(old, new) if old else new for old, new in zip(before[a:b], items)]
                kept = [batch.column(i).slice(a, b - a) for i in (0, 1)]
                columns = [*kept, pa.array(sizes, pa.int64()), _lists(runs, pa.int32()), _lists(items, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_words", "hit_edges", "item_ids"])

    return search


def benchmark_passages(docs: DataFrame, items: DataFrame, words: int = 10) -> DataFrame:
    """``doc_id, text, n_words, hit_edges, item_ids`` per row of ``docs``.

    ``items`` has ``item_id`` and ``text``. An item occurs in a document if any ``words``
    consecutive words of it do; an item of fewer words must occur whole. Words are runs of
    letters, digits and anything outside ASCII, compared without regard to the case of A-Z.
    ``hit_edges`` are the word numbers at which hit runs begin and end in turn (see
    ``hit_words``), ``item_ids`` the distinct items found, as text.

    Null and empty texts have no words. Items without words or ``item_id`` never occur. Repeated
    rows of either table are right. Without items or documents nothing is found.
    """
    items = items.select(F.col("item_id").cast("string"), "text").where("item_id is not null and text is not null").distinct()
    passes = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES + 1
    rows = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.expr("CAST(array() AS array<int>)").alias("hit_edges"),
        F.expr("CAST(array() AS array<string>)").alias("item_ids"),
    )
    schema = "doc_id long, text string, n_words long, hit_edges array<int>, item_ids array<string>"
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).toArrow()
        windows = Windows(part.column("item_id").to_pylist(), part.column("text").to_pylist(), words)
        rows = (written(rows) if number else rows).mapInArrow(_search_pass(windows), schema)
    return rows.withColumn("item_ids", F.array_distinct("item_ids"))


def hit_words(edges: Column) -> Column:
    """Number of words in the runs between the edges."""
    signed = F.transform(edges, lambda edge, i: F.when(i % 2 == 0, -edge).otherwise(edge))
    return F.aggregate(signed, F.lit(0).cast("long"), lambda total, edge: total + edge)
