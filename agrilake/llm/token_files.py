"""Token ids in compressed files that are decoded in parallel.

Each row of a file is a segment of some million tokens, in document order. A segment has one
frequency table, shared by its blocks. A block is coded on its own by range asymmetric numeral
systems, with its tokens dealt in turn to 32 interleaved coders that write to one stream. It
keeps the coders' final states, from which decoding starts, and a checksum of its tokens. All
blocks of a segment are coded and decoded side by side, step by step.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agrilake.llm.encoding import encoder, in_slices

SEGMENT_TOKENS = 2_000_000
LANES = 32
BLOCK_TOKENS = LANES * 1024
# Ids up to this one are counted in a table with a place for each.
MOST_COUNTED = 1 << 22
# Frequencies of a table sum to two to this power.
SCALE_BITS = 18
# States stay at or above this, and give off 32 bits when they would pass 63.
LOW = np.uint64(1 << 31)
_32 = np.uint64(32)

SEGMENT = (
    "part int, segment int, n_tokens long, doc_ids array<long>, lengths array<long>, symbols binary, "
    "frequencies binary, states binary, words binary, word_counts array<long>, checksums array<long>"
)


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to sum to ``2 ** SCALE_BITS``, each at least 1."""
    whole = 1 << SCALE_BITS
    scaled = np.maximum(1, counts * whole // counts.sum())
    over = int(scaled.sum()) - whole
    if over < 0:
        scaled[np.argmax(scaled)] -= over
    while over > 0:
        # Take from the frequent ones, in proportion, never below 1.
        cut = np.minimum(scaled - 1, np.maximum(1, scaled * over // scaled.sum()))
        order = np.argsort(-scaled, kind="stable")
        cut[order] = np.minimum(cut[order], np.maximum(0, over - (np.cumsum(cut[order]) - cut[order])))
        scaled -= cut
        over -= int(cut.sum())
    return scaled


def _shape(n_tokens: int) -> tuple[int, int]:
    """Blocks, and steps of each block's coders."""
    blocks = -(-n_tokens // BLOCK_TOKENS)
    return blocks, -(-n_tokens // (blocks * LANES))


def _counted(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ids in order, each id's place among them, and how often each occurs."""
    if ids.max() > MOST_COUNTED:
        return np.unique(ids, return_inverse=True, return_counts=True)
    # Vocabularies are small against a segment, so counting beats sorting.
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    places = np.zeros(len(counts), dtype=np.int64)
    places[symbols] = np.arange(len(symbols))
    return symbols, places[ids], counts[symbols]


def encode_segment(ids: np.ndarray) -> dict:
    """One segment's table, streams, states and checksums; ``ids`` must not be empty."""
    blocks, steps = _shape(len(ids))
    symbols, index, counts = _counted(ids)
    frequencies = scaled_frequencies(counts)
    starts = np.cumsum(frequencies) - frequencies
    # The last block is filled up with the most frequent token, which costs least.
    filled = np.full(blocks * steps * LANES, np.argmax(frequencies), dtype=np.int64)
    filled[: len(ids)] = index
    turns = filled.reshape(blocks, steps, LANES)
    frequency, start = frequencies.astype(np.uint64), starts.astype(np.uint64)
    states = np.full((blocks, LANES), LOW)
    given = np.zeros((blocks, steps, LANES), dtype=np.uint32)
    gives = np.zeros((blocks, steps, LANES), dtype=bool)
    top, scale = np.uint64(63 - SCALE_BITS), np.uint64(SCALE_BITS)
    for step in range(steps - 1, -1, -1):
        now = turns[:, step]
        f = frequency[now]
        full = states >= (f << top)
        given[:, step], gives[:, step] = states, full  # the low 32 bits
        states = np.where(full, states >> _32, states)
        quotient = states // f
        states = (quotient << scale) + (states - quotient * f) + start[now]
    whole = symbols[filled].astype("<u4").reshape(blocks, -1)
    return {
        "symbols": symbols.astype("<u4").tobytes(),
        "frequencies": frequencies.astype("<u4").tobytes(),
        "states": states.astype("<u8").tobytes(),
        "words": given[gives].astype("<u4").tobytes(),
        "word_counts": gives.sum(axis=(1, 2)),
        "checksums": [zlib.crc32(block.tobytes()) for block in whole],
    }


def decode_segment(segment: dict) -> np.ndarray:
    """The ids of a segment; fails if a block doesn't match its checksum."""
    blocks, steps = _shape(segment["n_tokens"])
    symbols = np.frombuffer(segment["symbols"], "<u4")
    frequency = np.frombuffer(segment["frequencies"], "<u4").astype(np.uint64)
    start = np.cumsum(frequency) - frequency
    by_slot = np.repeat(np.arange(len(symbols)), frequency.astype(np.int64))
    states = np.frombuffer(segment["states"], "<u8").astype(np.uint64).reshape(blocks, LANES)
    # One word past the end, so that a coder that needs none can look without reading it.
    words = np.append(np.frombuffer(segment["words"], "<u4").astype(np.uint64), np.uint64(0))
    counts = np.asarray(segment["word_counts"], dtype=np.int64)
    at = np.cumsum(counts) - counts
    turns = np.empty((blocks, steps, LANES), dtype=np.uint32)
    slots, scale = np.uint64((1 << SCALE_BITS) - 1), np.uint64(SCALE_BITS)
    for step in range(steps):
        slot = states & slots
        now = by_slot[slot]
        turns[:, step] = symbols[now]
        states = frequency[now] * (states >> scale) + slot - start[now]
        empty = states < LOW
        taken = np.cumsum(empty, axis=1)
        word = words[np.where(empty, at[:, None] + taken - 1, len(words) - 1)]
        states = np.where(empty, (states << _32) | word, states)
        at = at + taken[:, -1]
    for block, checksum in zip(turns.reshape(blocks, -1), segment["checksums"]):
        if zlib.crc32(block.astype("<u4").tobytes()) != checksum:
            raise ValueError("a block of token ids doesn't match its checksum")
    return turns.reshape(-1)[: segment["n_tokens"]]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write the ids of every whole text, each followed by ``end_id``, in ascending ``doc_id`` order.

    A null text is empty. Repeated ids stay beside each other. An empty table writes no segment.
    The folder must be new.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, segment = TaskContext.get().partitionId(), 0
        held: list[tuple[int, bytes]] = []
        size = 0
        for batch in batches:
            texts, doc_ids = batch.column("text").to_pylist(), batch.column("doc_id").to_pylist()
            for a, b in in_slices(texts):
                for doc_id, ids in zip(doc_ids[a:b], encoder(tokenizer).encode(texts[a:b])):
                    held.append((doc_id, ids + end))
                    size += len(ids) // 4 + 1
                    if size >= SEGMENT_TOKENS:
                        yield row(part, segment, held)
                        held, size, segment = [], 0, segment + 1
        if held:
            yield row(part, segment, held)

    def row(part: int, segment: int, held: list[tuple[int, bytes]]) -> pa.RecordBatch:
        ids = np.frombuffer(b"".join([i for _, i in held]), "<u4")
        coded = {"part": part, "segment": segment, "n_tokens": len(ids)}
        coded |= {"doc_ids": [d for d, _ in held], "lengths": [len(i) // 4 for _, i in held]}
        coded |= encode_segment(ids)
        return pa.RecordBatch.from_pylist([coded], schema)

    longs = pa.list_(pa.int64())
    schema = pa.schema(
        [("part", pa.int32()), ("segment", pa.int32()), ("n_tokens", pa.int64()), ("doc_ids", longs)]
        + [("lengths", longs), *[(n, pa.binary()) for n in ("symbols", "frequencies", "states", "words")]]
        + [("word_counts", longs), ("checksums", longs)]
    )
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, SEGMENT).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode every document: ``part, segment, doc_id, place, ids``.

    ``place`` is the number of ids before the document in its segment; ``segment_starts`` has
    the number before the segment.
    """

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                segment = batch.slice(i, 1).to_pylist()[0]
                ids = decode_segment(segment).astype("<u4").tobytes()
                ends = np.cumsum(segment["lengths"])
                places = ends - segment["lengths"]
                columns = [
                    pa.array(np.full(len(ends), segment["part"], dtype=np.int32)),
                    pa.array(np.full(len(ends), segment["segment"], dtype=np.int32)),
                    pa.array(segment["doc_ids"], pa.int64()),
                    pa.array(places),
                    pa.array([ids[4 * a : 4 * b] for a, b in zip(places.tolist(), ends.tolist())], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["part", "segment", "doc_id", "place", "ids"])

    segments = spark.read.schema(SEGMENT).parquet(path)
    return segments.mapInArrow(decode, "part int, segment int, doc_id long, place long, ids binary")


def segment_starts(spark: SparkSession, path: str) -> DataFrame:
    """``part, segment, segment_start``: the number of ids in all segments before each."""
    segments = spark.read.schema(SEGMENT).parquet(path).select("part", "segment", "n_tokens")
    before = (Window.unboundedPreceding, -1)
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    in_order = Window.orderBy("part").rowsBetween(*before)
    parts = parts.select("part", F.coalesce(F.sum("n").over(in_order), F.lit(0)).alias("part_start"))
    in_part = Window.partitionBy("part").orderBy("segment").rowsBetween(*before)
    start = F.col("part_start") + F.coalesce(F.sum("n_tokens").over(in_part), F.lit(0))
    return segments.join(parts, "part").select("part", "segment", start.alias("segment_start"))
