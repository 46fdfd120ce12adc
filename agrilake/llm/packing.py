"""Packing documents into as few fixed-length token sequences as possible.

The plan is made over lengths, not documents: there are at most as many lengths as a sequence
has tokens, however many documents there are. Starting from the longest, each length's gap is
filled exactly by one, two or three other lengths whose sum equals it, as often as the counts
of all of them allow. What has no exact filling takes the longest length that fits, and the
smaller gap is tried again. Each planned place is then dealt to a document of that length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from agrilake.llm.encoding import encoder, in_slices
from agrilake.llm.tables import rank_within

PIECES = StructType(
    [
        StructField("doc_id", LongType()),
        StructField("piece", IntegerType()),
        StructField("start", LongType()),
        StructField("length", LongType()),
        StructField("ids", BinaryType()),
    ]
)


def cut_pieces(docs: DataFrame, tokenizer: str, room: int = 2048, end_id: int = 0) -> DataFrame:
    """Token ids of each document and its end id, cut where they exceed a sequence.

    A null text is empty and gives the end id alone. Only documents longer than ``room`` are
    cut, into full pieces; the first takes the rest. Repeated rows are separate documents.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, doc_ids = batch.column("text").to_pylist(), batch.column("doc_id").to_pylist()
            for a, b in in_slices(texts):
                rows: list[tuple] = []
                for doc_id, ids in zip(doc_ids[a:b], encoder(tokenizer).encode(texts[a:b])):
                    ids += end
                    n = len(ids) // 4
                    first = n % room or room
                    starts = [0, *range(first, n, room)]
                    for piece, (s, e) in enumerate(zip(starts, [*starts[1:], n])):
                        rows.append((doc_id, piece, s, e - s, ids[4 * s : 4 * e]))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays(columns, PIECES.fieldNames())
        # The process waits for other work now, which needs the memory.
        encoder(tokenizer).forget()

    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(cut, PIECES)


def _exact_filling(counts: np.ndarray, gap: int) -> list[int] | None:
    """One, two or three available lengths that sum to ``gap``, the longest first."""
    if counts[gap]:
        return [gap]
    lengths = np.flatnonzero(counts[:gap])[::-1]
    pairs = lengths[(counts[gap - lengths] > 0) & (lengths * 2 >= gap)]
    for a in pairs:
        if 2 * a != gap or counts[a] > 1:
            return [int(a), int(gap - a)]
    for a in lengths[lengths * 3 >= gap]:
        rest = gap - int(a)
        second = lengths[(lengths <= a) & (lengths * 2 >= rest) & (lengths < rest)]
        for b in second[counts[rest - second] > 0]:
            filling = [int(a), int(b), int(rest - b)]
            if all(counts[x] >= filling.count(x) for x in filling):
                return filling
    return None


def plan_sequences(counts: np.ndarray) -> list[tuple[int, list[int]]]:
    """How to pack ``counts[n]`` pieces of each length n into room for ``len(counts) - 1`` tokens.

    Returns (times, lengths): so many sequences that hold these lengths in this order. Every
    step uses up a length or closes sequences, so the plan is short whatever the counts.
    """
    counts, room = counts.copy(), len(counts) - 1
    plan: list[tuple[int, list[int]]] = []
    for longest in range(room, 0, -1):
        open_now = [(int(counts[longest]), [longest])] if counts[longest] else []
        counts[longest] = 0
        while open_now:
            times, held = open_now.pop()
            gap = room - sum(held)
            if len(held) == 1 and gap >= longest:
                # Pieces of this very length may fill each other's gaps.
                counts[longest] += times - 1
                times = 1
            filling = _exact_filling(counts, gap) if gap else []
            if filling is None:
                fitting = np.flatnonzero(counts[: gap + 1])
                filling = [int(fitting[-1])] if len(fitting) else []
            if not filling:
                plan.append((times, held))
            else:
                own = filling.count(longest) if len(held) == 1 else 0
                if own:
                    # Take whole sets out of all pieces of this length.
                    counts[longest] += times
                    sets = min(int(counts[x]) // (filling.count(x) + (x == longest)) for x in {*filling, longest})
                    counts[longest] -= sets
                else:
                    if len(held) == 1:
                        # All pieces of this length take the same filling.
                        times += int(counts[longest])
                        counts[longest] = 0
                    sets = min(times, *(int(counts[x]) // filling.count(x) for x in filling))
                    if times > sets:
                        open_now.append((times - sets, held))
                for x in filling:
                    counts[x] -= sets
                open_now.append((sets, held + filling))
            if not open_now and counts[longest]:
                open_now.append((int(counts[longest]), [longest]))
                counts[longest] = 0
    return plan


def place_pieces(pieces: DataFrame, room: int = 2048, seed: int = 7) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece; all other columns stay.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` (1 to ``room``) and is read twice, so
    give it a written table. Offsets in a sequence run from 0 without gaps.
    """
    counts = np.zeros(room + 1, dtype=np.int64)
    for row in pieces.groupBy("length").count().collect():  # one row per length, at most ``room``
        counts[row["length"]] = row["count"]
    used = np.zeros(room + 1, dtype=np.int64)
    places, sequence = [], 0
    for times, lengths in plan_sequences(counts):
        offset = 0
        for n in lengths:
            places.append((n, int(used[n]), sequence, offset))
            used[n] += times
            offset += n
        sequence += times
    places = np.array(sorted(places), dtype=np.int64).reshape(-1, 4)
    # Length and first rank in one number: a piece's place is the last one at or below its own.
    starts = places[:, 0] * (1 << 48) + places[:, 1]

    @F.pandas_udf("struct<sequence_id: long, offset: long>")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(starts, length.to_numpy() * (1 << 48) + rank.to_numpy(), side="right") - 1
        found = places[at]
        return pd.DataFrame({"sequence_id": found[:, 2] + rank.to_numpy() - found[:, 1], "offset": found[:, 3]})

    ranked = rank_within(pieces, ["length"], [F.col("doc_id"), F.col("piece")], seed, "_rank")
    placed = ranked.withColumn("_place", place("length", "_rank"))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")
