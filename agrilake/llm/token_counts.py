"""Exact token counts of every prefix of a text, kept so that later questions need no encoding.

The count at a word's end is the count at the end of the word before it plus the word's own
tokens. With these counts stored, "how many tokens has this prefix" and "how much of the text
fits in this many tokens" are look-ups.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrilake.llm.encoding import encoder, in_slices


def prefix_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, n_bytes, ends, counts`` per row, over the whole text.

    ``ends`` are the character positions at which the text's words end, ascending, the last
    being the text's length; ``counts`` are the tokens up to each. Both always hold at least one
    entry: a null or empty text has the end 0 and the count 0. ``n_bytes`` is the text's size in
    UTF-8. Where the tokenizer joins text across spaces, the only entry is the whole text.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in in_slices(texts):
                ends, counts = [], []
                for widths, tokens in encoder(tokenizer).word_tokens(texts[a:b]):
                    # Every word but the last is followed by the one character that ended it.
                    ends.append(np.cumsum(widths + 1, dtype=np.int32) - 1)
                    counts.append(np.cumsum(tokens, dtype=np.int32))
                kept = [batch.column(i).slice(a, b - a) for i in (0, 1)]
                columns = [*kept, _lists(ends), _lists(counts)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "ends", "counts"])

    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text")
    )
    return rows.mapInArrow(count, "doc_id long, n_bytes long, ends array<int>, counts array<int>")


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    bounds = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(arrays)))


def total_tokens(counts: Column) -> Column:
    """Tokens of the whole text."""
    return F.element_at(counts, -1).cast("long")


def tokens_before(ends: Column, counts: Column, position: Column | int) -> Column:
    """Tokens of the words that end at or before a character position."""
    passed = F.size(F.filter(ends, lambda end: end <= position))
    return F.coalesce(F.get(counts, passed - 1), F.lit(0)).cast("long")


def characters_within(ends: Column, counts: Column, budget: Column | int) -> Column:
    """Length of the longest prefix that ends with a word and has at most ``budget`` tokens."""
    fitting = F.size(F.filter(counts, lambda count: count <= budget))
    return F.coalesce(F.get(ends, fitting - 1), F.lit(0)).cast("long")
