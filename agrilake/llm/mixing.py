"""Mixing sources to target weights by fitting each source's budget as a subset sum.

Each source gets a budget of words. Whole copies of the source fill as much of it as they
can. For the rest, documents are counted by exact length: every length first gives its even
share, and a bounded knapsack over the counts left fills the remaining words as exactly as
the lengths allow. Documents are then picked by length count, in a seeded random order.

The knapsack sees one row per source and length, never the documents.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agrilake.llm.tables import rank_within
from agrilake.sources.storage import written

# A word is a run of anything but the space and the five ASCII control spaces.
WORD = r"[^\x20\x09-\x0D]+"
# Weights dealt to the sources in name order, starting over after the last.
WEIGHTS = (5.0, 2.0, 1.0)
# Words of a budget left to the knapsack: at least these, twice the longest document if that is
# more, but never beyond the second number, which bounds its memory.
KNAPSACK_WORDS = (4_096, 4_000_000)


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 when it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Per source: ``source_size`` and ``target``, the words its weight earns of ``share`` of all words.

    A target stops at ``most`` times its source's size; what it can't use goes to the others by
    weight. Sources reach their stop in order of size over weight, so the first level at which
    the next source stays below its stop is the level for all sources that are not stopped.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").cast("long").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    dealt = by_source.withColumn("_w", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)))
    ratio = F.col("source_size") * most / F.col("_w")
    by_stop = Window.orderBy(ratio, F.col("source").asc_nulls_last())
    stopped = by_stop.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    level = (
        F.sum("source_size").over(everything) * share - F.coalesce(F.sum("source_size").over(stopped), F.lit(0)) * most
    ) / (F.sum("_w").over(everything) - F.coalesce(F.sum("_w").over(stopped), F.lit(0.0)))
    levels = dealt.withColumn("_stop", ratio).withColumn("_level", level)
    below = F.when(F.col("_level") <= F.col("_stop"), F.col("_level"))
    whole = by_stop.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    final = levels.withColumn("_final", F.first(below, ignorenulls=True).over(whole))
    target = F.least(F.col("source_size") * most, F.coalesce(F.col("_final") * F.col("_w"), F.col("source_size") * most))
    return final.select("source", "source_size", target.cast("double").alias("target"))


def fit_counts(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come as near ``budget`` as found.

    Even shares along the lengths fill all but a small part, a bounded knapsack over the counts
    left fills that as exactly as they can. The result never exceeds ``counts``.
    """
    total = int((lengths * counts).sum())
    if total == 0 or budget <= 0:
        return np.zeros_like(counts)
    if budget >= total:
        return counts.copy()
    room = min(max(KNAPSACK_WORDS[0], 2 * int(lengths.max())), KNAPSACK_WORDS[1])
    # An even share along the lengths in order: every stretch of lengths gives its part.
    by_length = np.argsort(lengths, kind="stable")
    upto = np.floor(np.cumsum(counts[by_length]) * (max(0, budget - room) / total)).astype(np.int64)
    taken = np.zeros_like(counts)
    taken[by_length] = np.diff(upto, prepend=0)
    room = budget - int((lengths * taken).sum())
    while room < 0:  # only where one document is longer than the knapsack's part
        i = int(np.argmax(np.where(taken > 0, lengths, 0)))
        taken[i] -= 1
        room += int(lengths[i])
    # Sums may pass the budget, by less than what adding the shortest document would miss it by.
    most = room + int(lengths[lengths > 0].min()) // 2
    # reached[s]: the length whose document last brought the sum to s, in mixed order so that
    # no kind of length is preferred.
    reached = np.full(most + 1, -1, dtype=np.int32)
    reached[0] = len(lengths)
    for i in np.random.default_rng(0).permutation(len(lengths)):
        size, free = int(lengths[i]), int(counts[i] - taken[i])
        if size == 0 or free == 0 or size > most:
            continue
        known = reached >= 0
        for copies in range(1, min(free, most // size) + 1):
            step = copies * size
            new = np.flatnonzero(known[: most + 1 - step] & (reached[step:] < 0)) + step
            if not len(new):
                break
            reached[new] = i
        if reached[room] >= 0:
            break
    sums = np.flatnonzero(reached >= 0)
    at = int(sums[np.argmin(np.abs(sums - room))])
    # Walk back: a sum reached by length i came from a sum that lengths before it had reached.
    while at > 0:
        i = int(reached[at])
        taken[i] += 1
        at -= int(lengths[i])
    return taken


def _fit_source(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("size")
    total, target = int(rows["source_size"].iloc[0]), float(rows["target"].iloc[0])
    copies = int(target // total) if total else 0
    sizes, counts = rows["size"].to_numpy(np.int64), rows["n"].to_numpy(np.int64)
    extra = fit_counts(sizes, counts, int(round(target - copies * total)))
    return rows.assign(copies=copies, extra=extra)[["key", "size", "source_size", "target", "copies", "extra"]]


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 7,
) -> DataFrame:
    """How often the mix takes each document: ``doc_id, source, size, source_size, target, copies``.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; one row comes back per input row, copies
    0 for those left out. A null text has size 0, and null is a source of its own. Documents
    without words are taken as often as whole copies of their source are. An empty table gives
    an empty mix. Repeated rows are separate documents.
    """
    # A source's key is never null, so that joins treat null as a source like any other.
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    sizes = written(docs.select("doc_id", "source", key.alias("key"), word_count(F.col("text")).alias("size")))
    histogram = sizes.groupBy("key", "size").agg(F.first("source").alias("source"), F.count(F.lit(1)).alias("n"))
    by_source = histogram.select("source", (F.col("size") * F.col("n")).alias("size"))
    targets = source_targets(by_source, weights, share, most)
    targets = targets.select(key.alias("key"), "source_size", "target")
    schema = "key string, size long, source_size long, target double, copies long, extra long"
    plan = written(histogram.drop("source").join(targets, "key").groupBy("key").applyInPandas(_fit_source, schema))
    ranked = rank_within(sizes, ["key", "size"], [F.col("doc_id")], seed, "rank")
    copies = F.col("copies") + (F.col("rank") < F.col("extra")).cast("long")
    columns = ["doc_id", "source", "size", "source_size", "target"]
    return ranked.join(plan, ["key", "size"]).select(*columns, copies.alias("copies"))
