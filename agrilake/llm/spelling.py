"""Words grouped with the more frequent word that they are a spelling variant of.

Two words are near if one inserted, deleted or replaced letter parts them. Such an edit raises
the count of at most one group of letters by one and lowers that of at most one by one. Words
are therefore arranged in a trie of their letter groups' counts, one group a level. A search
descends depth first with all the words it seeks. At each node those go on whose own count is
the node's, or one more or less while they still have that one surplus or deficit to spend.
The few words that meet at a leaf are compared letter by letter.

The top levels of the trie divide the words into parts that tasks search on their own. So many
levels are used that no part grows large. A word also visits the other parts that one edit
could lead to.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from os.path import commonprefix

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrilake.llm.encoding import in_slices
from agrilake.sources.storage import written

# One level of the trie each, the most telling first; all other letters are a group too.
LETTER_GROUPS = ["e", "t", "a", "n", "i", "o", "r", "s", "h", "l", "d", "u", "c", "m", "gp", "fwy", "bvk"]
LEVELS = len(LETTER_GROUPS) + 1
# Words below one node that a task searches, if the levels suffice to part them.
PART_WORDS = 4096
# Pairs of words compared at once instead of going down further.
LEAF_PAIRS = 2048
# Distinct words a task counts before it hands them on.
HELD_WORDS = 300_000

_RUN = re.compile("[A-Za-zÀ-ÿ]+")


def word_counts(docs: DataFrame, shortest: int = 6) -> DataFrame:
    """``word, n``: how often each word of at least ``shortest`` letters occurs in the texts.

    Words are runs of Latin letters up to U+00FF, of which only A-Z are lower-cased. Null texts have none.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in in_slices(texts):
                held.update(_RUN.findall("\n".join(texts[a:b])))
                if len(held) > HELD_WORDS:
                    yield handed(held)
                    held.clear()
        yield handed(held)

    def handed(held: Counter[str]) -> pa.RecordBatch:
        words = {w: n for w, n in held.items() if len(w) >= shortest}
        lowered = pa.array([w.encode().lower().decode() for w in words], pa.string())
        return pa.RecordBatch.from_arrays([lowered, pa.array(words.values(), pa.int64())], ["word", "n"])

    counted = docs.where("text is not null").select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


# The group of each letter up to U+00FF; U+0100 stands for all others.
_GROUP_OF = np.full(257, len(LETTER_GROUPS))
for _place, _group in enumerate(LETTER_GROUPS):
    _GROUP_OF[[ord(c) for c in _group]] = _place


def letter_counts(words: list[str]) -> np.ndarray:
    """Each word's count of every letter group, capped at what two bytes hold.

    The cap keeps near words at most one apart.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
    places = np.repeat(np.arange(len(words)) * LEVELS, sizes) + _GROUP_OF[np.minimum(letters, 256)]
    return np.minimum(np.bincount(places, minlength=len(words) * LEVELS).reshape(-1, LEVELS), 0xFFFF)


def _nodes(counts: np.ndarray) -> list[bytes]:
    return [row.tobytes() for row in counts.astype(">u2")]


def _reachable(counts: np.ndarray) -> list[np.ndarray]:
    """The counts that one edit can lead to, as the change for all words: one surplus, one deficit, or both."""
    one = np.eye(counts.shape[1], dtype=np.int64)
    both = [a - b for a in one for b in one if (a != b).any()]
    return [*one, *-one, *both]


def _placed(depth: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each word at its own node of the trie's first levels, and as a visitor at later ones within reach."""

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = letter_counts(batch.column("word").to_pylist())[:, :depth]
            own = np.array(_nodes(counts), dtype=object)
            yield rows(batch, np.arange(len(own)), own, False)
            for change in _reachable(counts):
                # Of two words in different parts, the one in the earlier part visits the other.
                changed = counts + change
                later = np.flatnonzero((changed >= 0).all(axis=1) & bool(change[np.flatnonzero(change)[0]] > 0))
                yield rows(batch, later, np.array(_nodes(changed[later]), dtype=object), True)

    def rows(batch: pa.RecordBatch, chosen: np.ndarray, nodes: np.ndarray, visits: bool) -> pa.RecordBatch:
        kept = batch.take(pa.array(chosen, pa.int64()))
        columns = [pa.array(nodes, pa.binary()), kept.column("word"), kept.column("n"), pa.array(np.full(len(chosen), visits))]
        return pa.RecordBatch.from_arrays(columns, ["node", "word", "n", "visits"])

    return place


def one_edit_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter parts two words."""
    same = len(commonprefix([a, b]))
    return a != b and (a[same + 1 :] == b[same + 1 :] or a[same:] == b[same + 1 :] or a[same + 1 :] == b[same:])


def near_words(words: list[str], visits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions ``a, b`` of all pairs of words that one edit parts, each pair once, without pairs of two visitors."""
    counts = letter_counts(words)
    # One edit leaves at least half of a word as it is, at its start or at its end.
    half = min(map(len, words), default=0) // 2
    starts, ends = (np.unique([w[part] for w in words], return_inverse=True)[1] for part in (slice(half), slice(-half or None, None)))
    found: list[tuple[int, int]] = []

    def descend(level: int, stored: np.ndarray, sought: np.ndarray, surplus: np.ndarray, deficit: np.ndarray) -> None:
        if level < LEVELS and len(stored) * len(sought) > LEAF_PAIRS:
            own, of_node = counts[sought, level], counts[stored, level]
            for count in np.unique(of_node):
                more, less = own == count + 1, own == count - 1
                on = (own == count) | (more & ~surplus) | (less & ~deficit)
                descend(level + 1, stored[of_node == count], sought[on], (surplus | more)[on], (deficit | less)[on])
            return
        step = max(1, LEAF_PAIRS // max(1, len(sought)))
        for i in range(0, len(stored), step):
            part = stored[i : i + step]
            change = counts[sought][:, None, level:] - counts[part][None, :, level:]
            up = np.maximum(change, 0).sum(axis=2) + surplus[:, None]
            down = np.maximum(-change, 0).sum(axis=2) + deficit[:, None]
            # Two words of this part meet twice.
            once = visits[sought][:, None] | (sought[:, None] < part[None, :])
            a, b = np.nonzero((up <= 1) & (down <= 1) & once)
            a, b = sought[a], part[b]
            alike = (starts[a] == starts[b]) | (ends[a] == ends[b])
            found.extend([(i, j) for i, j in zip(a[alike].tolist(), b[alike].tolist()) if one_edit_apart(words[i], words[j])])

    none = np.zeros(len(words), dtype=bool)
    descend(0, np.flatnonzero(~visits), np.arange(len(words)), none, none)
    pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]


def _search(rows: pd.DataFrame) -> pd.DataFrame:
    a, b = near_words(rows["word"].tolist(), rows["visits"].to_numpy())
    words, n = rows["word"].to_numpy(), rows["n"].to_numpy()
    a, b = np.concatenate([a, b]), np.concatenate([b, a])
    return pd.DataFrame({"word": words[a], "near": words[b], "near_n": n[b]})


def _depth(words: DataFrame) -> int:
    """The fewest levels that leave at most ``PART_WORDS`` words below every node, or all."""

    @F.pandas_udf("binary")
    def node(column: pd.Series) -> pd.Series:
        return pd.Series(_nodes(letter_counts(column.tolist())), dtype=object)

    leaves = words.groupBy(node("word").alias("node")).agg(F.count(F.lit(1)).alias("words"))
    levels = leaves.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(LEVELS))))
    nodes = levels.groupBy("depth", F.expr("substring(node, 1, 2 * depth)").alias("node")).agg(F.sum("words").alias("words"))
    largest = nodes.groupBy("depth").agg(F.max("words").alias("words")).where(F.col("words") <= PART_WORDS)
    fewest = largest.agg(F.min("depth")).first()[0]
    return LEVELS if fewest is None else fewest


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: the last form that forms lead to. Each round doubles the steps taken."""
    reached = written(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = written(reached.join(onward, "root", "left"))
        reached = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next is not null").isEmpty():
            return reached


def spelling_variants(counts: DataFrame, least: int = 5, times: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word that occurs at least ``least`` times.

    ``counts`` has distinct words and their ``n`` (see ``word_counts``). ``n_near`` counts the words
    one edit away. A word's ``form`` is the most frequent of them, by code points the first of equals,
    if it is at least ``times`` as frequent as the word; otherwise it is null. ``root`` is where forms lead
    in the end, the word itself without one. Null words take no part; an empty table gives none.
    ``times`` must be over 1.
    """
    words = written(counts.where(F.col("word").isNotNull() & (F.col("n") >= least)).select("word", "n"))
    placed = words.mapInArrow(_placed(_depth(words)), "node binary, word string, n long, visits boolean")
    pairs = placed.groupBy("node").applyInPandas(_search, "word string, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = pairs.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    found = words.join(near, "word", "left")
    varies = -F.col("best.less") >= times * F.col("n")
    found = written(
        found.select(
            "word",
            F.when(varies, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(varies, -F.col("best.less")).alias("form_n"),
        )
    )
    rooted = found.join(_roots(found.where("form is not null")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
