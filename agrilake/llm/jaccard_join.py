"""Groups of sets whose Jaccard similarity reaches a limit, joined as a metric space.

One minus the Jaccard similarity is a metric, so a set's distances to a few pivots bound its
distance to every other set. Distances between unrelated texts are all close to 1, though, and
pivots can't part what is equally far from all of them. Sets therefore first fall into
regions by keys that similar sets share: a pair at the limit shares none with a chance below
one in a hundred million. Within a region the join is exact:

* A pivot is compared with every set that isn't known to be connected to it yet.
* Sets within the limit join the pivot's component and need no comparison among themselves.
* A later pivot skips sets whose distances to earlier pivots differ by more than the limit.

A region too large for one task is cut into blocks. Its sets are first compared with a few
pivots of the region; only those that end up outside the largest component are then compared,
in chunks, with all blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agrilake.llm import shingles
from agrilake.llm.components import components
from agrilake.llm.encoding import in_slices
from agrilake.sources.storage import written

# Shingles one task compares at a time; a region with more is cut into blocks.
REGION_SHINGLES = 1_000_000
# Shingles of the small regions that one call joins, region by region.
BATCH_SHINGLES = 100_000
# Pivots all sets of a large region are compared with.
REGION_PIVOTS = 6
# Bits of the filter that keeps other documents' texts out of a shuffle: at most half a million
# rows of 64, whatever the input.
FILTER_BITS = 1 << 25
# Characters shingled at a time; the arrays that takes need about 50 bytes for each.
SHINGLED_CHARACTERS = 1_000_000
# Pivots whose distances are kept to rule out later comparisons.
KEPT_PIVOTS = 12
# Sets of a region up to which all its pairs are compared, together with those of other such regions.
FEW_SETS = 8


class _Groups:
    """Disjoint groups of positions, each named by one of its own."""

    def __init__(self, n: int):
        self.name = np.arange(n)

    def join(self, a: int, others: np.ndarray) -> None:
        names = np.unique(self.name[others])
        self.name[np.isin(self.name, names)] = self.name[a]


def join_region(sets: list[np.ndarray], searching: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all of ``sets`` that are connected at ``percent`` similarity, where one end searches."""
    sizes = np.array([len(s) for s in sets])
    values, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    ends = np.cumsum(sizes)
    groups, links = _Groups(len(sets)), []
    limit = 1 - percent / 100
    waiting = np.ones(len(sets), dtype=bool)
    distances: list[np.ndarray] = []
    for pivot in np.flatnonzero(searching):
        waiting[pivot] = False
        near = (waiting | ~searching) & (groups.name != groups.name[pivot])
        near &= (100 * sizes >= percent * sizes[pivot]) & (100 * sizes[pivot] >= percent * sizes)
        for known in distances:
            if not np.isnan(known[pivot]):
                near &= ~(np.abs(known - known[pivot]) > limit + 1e-9)
        if not near.any():
            continue
        own = sets[pivot]
        if near.sum() * 8 < len(sets):
            chosen = np.flatnonzero(near)
            tested = np.concatenate([values[ends[i] - sizes[i] : ends[i]] for i in chosen])
            owner = np.repeat(chosen, sizes[chosen])
        else:
            tested, owner = values, owners
        at = np.minimum(np.searchsorted(own, tested), len(own) - 1)
        shared = np.bincount(owner[own[at] == tested], minlength=len(sets))
        union = sizes + sizes[pivot] - shared
        linked = np.flatnonzero(near & (100 * shared >= percent * union))
        if len(linked):
            links += [(int(pivot), int(i)) for i in linked]
            groups.join(pivot, linked)
        if len(distances) < KEPT_PIVOTS:
            distances.append(np.where(near | (tested is values), 1 - shared / union, np.nan))
    return links


def join_few(sets: list[np.ndarray], region: np.ndarray, percent: int) -> np.ndarray:
    """All pairs of ``sets`` that are similar and lie in the same region; regions are in order and of few sets each."""
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    # Equal shingles of one region come to lie side by side, their sets in order.
    values = shingles.mixed(np.concatenate(sets) ^ shingles.mixed(region.astype(np.uint64))[owners])
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    pairs = []
    for step in range(1, FEW_SETS):
        same = np.flatnonzero(values[step:] == values[:-step])
        if not len(same):
            break
        pairs.append(owners[same] * len(sets) + owners[same + step])
    if not pairs:
        return np.empty((0, 2), dtype=np.int64)
    pair, shared = np.unique(np.concatenate(pairs), return_counts=True)
    a, b = pair // len(sets), pair % len(sets)
    return np.column_stack([a, b])[100 * shared >= percent * (sizes[a] + sizes[b] - shared)]


def _region_links(percent: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        # A set may come both as one that searches and as one of a block.
        rows = rows.sort_values(["region", "node", "searches"], ascending=[True, True, False])
        rows = rows.drop_duplicates(["region", "node"])
        nodes, searching = rows["node"].to_numpy(), rows["searches"].to_numpy()
        sets = [np.frombuffer(s, "<u8") for s in rows["shingles"]]
        _, region, counts = np.unique(rows["region"].to_numpy(), return_inverse=True, return_counts=True)
        ends = np.cumsum(counts)
        found = []
        for a, b in zip((ends - counts)[counts > FEW_SETS].tolist(), ends[counts > FEW_SETS].tolist()):
            found += [(a + i, a + j) for i, j in join_region(sets[a:b], searching[a:b], percent)]
        pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
        few = np.flatnonzero(counts[region] <= FEW_SETS)
        if len(few):
            pairs = np.concatenate([pairs, few[join_few([sets[i] for i in few], region[few], percent)]])
        return pd.DataFrame({"a": nodes[pairs[:, 0]], "b": nodes[pairs[:, 1]]})

    return links


def _split_large(members: DataFrame, large: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Links to the pivots of large regions, and the block and chunk rows for what they leave open."""
    rows = members.join(large, "region")
    first = Window.partitionBy("region").orderBy(F.xxhash64("node"), "node")
    pivots = rows.select("region", "node", "shingles").withColumn("_at", F.row_number().over(first))
    pivots = pivots.where(F.col("_at") <= REGION_PIVOTS).groupBy("region")
    pivots = pivots.agg(F.collect_list(F.struct("node", "shingles")).alias("pivots"))

    @F.pandas_udf("array<long>")
    def linked_pivots(own: pd.Series, others: pd.Series) -> pd.Series:
        found = []
        for mine, choices in zip(own, others):
            mine = np.frombuffer(mine, "<u8")
            near = []
            for choice in choices:
                other = np.frombuffer(choice["shingles"], "<u8")
                shared = len(np.intersect1d(mine, other, assume_unique=True))
                if 100 * shared >= percent * (len(mine) + len(other) - shared):
                    near.append(choice["node"])
            found.append(near)
        return pd.Series(found, dtype=object)

    compared = rows.join(pivots, "region").select("region", "node", linked_pivots("shingles", "pivots").alias("near"))
    links = written(compared.select("region", F.col("node").alias("a"), F.explode("near").alias("b")))
    named = components(links)
    placed = rows.select("region", "node").join(named, "node", "left")
    placed = placed.withColumn("component", F.coalesce("component", "node"))
    counts = placed.groupBy("region", "component").agg(F.count(F.lit(1)).alias("n"))
    main = counts.groupBy("region").agg(F.max_by("component", F.struct("n", "component")).alias("main"))
    outside = placed.join(main, "region").where("component != main").select("region", "node")
    return links.select("a", "b"), written(outside)


def linked_sets(members: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` that connect all sets of a region that are connected at ``percent`` similarity.

    ``members`` has ``region, node, n_shingles`` and ``shingles``, the sorted 64-bit hashes as
    bytes. It is read several times, so give it a written table.
    """
    sizes = written(members.groupBy("region").agg(F.sum("n_shingles").alias("total")))
    large = sizes.where(F.col("total") > REGION_SHINGLES)
    small = sizes.where(F.col("total") <= REGION_SHINGLES).agg(F.sum("total")).first()[0] or 0
    # Most regions are a few sets: many share a call, so that calls stay few and of even size.
    batch = F.pmod(F.xxhash64("region"), F.lit(small // BATCH_SHINGLES + 1))
    whole = members.join(large, "region", "left_anti").withColumn("batch", batch)
    whole = whole.withColumns({"searches": F.lit(True), "block": F.lit(-1), "chunk": F.lit(0)})
    columns = ["batch", "block", "chunk", "region", "node", "shingles", "searches"]
    direct = None
    if not large.isEmpty():
        direct, outside = _split_large(members, large, percent)
        blocks = F.ceil(F.col("total") / REGION_SHINGLES).cast("int")
        rows = members.join(large, "region").withColumns({"blocks": blocks, "batch": F.col("region")})
        searching = rows.join(outside, ["region", "node"], "left_semi")
        chunks = searching.groupBy("region").agg(F.ceil(F.sum("n_shingles") / REGION_SHINGLES).cast("int").alias("chunks"))
        # Every chunk of searching sets meets every block of the region.
        spread = rows.join(chunks, "region").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        spread = spread.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        asked = searching.join(chunks, "region").withColumn("chunk", F.pmod(F.hash("node"), F.col("chunks")).cast("int"))
        asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        whole = whole.select(columns).union(spread.withColumn("searches", F.lit(False)).select(columns))
        whole = whole.union(asked.withColumn("searches", F.lit(True)).select(columns))
    found = whole.select(columns).groupBy("batch", "block", "chunk").applyInPandas(_region_links(percent), "a long, b long")
    return found if direct is None else found.union(direct)


def regions(keyed: DataFrame) -> DataFrame:
    """``node, region`` of all nodes that share a key with another; ``keyed`` has ``node`` and ``keys``."""
    keys = keyed.select("node", F.explode("keys").alias("key"))
    first = keys.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first != last")
    # Written first, so that Spark splits the keys that very many nodes share.
    ties = keys.join(written(first.select("key", "first")), "key").where("node != first")
    return components(ties.select(F.col("node").alias("a"), F.col("first").alias("b"))).withColumnRenamed("component", "region")


def document_sketches(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id, n_shingles, digest, keys`` of every document's whole text."""
    bands = shingles.bands_for(percent / 100)

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in in_slices(texts, SHINGLED_CHARACTERS):
                sets = shingles.shingle_sets(texts[a:b], words)
                keys = [shingles.band_keys(s, bands) if len(s) else None for s in sets]
                columns = [
                    batch.column("doc_id").slice(a, b - a),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([shingles.digest(s) if len(s) else None for s in sets], pa.binary()),
                    pa.array(keys, pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "digest", "keys"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(sketch, "doc_id long, n_shingles long, digest binary, keys array<long>")


def maybe_in(rows: DataFrame, column: str, nodes: DataFrame) -> DataFrame:
    """The rows whose ``column`` is a node of ``nodes``, and few others, for use before a join.

    The test is a bitmap of fixed size that is safe to send to every task. With very many nodes it
    lets more others through, which costs time but changes no result. Spark tests the rows itself:
    beside a step in Python, a second one would double the Python processes of an executor.
    """

    def bit(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(FILTER_BITS))

    bits = nodes.select(bit("node").alias("_bit"))
    bits = bits.selectExpr("shiftright(_bit, 6) AS _word", "shiftleft(1L, CAST(_bit & 63 AS int)) AS _one")
    bits = bits.groupBy("_word").agg(F.expr("bit_or(_one)").alias("_ones"))
    held = F.call_function("getbit", F.col("_ones"), bit(column).bitwiseAND(63).cast("int")) == 1
    return rows.join(F.broadcast(bits), (F.shiftright(bit(column), 6) == F.col("_word")) & held, "left_semi")


def document_sets(docs: DataFrame, chosen: DataFrame, words: int) -> DataFrame:
    """``region, node, n_shingles, shingles`` of the documents that ``chosen`` lists by ``node``."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in in_slices(texts, SHINGLED_CHARACTERS):
                sets = shingles.shingle_sets(texts[a:b], words)
                kept = [batch.column(i).slice(a, b - a) for i in (0, 1)]
                sizes = pa.array([len(s) for s in sets], pa.int64())
                columns = [*kept, sizes, pa.array([s.astype("<u8").tobytes() for s in sets], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["region", "node", "n_shingles", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text")
    texts = maybe_in(texts.where("text is not null and node is not null"), "node", chosen)
    rows = chosen.join(texts, "node").select("region", "node", "text")
    return rows.mapInArrow(cut, "region long, node long, n_shingles long, shingles binary")


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` per row of ``docs``.

    Two documents link when their sets of ``words``-word shingles are at least ``percent``
    similar; the component is the smallest ``doc_id`` that links reach. A text with fewer words
    is one shingle. A text that is null or without words has none and links with nothing.
    Repeated rows get equal results. Of different texts under one ``doc_id``, only one is sure to
    be compared. A row without ``doc_id`` gets no component. An empty table gives an empty result.
    """
    sketches = written(document_sketches(docs, words, percent))
    # Equal sets are one node from here on, named by their smallest document.
    node = F.min("doc_id").alias("node")
    distinct = written(sketches.where("digest is not null and doc_id is not null").groupBy("digest").agg(node))
    keyed = sketches.join(distinct, [sketches["digest"] == distinct["digest"], sketches["doc_id"] == distinct["node"]])
    chosen = written(regions(written(keyed.select("node", "keys"))))
    members = written(document_sets(docs, chosen, words))
    named = components(linked_sets(members, percent))
    labels = distinct.join(named, "node", "left").select("digest", F.coalesce("component", "node").alias("component_id"))
    rows = sketches.select("doc_id", "n_shingles", "digest").join(labels, "digest", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return rows.select("doc_id", "n_shingles", component.alias("component_id"))
