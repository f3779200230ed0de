"""Exact Jaccard join of documents on word shingles.

Jaccard distance (one minus the share of common shingles) is a metric, so a
pivot's distances bound all others through the triangle inequality. The join
uses that in two steps:

1. *Finding pivots.* Unrelated documents are all at distance 1, where no pivot
   document tells them apart. So the space is first cut by small sets of
   shingles: the hash range is divided into slices, more of them than two
   linked documents can have differing shingles. Two linked documents
   therefore agree on the whole content of at least one slice. The documents
   that agree on a slice gather around one of them, the slice's pivot.
2. *Joining regions.* The documents around a pivot are joined exactly: pivots
   among them form Voronoi regions, a document near a border is copied to every
   region whose pivot is at most twice the link distance farther than its
   nearest one, and regions join recursively.

Copies with equal shingle sets are one node throughout. Pivots with many
documents are cut into blocks, and each pair of blocks is a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.llm.components import connected_components
from headway.llm.shingles import mix, set_key, shingle_sets
from headway.llm.steps import settle

# Documents of one pivot that a task compares with each other, at most twice
# this number at once.
BLOCK_DOCUMENTS = 256
# A region of at most this many documents is compared directly.
LEAF_DOCUMENTS = 24
# Pivots that cut a larger region.
REGION_PIVOTS = 8


def differing(size: int, percent: int) -> int:
    """The most shingles that may be in only one of two linked sets, if the
    smaller has ``size`` shingles."""
    return size * (100 - percent) // percent


@lru_cache(maxsize=None)
def _size_levels() -> np.ndarray:
    """Lower bounds of the size classes within which slices are the same."""
    bounds = [1]
    while bounds[-1] < 1 << 40:
        bounds.append(max(bounds[-1] + 1, bounds[-1] * 5 // 2))
    return np.array(bounds)


@lru_cache(maxsize=4096)
def _slice_bounds(level: int, percent: int) -> np.ndarray:
    largest = int(_size_levels()[level + 1]) - 1
    usual = largest * (100 - percent) * 20 // (percent * 17)
    count = max(differing(largest, percent) + 1, usual)
    return np.array([(place << 64) // count for place in range(1, count)], dtype=np.uint64)


def slice_signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the contents of the document's slices. Two sets with at least
    ``percent`` of their union in common share one of them.

    Slices depend on the size class of the larger set, so a document whose
    partner may be in the next class has that class's slices as well.

    At most ``differing`` slices are touched by differences. If more are filled,
    one more than that is enough, chosen in an order that all documents keep:
    the first slice in it that a linked pair shares is then among both choices.
    The order begins with the slices that hold the most shingles, which
    unrelated texts share least. Otherwise all slices count, empty ones too."""
    size = len(shingles)
    if size == 0:
        return np.zeros(0, dtype=np.uint64)
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(mix(shingles), out=sums[1:])
    levels = _size_levels()
    lowest = int(np.searchsorted(levels, size, side="right")) - 1
    highest = int(np.searchsorted(levels, size * 100 // percent, side="right")) - 1
    enough = differing(size, percent) + 1
    found = []
    for level in range(lowest, highest + 1):
        inner = np.searchsorted(shingles, _slice_bounds(level, percent))
        places = np.concatenate(([0], inner, [size]))
        names = np.arange(len(places) - 1, dtype=np.uint64) + np.uint64((level + 1) << 42)
        contents = mix(sums[places[1:]] - sums[places[:-1]] + mix(names))
        held = np.diff(places)
        # The number of shingles leads, so these values sort in the shared order.
        ordered = (np.minimum(held, 255).astype(np.uint64) << np.uint64(56)) | (contents >> np.uint64(8))
        if np.count_nonzero(held) >= enough:
            ordered = np.partition(ordered, len(ordered) - enough)[-enough:]
        found.append(ordered)
    return np.concatenate(found)


class _Forest:
    """Groups of linked documents, by position."""

    def __init__(self, size: int):
        self.parent = list(range(size))

    def root(self, node: int) -> int:
        while self.parent[node] != node:
            self.parent[node] = self.parent[self.parent[node]]
            node = self.parent[node]
        return node

    def link(self, one: int, other: int) -> None:
        one, other = self.root(one), self.root(other)
        self.parent[max(one, other)] = min(one, other)


class _Region:
    """Some documents' shared shingles, laid end to end."""

    def __init__(self, members: np.ndarray, codes: list[np.ndarray], sizes: np.ndarray, universe: int):
        self.members, self.codes, self.sizes, self.universe = members, codes, sizes, universe
        self.flat = np.concatenate([codes[member] for member in members])
        self.begins = np.concatenate(([0], np.cumsum([len(codes[member]) for member in members])[:-1]))

    def common(self, member: int) -> np.ndarray:
        """How many shingles ``member`` shares with each document here."""
        marked = np.zeros(self.universe, dtype=bool)
        marked[self.codes[member]] = True
        return np.add.reduceat(marked[self.flat].astype(np.int32), self.begins)


def link_region(sets: list[np.ndarray], percent: int) -> list[int]:
    """For each of some shingle sets, the first one reachable over links
    (at least ``percent`` of the union in common).

    Pivots cut the sets into Voronoi regions; a set goes to each region whose
    pivot is at most two link distances farther than its nearest pivot, so both
    ends of a link are always in the region of either's nearest pivot."""
    forest = _Forest(len(sets))
    sizes = np.array([len(one) for one in sets])
    _, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[inverse] > 1
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    codes = [inverse[a:b][shared[a:b]] for a, b in zip(bounds[:-1], bounds[1:])]
    # A linked set has at least this share of its shingles in its partner.
    able = [k for k, one in enumerate(codes) if len(one) and 100 * len(one) >= percent * sizes[k]]
    reach = 2 * (100 - percent) / 100 + 1e-9
    waiting = [np.array(able, dtype=np.int64)]
    while waiting:
        members = waiting.pop()
        if len({forest.root(int(member)) for member in members}) < 2:
            continue
        region = _Region(members, codes, sizes, len(counts))

        def compare(member: int) -> np.ndarray:
            common = region.common(member)
            union = sizes[members] + sizes[member] - common
            for other in members[100 * common >= percent * union]:
                forest.link(member, int(other))
            return 1 - common / union

        if len(members) > LEAF_DOCUMENTS:
            pivots = members[np.linspace(0, len(members) - 1, REGION_PIVOTS).astype(int)]
            distances = np.stack([compare(int(pivot)) for pivot in pivots])
            inside = distances <= distances.min(axis=0) + reach
            if 4 * inside.sum(axis=1).max() <= 3 * len(members):
                waiting += [members[one] for one in inside]
                continue
        for member in members:
            compare(int(member))
    return [forest.root(k) for k in range(len(sets))]


def _named_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, sizes = [], []
            for one in shingle_sets(batch.column(1), words):
                names.append(set_key(one) if len(one) else None)
                sizes.append(len(one))
            yield pa.record_batch(
                [batch.column(0), pa.array(names, pa.int64()), pa.array(sizes, pa.int64())],
                names=["id", "node", "size"],
            )

    return run


def _signature_rows(percent: int, words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()  # copies within this task are told once
        for batch in batches:
            found, names = [], []
            for one in shingle_sets(batch.column(0), words):
                if len(one) and (name := set_key(one)) not in seen:
                    seen.add(name)
                    found.append(slice_signatures(one, percent))
                    names.append(name)
            if found:
                lengths = [len(one) for one in found]
                yield pa.record_batch(
                    [
                        pa.array(np.concatenate(found).view(np.int64)),
                        pa.array(np.repeat(np.array(names, dtype=np.int64), lengths)),
                    ],
                    names=["signature", "node"],
                )

    return run


def _stored_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [one for one in shingle_sets(batch.column(0), words) if len(one)]
            yield pa.record_batch(
                [
                    pa.array([set_key(one) for one in found], pa.int64()),
                    pa.array([one.tobytes() for one in found], pa.binary()),
                ],
                names=["node", "shingles"],
            )

    return run


def _region_links(percent: int):
    def joined(nodes: list[int], sets: list[bytes]) -> list[tuple[int, int]]:
        roots = link_region([np.frombuffer(one, dtype=np.uint64) for one in sets], percent)
        return [(nodes[k], nodes[root]) for k, root in enumerate(roots) if nodes[k] != nodes[root]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, nodes, sets = None, [], []

        def told(links: list[tuple[int, int]]) -> pa.RecordBatch:
            return pa.record_batch(
                [pa.array([a for a, _ in links], pa.int64()), pa.array([b for _, b in links], pa.int64())],
                names=["one", "other"],
            )

        for batch in batches:
            links = []
            columns = [batch.column(name).to_pylist() for name in ("pivot", "first", "second", "node", "shingles")]
            for *region, node, shingles in zip(*columns):
                if region != current:
                    if len(nodes) > 1:
                        links += joined(nodes, sets)
                    current, nodes, sets = region, [], []
                nodes.append(node)
                sets.append(shingles)
            yield told(links)
        if len(nodes) > 1:
            yield told(joined(nodes, sets))

    return run


def _blocks(around: DataFrame) -> DataFrame:
    """Rows ``(pivot, node)`` dealt to regions of bounded size: a pivot with
    more documents than a block holds gets one region for each pair of blocks."""
    counts = settle(around.groupBy("pivot").agg(F.count("*").alias("members")), "jaccard-counts")
    blocks = F.ceil(F.col("members") / BLOCK_DOCUMENTS).cast("int")
    dealt = around.join(counts, "pivot").select(
        "pivot", "node", blocks.alias("blocks"), F.pmod(F.xxhash64("node"), blocks).cast("int").alias("block")
    )
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: other != F.col("block"))
    )
    return dealt.select("pivot", "node", "block", F.explode(others).alias("other")).select(
        "pivot", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"), "node"
    )


def shingle_nodes(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """Per document ``(id, node, size)``: the name of its shingle set, shared
    by all copies, and the set's size. Texts without words have no node."""
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _named_sets(words), f"id {docs.schema[id_col].dataType.simpleString()}, node long, size long"
    )


def jaccard_components(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose word shingles overlap by at least ``percent`` of
    their union, directly or through others.

    Returns one row per input row: the id, ``node`` (name of the shingle set),
    ``n_shingles`` and ``component_id``, the smallest id in the group. Shingles
    have ``words`` words; a shorter text is one shingle. A text that is NULL or
    has no words links with nothing and is its own group. Rows may repeat and
    ids may repeat with other texts; every row counts by its text. A row
    with a NULL id belongs to the group of its text; a text that only such rows
    hold links with nothing. Shingles and sets are named by 64-bit hashes.
    """
    named = settle(shingle_nodes(docs, id_col, text_col, words), "jaccard-nodes")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signatures = texts.select("text").mapInArrow(_signature_rows(percent, words), "signature long, node long")
    around = settle(
        signatures.withColumn("pivot", F.min("node").over(Window.partitionBy("signature")))
        .where(F.col("node") != F.col("pivot"))
        .select("pivot", "node")
        .distinct(),
        "jaccard-pivots",
    )
    around = around.unionByName(around.select("pivot", F.col("pivot").alias("node")).distinct())
    holders = (
        named.groupBy("node")
        .agg(F.min("id").alias("id"))
        .join(around.select("node").distinct(), "node", "left_semi")
        .select("id")
        .distinct()
    )
    sets = (
        texts.join(holders, "id", "left_semi")
        .select("text")
        .mapInArrow(_stored_sets(words), "node long, shingles binary")
    )
    links = (
        _blocks(around)
        .join(sets, "node")
        .repartition("pivot", "first", "second")
        .sortWithinPartitions("pivot", "first", "second")
        .select("pivot", "first", "second", "node", "shingles")
        .mapInArrow(_region_links(percent), "one long, other long")
    )
    roots = connected_components(links, "one", "other")
    grouped = settle(
        named.join(roots, named["node"] == roots["node"], "left").select(
            named["id"], named["node"], named["size"], F.coalesce(roots["root"], named["node"]).alias("root")
        ),
        "jaccard-groups",
    )
    lowest = settle(
        grouped.where(F.col("root").isNotNull()).groupBy("root").agg(F.min("id").alias("lowest")), "jaccard-lowest"
    )
    return grouped.join(lowest, "root", "left").select(
        F.col("id").alias(id_col),
        "node",
        F.col("size").alias("n_shingles"),
        F.coalesce("lowest", "id").alias("component_id"),
    )


def without_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with one document of each group of ``jaccard_components``: the
    one with the smallest id. A row that is repeated whole stays once. Texts
    that are NULL or have no words all stay, as do rows with a NULL id whose
    text no other row has. Columns are unchanged."""

    @F.arrow_udf("long")
    def node_of(texts: pa.Array) -> pa.Array:
        return pa.array([set_key(one) if len(one) else None for one in shingle_sets(texts, words)], pa.int64())

    groups = jaccard_components(docs, words, percent, id_col, text_col)
    chosen = groups.where(F.col("node").isNotNull() & F.col(id_col).eqNullSafe(F.col("component_id")))
    # An id may repeat with another text of the same group: its first node stays.
    kept = settle(
        chosen.groupBy(F.col(id_col).alias("kept_id"), "component_id", "node")
        .agg(F.count("*").alias("copies"))
        .groupBy("kept_id", "component_id")
        .agg(F.min(F.struct("node", "copies")).alias("kept"))
        .select("kept_id", F.col("kept.node").alias("kept_node"), F.col("kept.copies").alias("copies")),
        "jaccard-kept",
    )
    columns = [docs[name] for name in docs.columns]
    node = node_of(docs[text_col])

    def rows(kept: DataFrame) -> DataFrame:
        same = docs[id_col].eqNullSafe(kept["kept_id"]) & (node == kept["kept_node"])
        return docs.join(kept, same, "left_semi").select(*columns)

    wordless = docs.where(node.isNull())
    repeated = kept.where("copies > 1")
    if repeated.isEmpty():
        return rows(kept).unionAll(wordless)
    return rows(kept.where("copies = 1")).unionAll(rows(repeated).dropDuplicates([id_col, text_col])).unionAll(wordless)
