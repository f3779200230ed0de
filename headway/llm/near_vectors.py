"""Near-duplicate embeddings by random planes and exact cosines.

A plane through the origin has two vectors on different sides as often as their
angle is a share of a half turn. Vectors on the same sides of all planes of a
table meet there, and the original vectors decide. The number of tables follows
from the angle at the limit, so that hardly any pair meets in none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.components import connected_components
from headway.llm.steps import settle

# Share of pairs at the limit that may meet in no table.
MISSED = 1e-4
# Distinct vectors that the usual angle between two is taken from, at most. It
# decides how many vectors meet, not which pairs are found.
SAMPLE_VECTORS = 5_000
# Planes of a table, at most.
TABLE_PLANES = 24
# Vectors of one table entry that a task compares, at most twice this number.
BLOCK_VECTORS = 256


def table_planes(sample: np.ndarray, members: int, least: float) -> np.ndarray:
    """Normals of random planes, by dimension, table and plane, for up to
    ``members`` unit vectors of a label, of which ``sample`` (rows) are some.
    Few members meet in one table without planes, where no pair is missed."""
    if members <= BLOCK_VECTORS:
        return np.zeros((sample.shape[1], 1, 0))
    mean = sample.mean(axis=0)
    usual, near = (1 - np.arccos(min(cosine, 1.0)) / np.pi for cosine in (mean @ mean, least))
    planes = int(min(TABLE_PLANES, np.ceil(np.log(members / BLOCK_VECTORS) / -np.log(min(usual, 0.99)))))
    together = near**planes
    tables = int(np.ceil(np.log(MISSED) / np.log1p(-together))) if together < 1 else 1
    return np.random.default_rng(0).standard_normal((sample.shape[1], tables, planes))


def unit_vectors(column: pa.Array) -> np.ndarray:
    """Rows of an Arrow list column, all of one length, at length one."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(column), -1)
    # Scaled first, so that squares neither overflow nor vanish.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def table_entries(units: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Each vector's entry in every table, a number for the sides it is on."""
    _, tables, count = planes.shape
    sides = (units @ planes.reshape(len(planes), -1) >= 0).reshape(len(units), tables, count)
    return sides @ (1 << np.arange(count, dtype=np.int64)) + (np.arange(tables) << TABLE_PLANES)


def _entries(planes: dict[int, np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("length")
            for length in lengths.unique():
                alike = batch.filter(pc.equal(lengths, length))
                for one in table_entries(unit_vectors(alike.column("embedding")), planes[length.as_py()]).T:
                    yield pa.record_batch([*alike.columns[:3], pa.array(one)], names=["node", "label", "length", "entry"])

    return run


def _compared(planes: dict[int, np.ndarray], least: float):
    def linked(rows: list[tuple], vectors: list[pa.Array]) -> list[tuple[int, int, int]]:
        """Rows ``(node, links, lowest reachable node)`` of one table entry. A pair
        counts in the first table it shares, and in one pair of blocks."""
        _, length, entry, first, second = rows[0][:5]
        nodes, blocks, copies = (np.array([row[k] for row in rows]) for k in (5, 6, 7))
        units = unit_vectors(pa.concat_arrays(vectors))
        left, right = np.nonzero(np.triu(units @ units.T >= least, 1))
        if not len(left):
            return []
        entries = table_entries(units, planes[length])[:, : entry >> TABLE_PLANES]
        earlier = (entries[left] == entries[right]).any(axis=1)
        if first != second:
            # Pairs within one block belong to its meeting with the next block.
            inner = blocks[left] == blocks[right]
            last = rows[0][8] - 1
            home = np.where(blocks[left] < last, blocks[left] + 1 == second, first == 0)
            home &= np.where(blocks[left] < last, blocks[left] == first, blocks[left] == second)
            earlier |= inner & ~home
        left, right = left[~earlier], right[~earlier]
        counts = np.zeros(len(rows), dtype=np.int64)
        np.add.at(counts, left, copies[right])
        np.add.at(counts, right, copies[left])
        lowest, before = nodes.copy(), None
        while before is None or (before != lowest).any():
            before = lowest.copy()
            np.minimum.at(lowest, left, lowest[right])
            np.minimum.at(lowest, right, lowest[left])
        return [(int(nodes[k]), int(counts[k]), int(lowest[k])) for k in np.flatnonzero(counts)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def told(found: list[tuple[int, int, int]]) -> pa.RecordBatch:
            columns = zip(*found) if found else ((), (), ())
            return pa.record_batch([pa.array(one, pa.int64()) for one in columns], names=["node", "links", "lowest"])

        rows, vectors = [], []
        for batch in batches:
            found, start = [], 0
            embeddings = batch.column("embedding")
            for place, row in enumerate(zip(*(column.to_pylist() for column in batch.columns[:-1]))):
                if rows and row[:5] != rows[0][:5]:
                    if len(rows) > 1:
                        found += linked(rows, [*vectors, embeddings[start:place]])
                    rows, vectors, start = [], [], place
                rows.append(row)
            vectors.append(embeddings[start:])
            yield told(found)
        if len(rows) > 1:
            yield told(linked(rows, vectors))

    return run


def near_vectors(
    vectors: DataFrame,
    least_cosine: float = 0.98,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Groups of vectors of the same label whose cosine is ``least_cosine`` or more.

    Returns one row per input row: the id, ``n_links`` (other rows linked to it
    directly), ``component_id`` (smallest id reachable over links, itself
    included) and ``kept`` (whether that is its own id). Cosines are computed in
    double precision from the original vectors. A row links with nothing if its
    label or vector is NULL, or the vector is empty, zero, or holds NULL or
    non-finite numbers. Vectors link with others of their length. Repeated ids
    are rows of their own. All pairs of a label and length are compared if it
    has at most ``BLOCK_VECTORS`` distinct vectors. In larger ones a pair at the limit is
    missed with a probability of ``MISSED``, whatever the data, and a closer
    one with less.
    """
    finite = F.forall(vector_col, lambda one: one.isNotNull() & ~F.isnan(one) & (F.abs(one) < float("inf")))
    usable = F.col(label_col).isNotNull() & finite & F.exists(vector_col, lambda one: one != 0)
    named = vectors.select(
        F.col(id_col).alias("id"),
        F.col(label_col).alias("label"),
        F.col(vector_col).alias("embedding"),
        F.when(usable, F.xxhash64(label_col, vector_col)).alias("node"),
    )
    named = settle(named, "vectors")
    distinct = settle(
        named.where(F.col("node").isNotNull())
        .groupBy("node")
        .agg(
            F.count("*").alias("copies"),
            F.min("id").alias("lowest_id"),
            F.any_value("label").alias("label"),
            F.any_value(F.size("embedding")).alias("length"),
            F.any_value("embedding").alias("embedding"),
        ),
        "distinct-vectors",
    )
    largest = distinct.groupBy("label", "length").count().groupBy("length").agg(F.max("count").alias("members")).collect()
    planes = {}
    for length, members in largest:
        sample = np.zeros((1, length))
        if members > BLOCK_VECTORS:
            alike = distinct.where(F.col("length") == length).orderBy(F.xxhash64("node")).select("embedding")
            sample = unit_vectors(alike.limit(SAMPLE_VECTORS).toArrow().column(0).combine_chunks())
        planes[length] = table_planes(sample, members, least_cosine)
    label_type = vectors.schema[label_col].dataType.simpleString()
    entries = settle(
        distinct.select("node", "label", "length", "embedding").mapInArrow(
            _entries(planes), f"node long, label {label_type}, length int, entry long"
        ),
        "vector-entries",
    )
    met = settle(
        entries.groupBy("label", "length", "entry").agg(F.count("*").alias("members")).where("members > 1"), "vector-meetings"
    )
    blocks = F.ceil(F.col("members") / BLOCK_VECTORS).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: other != F.col("block"))
    )
    regions = (
        entries.join(met, ["label", "length", "entry"])
        .withColumn("blocks", blocks)
        .withColumn("block", own)
        .select("label", "length", "entry", "node", "blocks", "block", F.explode(others).alias("other"))
        .select(
            "label", "length", "entry", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"),
            "node", "block", "blocks",
        )
    )
    found = settle(
        regions.join(distinct.select("node", "copies", "embedding"), "node")
        .repartition("label", "length", "entry", "first", "second")
        .sortWithinPartitions("label", "length", "entry", "first", "second")
        .select("label", "length", "entry", "first", "second", "node", "block", "copies", "blocks", "embedding")
        .mapInArrow(_compared(planes, least_cosine), "node long, links long, lowest long"),
        "vector-links",
    )
    roots = connected_components(found, "node", "lowest")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = distinct.select("node", "copies", "lowest_id").join(roots, "node", "left").join(links, "node", "left")
    groups = settle(
        groups.select(
            "node",
            F.coalesce("root", "node").alias("root"),
            "lowest_id",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        ),
        "vector-groups",
    )
    lowest = settle(groups.groupBy("root").agg(F.min("lowest_id").alias("component_id")), "vector-components")
    placed = settle(groups.join(lowest, "root").select("node", "n_links", "component_id"), "vector-results")
    component = F.coalesce("component_id", "id")
    return named.select("id", "node").join(placed, "node", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        (F.col("id") == component).alias("kept"),
    )
