"""Sharding along a Hilbert curve over several metadata columns.

Each document is a point whose coordinates are its quantised metadata. The
Hilbert curve visits all such points and keeps neighbours together in every
dimension, so equal runs of the curve are shards that a filter on any of the
columns can skip. Everything is column expressions, joins and aggregations over
a few narrow columns; texts are read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.llm.steps import settle

# Bits of each coordinate.
BITS = 5
# Texts whose copies together are over this share of a shard are placed one by
# one; there can't be more than shards / share of them.
LARGE_SHARE = 0.01


def hilbert_index(coordinates: Sequence[Column], bits: int = BITS) -> Column:
    """Place on the Hilbert curve of a point with integer ``coordinates`` of
    ``bits`` bits each. The coordinates are turned into the curve's own axes
    bit by bit (exclusive-or and exchange), Gray-coded, and interleaved.

    The steps run inside an array that is passed from one to the next, so that
    each expression stays small."""
    count = len(coordinates)
    point = F.array(*(one.cast("long") for one in coordinates))

    def step(bit: int, axis: int):
        above, below = 1 << bit, (1 << bit) - 1

        def turned(at: Column) -> Column:
            first, own = at[0], at[axis]
            swapped = first.bitwiseXOR(own).bitwiseAND(below)
            flip = own.bitwiseAND(above) != 0
            new_first = F.when(flip, first.bitwiseXOR(F.lit(below))).otherwise(first.bitwiseXOR(swapped))
            new_own = F.when(flip, own).otherwise(own.bitwiseXOR(swapped))
            return F.array(*(new_first if k == 0 else new_own if k == axis else at[k] for k in range(count)))

        return turned

    def passed(value: Column, change) -> Column:
        return F.transform(F.array(value), change)[0]

    for bit in range(bits - 1, 0, -1):
        for axis in range(count):
            point = passed(point, step(bit, axis))

    def gray(at: Column) -> Column:
        coded = [at[0]]
        for axis in range(1, count):
            coded.append(at[axis].bitwiseXOR(coded[-1]))
        return F.array(*coded)

    def untwisted(at: Column) -> Column:
        twist = F.lit(0).cast("long")
        for bit in range(bits - 1, 0, -1):
            twist = twist.bitwiseXOR(F.when(at[count - 1].bitwiseAND(1 << bit) != 0, (1 << bit) - 1).otherwise(0))
        return F.transform(at, lambda one: one.bitwiseXOR(twist))

    def interleaved(at: Column) -> Column:
        index = F.lit(0).cast("long")
        for bit in range(bits - 1, -1, -1):
            for axis in range(count):
                index = index * 2 + F.shiftright(at[axis], bit).bitwiseAND(1)
        return index

    return passed(passed(passed(point, gray), untwisted), interleaved)


def _levels(rows: DataFrame, name: str) -> DataFrame:
    """Quantised coordinate of each value of a column: the share of rows with a
    lower value, in ``2**BITS`` steps. NULL is the lowest. One row a value."""
    values = rows.groupBy(F.col(name).alias(f"{name}_value")).agg(F.count("*").alias("rows"))
    below = F.sum("rows").over(Window.orderBy(f"{name}_value").rowsBetween(Window.unboundedPreceding, -1))
    total = rows.count()
    share = F.coalesce(below, F.lit(0)) / F.lit(max(total, 1))
    return settle(values.select(f"{name}_value", F.floor(share * (1 << BITS)).alias(f"{name}_level")), "shard-levels")


def _place_large(texts: DataFrame, total: int, shards: int) -> tuple[dict[int, int], list[float]]:
    """Shards for the copies of large texts, largest first into the emptiest
    shard, and the bytes that each shard has left for the others. A text larger
    than a shard is left to be cut."""
    share = total / shards
    large = texts.where((F.col("bytes") > share * LARGE_SHARE) & (F.col("bytes") <= share)).collect()
    room, chosen = [share] * shards, {}
    for row in sorted(large, key=lambda row: (-row["bytes"], row["text_key"])):
        shard = max(range(shards), key=lambda k: (room[k], -k))
        chosen[row["text_key"]] = shard
        room[shard] -= row["bytes"]
    return chosen, room


def shard_documents(
    docs: DataFrame,
    shards: int = 8,
    dimensions: Sequence[str] = ("lang", "source"),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deal documents to ``shards`` shards of near equal bytes along a Hilbert
    curve over ``dimensions`` (orderable columns with repeating values) and the
    size of the text.

    Returns one row per input row: the id, ``size`` (UTF-8 bytes of the text
    plus one), ``text_crc32``, ``curve`` (place on the curve), ``shard`` from 0
    and ``slot``, the row's gapless place in its shard from 0, along the curve.
    Copies of a text stay in one shard, under the metadata of the lowest copy,
    unless they are larger than a shard; then they are cut. A NULL text is empty
    and NULL metadata is a value of its own. No documents give no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    names = [f"dimension{k}" for k in range(len(dimensions))]
    rows = settle(
        docs.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("text_key"),
            *(F.col(column).alias(name) for column, name in zip(dimensions, names)),
        ),
        "shard-rows",
    )
    texts = settle(
        rows.groupBy("text_key").agg(
            F.sum("size").alias("bytes"), F.max("size").alias("length"), *(F.min(name).alias(name) for name in names)
        ),
        "shard-texts",
    )
    placed = texts
    for name in names:
        placed = placed.join(_levels(texts, name), F.col(name).eqNullSafe(F.col(f"{name}_value")), "left")
    magnitude = F.least(F.floor(F.log2(F.col("length").cast("double"))), F.lit((1 << BITS) - 1))
    placed = settle(
        placed.select(
            "text_key", "bytes", hilbert_index([magnitude, *(F.col(f"{name}_level") for name in names)]).alias("curve")
        ),
        "shard-curve",
    )
    total = texts.agg(F.sum("bytes")).first()[0] or 0
    large, room = _place_large(placed, total, shards)
    fixed = F.lit(None).cast("int")
    if large:
        fixed = F.create_map(*(F.lit(one) for pair in large.items() for one in pair))[F.col("text_key")]
    # Rows in curve order; a part is a range of the order, ``place`` the order in it.
    ordered = settle(
        rows.join(placed.select("text_key", "curve"), "text_key")
        .withColumn("fixed", fixed)
        .repartitionByRange("curve", "text_key", "id")
        .sortWithinPartitions("curve", "text_key", "id")
        .select("id", "size", "text_crc32", "text_key", "curve", "fixed", F.monotonically_increasing_id().alias("place"))
        .withColumn("part", F.shiftright("place", 33)),
        "shard-order",
    )
    loose = F.when(F.col("fixed").isNull(), F.col("size")).otherwise(0)
    parts = ordered.groupBy("part").agg(F.sum(loose).alias("bytes"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # ``starts`` has one row for each writing task of the ordered table.
    reached = ordered.withColumn("inside", F.sum(loose).over(within)).join(F.broadcast(starts), "part")
    ends = [sum(room[: k + 1]) for k in range(shards - 1)]
    before = F.col("before") + F.col("inside") - F.col("size")
    wide = {row["text_key"] for row in texts.where(F.col("bytes") > total / shards).select("text_key").collect()}
    cuts = _cut_places(reached.where(F.col("fixed").isNull()).withColumn("start", before), ends, wide)
    run = F.lit(0)
    for curve, text_key, place in cuts:
        past = F.struct("curve", "text_key", "place") >= F.struct(
            F.lit(curve).cast("long"), F.lit(text_key).cast("long"), F.lit(place).cast("long")
        )
        run = run + past.cast("int")
    dealt = ordered.withColumn("shard", F.coalesce("fixed", run))
    counts = dealt.groupBy("part", "shard").agg(F.count("*").alias("rows"))
    lower = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("part", "shard", F.coalesce(F.sum("rows").over(lower), F.lit(0)).alias("offset"))
    number = F.row_number().over(Window.partitionBy("part", "shard").orderBy("place"))
    return (
        dealt.withColumn("number", number)
        .join(F.broadcast(offsets), ["part", "shard"])
        .select(
            F.col("id").alias(id_col),
            "size",
            "text_crc32",
            "curve",
            "shard",
            (F.col("offset") + F.col("number") - 1).alias("slot"),
        )
    )


def _cut_places(rows: DataFrame, ends: list[float], wide: set[int]) -> list[tuple[int, int, int]]:
    """For each full shard, the place where the next one begins: at the text
    that holds the shard's last byte, or inside it if it is one of the ``wide``
    ones, larger than a shard."""
    crossing = [(F.col("start") <= end) & (end < F.col("start") + F.col("size")) for end in ends]
    any_end = F.lit(False)
    for one in crossing:
        any_end = any_end | one
    found = rows.where(any_end).select("curve", "text_key", "place", "start", "size").collect()
    cuts = []
    for end in ends:
        row = next((one for one in found if one["start"] <= end < one["start"] + one["size"]), None)
        if row is None:  # nothing is left for later shards
            cuts.append(((1 << 62), 0, 0))
        else:
            cuts.append((row["curve"], row["text_key"], row["place"] if row["text_key"] in wide else -1))
    return cuts
