"""Token files: ids ranked by frequency in a byte-aligned variable length.

A folder of token files holds two Parquet tables. ``ranks`` lists the ids from
the most to the least frequent. ``texts`` has a row per document in ascending
id order: the ranks of its tokens, each in as few bytes as it needs (``data``),
and apart from them two bits per token with that number of bytes, less one,
four tokens to a byte from the lowest bits up (``control``). Frequent tokens
take one byte. ``part`` and ``offset`` place the document in the whole stream:
the tokens of all lower parts, then ``offset`` tokens of its own part, come
before it.
"""

from __future__ import annotations

from array import array
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.llm.steps import settle
from headway.llm.tokens import WordMemory, word_groups, word_memory

# Bytes of four tokens, for every control byte.
LENGTHS = np.array([[(control >> shift & 3) + 1 for shift in (0, 2, 4, 6)] for control in range(256)])


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of ranks under 2**32."""
    ranks = ranks.astype("<u4")
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    fours = np.zeros((len(ranks) + 3) // 4 * 4, dtype=np.uint8)
    fours[: len(ranks)] = extra
    control = (fours.reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    return control.tobytes(), data.tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` ranks that ``pack`` wrote."""
    lengths = LENGTHS[np.frombuffer(control, dtype=np.uint8)].reshape(-1)[:count]
    begins = np.cumsum(lengths) - lengths
    padded = np.frombuffer(data + bytes(3), dtype=np.uint8).astype(np.uint32)
    ranks = np.zeros(count, dtype=np.uint32)
    for place in range(4):
        ranks |= np.where(lengths > place, padded[begins + place], 0).astype(np.uint32) << np.uint32(8 * place)
    return ranks


def token_ids(encoded) -> bytes:
    return array("I", encoded.ids).tobytes() if encoded is not None else b""


def text_ids(texts: pa.Array, memory: WordMemory, end: bytes) -> list[bytes]:
    """The token ids of every text as unsigned 32-bit integers, then ``end``."""
    found: list[list[bytes]] = [[] for _ in range(len(texts))]
    for rows, bounds, words in word_groups(texts, memory):
        ids = pa.array(memory.look_up(words.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()).take(words.indices)
        _, places, data = ids.buffers()
        ends = np.frombuffer(places, dtype=np.int64)[bounds]
        for row, start, stop in zip(rows, ends[:-1].tolist(), ends[1:].tolist()):
            found[row].append(data[start:stop] if stop > start else b"")
    return [b"".join([*parts, end]) for parts in found]


def _encoded(tokenizer_path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = word_memory(tokenizer_path, token_ids)
        end = array("I", [end_id]).tobytes()
        for batch in batches:
            ids = pa.array(text_ids(batch.column(1), memory, end), pa.binary())
            yield pa.record_batch([batch.column(0), ids], names=["id", "ids"])

    return run


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(0, dtype=np.int64)
    for batch in batches:
        ids = np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype=np.uint32)
        counts = np.bincount(ids, minlength=len(totals))
        counts[: len(totals)] += totals
        totals = counts
    used = np.flatnonzero(totals)
    yield pa.record_batch([pa.array(used), pa.array(totals[used])], names=["token", "uses"])


def _place(number, mark: int) -> tuple:
    """A key that orders ids as Spark does, NULL first."""
    return number is not None, number, mark


def _part_begins(encoded: DataFrame) -> list[tuple]:
    """The least key of each range of about equal row counts, as many ranges as
    the table has splits. Only ids and checksums are read."""
    keys = encoded.select("id", "mark")
    ranges = keys.repartitionByRange(max(1, encoded.rdd.getNumPartitions()), "id", "mark")
    least = ranges.groupBy(F.spark_partition_id()).agg(F.min(F.struct("id", "mark")).alias("least"))
    return sorted(_place(*row["least"]) for row in least.select("least").collect())


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every whole text, append ``end_id`` to each, and write the token
    files to ``folder``, which must not exist.

    A NULL or empty text has only the end id. Rows with a NULL id come first;
    of rows with the same id, the order is that of a checksum of their tokens, so
    that very many of them can be split over several parts. The vocabulary file must suit ``count_tokens``. Ranks are kept in memory: one
    number for each id of the vocabulary."""
    kind = docs.schema[id_col].dataType.simpleString()
    encoded = settle(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
            _encoded(tokenizer_path, end_id), f"id {kind}, ids binary"
        ).withColumn("mark", F.crc32("ids")),
        "token-ids",
    )
    uses = encoded.select("ids").mapInArrow(_counted, "token long, uses long").groupBy("token").agg(F.sum("uses"))
    by_use = [row[0] for row in sorted(uses.collect(), key=lambda row: (-row[1], row[0]))]
    spark = docs.sparkSession
    spark.createDataFrame(list(enumerate(by_use)), "rank int, token long").coalesce(1).write.parquet(f"{folder}/ranks")
    rank_of = np.zeros(max(by_use, default=0) + 1, dtype=np.uint32)
    rank_of[by_use] = np.arange(len(by_use), dtype=np.uint32)
    shared = spark.sparkContext.broadcast(rank_of)
    begins = _part_begins(encoded)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = [np.frombuffer(ids.as_buffer(), dtype=np.uint32) for ids in batch.column(1)]
            coded = [pack(shared.value[one]) for one in tokens]
            keys = map(_place, batch.column(0).to_pylist(), batch.column(2).to_pylist())
            yield pa.record_batch(
                [
                    batch.column(0),
                    batch.column(2),
                    pa.array([bisect_right(begins, key) - 1 for key in keys], pa.int32()),
                    pa.array(map(len, tokens), pa.int64()),
                    pa.array([control for control, _ in coded], pa.binary()),
                    pa.array([data for _, data in coded], pa.binary()),
                ],
                names=["id", "mark", "part", "n_tokens", "control", "data"],
            )

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            ends = before + np.cumsum(batch.column("n_tokens").to_numpy())
            starts = pa.array(np.concatenate(([before], ends[:-1]))[: len(ends)], pa.int64())
            before = int(ends[-1]) if len(ends) else before
            yield pa.record_batch([*batch.columns, starts], names=[*batch.schema.names, "offset"])

    rows = f"id {kind}, mark long, part int, n_tokens long, control binary, data binary"
    (
        encoded.mapInArrow(packed, rows)
        .repartitionById(max(1, len(begins)), "part")
        .sortWithinPartitions("id", "mark", "data")
        .mapInArrow(placed, f"{rows}, offset long")
        .drop("mark")
        .write.parquet(f"{folder}/texts")
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the token files in ``folder``: ``id``, ``start`` (tokens
    of all documents before it), ``n_tokens``, and ``ids``, its token ids as
    little-endian unsigned 32-bit integers."""
    ranks = spark.read.parquet(f"{folder}/ranks").collect()
    token_of = np.zeros(len(ranks), dtype="<u4")
    for rank, token in ranks:
        token_of[rank] = token
    shared = spark.sparkContext.broadcast(token_of)
    texts = spark.read.parquet(f"{folder}/texts")
    # One row for each part, so no larger than the list of the writing tasks.
    parts = texts.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    placed = texts.join(F.broadcast(parts.select("part", F.coalesce(before, F.lit(0)).alias("before"))), "part")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(name).to_pylist() for name in ("control", "data", "n_tokens")]
            ids = [shared.value[unpack(*row)].tobytes() for row in zip(*columns)]
            yield pa.record_batch(
                [batch.column(0), batch.column(1), batch.column(2), pa.array(ids, pa.binary())],
                names=["id", "start", "n_tokens", "ids"],
            )

    kind = texts.schema["id"].dataType.simpleString()
    return placed.select("id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "control", "data").mapInArrow(
        run, f"id {kind}, start long, n_tokens long, ids binary"
    )
