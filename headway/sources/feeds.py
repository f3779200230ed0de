"""Realtime feed files and snapshot documents.

A snapshot is one polled document ``{header: {timestamp}, entity: [...]}``.
Landed snapshots are stored either as tables (one row per file plus one row
per entity) or as JSON documents laid out by feed type and poll time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from headway import schemas
from headway.functions.text import integer_text
from headway.settings import FEED_TYPES

# Poll time and feed type of a landed document, from either layout:
# .../feed_type=<type>/run_timestamp=<poll>/part-*.json or .../<type>/<poll>.json,
# plain or compressed.
_PARTITIONED = r"feed_type=([^/]+)/run_timestamp=([0-9]+)/[^/]+$"
_FLAT = r"([^/=]+)/([0-9]+)\.json(?:\.gz)?$"
_DOCUMENTS = "*.{json,json.gz}"


def header_timestamp(header: Column) -> Column:
    """The feed's own creation time as BIGINT; NULL when missing or not an integer."""
    return integer_text(header.getField("timestamp"))


def snapshot_name(feed_type: Column, poll_time: Column) -> Column:
    """The canonical name of a polled file, ``raw/<feed_type>/<poll_time>.json``."""
    return F.concat(F.lit("raw/"), feed_type, F.lit("/"), poll_time.cast("string"), F.lit(".json"))


def with_path_fields(df: DataFrame, path: Column) -> DataFrame:
    """Adds ``feed_type``, ``poll_time`` and ``source_file`` parsed from a landed path."""
    part_type = F.regexp_extract(path, _PARTITIONED, 1)
    part_poll = F.regexp_extract(path, _PARTITIONED, 2)
    flat_type = F.regexp_extract(path, _FLAT, 1)
    flat_poll = F.regexp_extract(path, _FLAT, 2)
    feed_type = F.when(part_type != "", part_type).otherwise(F.when(flat_type != "", flat_type))
    poll = F.when(part_poll != "", part_poll).otherwise(F.when(flat_poll != "", flat_poll))
    return (
        df.withColumn("feed_type", feed_type)
        .withColumn("poll_time", poll.try_cast("bigint"))
        .withColumn("source_file", snapshot_name(F.col("feed_type"), F.col("poll_time")))
    )


def read_snapshots(
    spark: SparkSession, path: str, feed_type: str | None = None, schema=schemas.SNAPSHOT_RECORD
) -> DataFrame:
    """Reads landed JSON snapshot documents with a declared schema.

    Returns ``feed_type, poll_time, source_file, header, entity``, one row per
    document. Understood layouts: one document per poll, partitioned
    (``land_snapshots``) or flat (``<feed_type>/<poll_time>.json``), and
    appended batches whose documents carry ``feed_type`` and ``run_timestamp``
    (``append_snapshots``). ``source_file`` is the document's canonical name,
    whichever layout it was read from, or its path where that tells no poll."""
    docs = (
        spark.read.schema(schema)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", _DOCUMENTS)
        .json(path)
    )
    return snapshot_rows(docs, feed_type)


def snapshot_rows(docs: DataFrame, feed_type: str | None = None) -> DataFrame:
    """Tags raw documents (batch or stream) with their identity: the fields
    they carry, else those of their landed path."""
    names = set(docs.columns)
    if {"feed_type", "run_timestamp"} <= names:
        docs = docs.withColumnRenamed("feed_type", "_own_type").withColumnRenamed("run_timestamp", "_own_poll")
    else:
        docs = docs.withColumn("_own_type", F.lit(None).cast("string")).withColumn("_own_poll", F.lit(None).cast("bigint"))
    tagged = with_path_fields(docs, F.col("_metadata.file_path"))
    tagged = (
        tagged.withColumn("feed_type", F.coalesce("_own_type", "feed_type"))
        .withColumn("poll_time", F.coalesce("_own_poll", "poll_time"))
        .withColumn(
            "source_file",
            F.coalesce(snapshot_name(F.col("feed_type"), F.col("poll_time")), F.col("_metadata.file_path")),
        )
    )
    if feed_type is not None:
        tagged = tagged.filter(F.col("feed_type") == feed_type)
    return tagged.select("feed_type", "poll_time", "source_file", "header", "entity")


def newest_files(files: DataFrame) -> DataFrame:
    """Per feed type, the landed file with the greatest poll time, whatever its
    landing time or header: ``feed_type, file_path, poll_time, header``."""
    newest = F.max_by(F.struct("file_path", "poll_time", "header"), F.col("poll_time"))
    return files.groupBy("feed_type").agg(newest.alias("f")).select("feed_type", "f.*")


def newest_file(files: DataFrame, feed_type: str) -> Row | None:
    """The newest file of one feed type, fetched as a single small row so that
    later scans can push ``file_path = <literal>`` down to storage."""
    rows = newest_files(files.filter(F.col("feed_type") == feed_type)).collect()
    return rows[0] if rows else None


def snapshot_inventory(files: DataFrame, feed_types=FEED_TYPES) -> DataFrame:
    """Landed file count per feed type; a feed type with no files counts 0."""
    spark = files.sparkSession
    kinds = spark.createDataFrame([(t,) for t in feed_types], "feed_type string")
    counts = files.groupBy("feed_type").agg(F.count(F.lit(1)).alias("file_count"))
    return kinds.join(F.broadcast(counts), "feed_type", "left").select(
        "feed_type", F.coalesce("file_count", F.lit(0)).cast("bigint").alias("file_count")
    )


def file_inventory(spark: SparkSession, root: str, feed_types=FEED_TYPES) -> DataFrame:
    """``snapshot_inventory`` of a landing folder, listing paths only (no file contents are read)."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", _DOCUMENTS)
        .load(root)
        .select("path")
    )
    files = with_path_fields(listing, F.col("path")).select("feed_type")
    return snapshot_inventory(files, feed_types)
