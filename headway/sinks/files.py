"""File sinks for every layer of the refinement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from headway import schemas
from headway.functions.packing import packed_by, unpacked
from headway.versions import next_version

CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"

# Options shared by the CSV writer and reader so that exports read back
# losslessly: doubled quotes, NULL as an empty field, padding kept.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
    "timeZone": "UTC",
    "encoding": "UTF-8",
}


def _entity_rows(entities: DataFrame, payload: str) -> DataFrame:
    """Entity rows in the common snapshot entity shape, keyed by file."""
    tu = F.col("entity.trip_update") if payload == "trip_update" else F.lit(None).cast(schemas.TRIP_UPDATE)
    ve = F.col("entity.vehicle") if payload == "vehicle" else F.lit(None).cast(schemas.VEHICLE)
    entity = F.struct(F.col("entity.id").alias("id"), tu.alias("trip_update"), ve.alias("vehicle"))
    return entities.select("file_path", entity.alias("entity"))


def document_texts(files: DataFrame, trip_updates: DataFrame, vehicle_positions: DataFrame) -> DataFrame:
    """The rows of ``snapshot_documents`` with their ``entity`` list as JSON text.

    Entities of other files are dropped first. The rest meet their file in the
    grouping itself, so whole documents are never joined, sorted or moved. They
    move as compressed JSON text, a quarter of the size of nested rows, most of
    whose fields are missing or short."""
    spark = files.sparkSession
    file = F.struct("feed_type", F.col("poll_time").alias("run_timestamp"), "header")
    entities = _entity_rows(trip_updates, "trip_update").unionByName(_entity_rows(vehicle_positions, "vehicle"))
    wanted = entities.join(files.select("file_path"), "file_path", "left_semi").select("file_path", F.to_json("entity").alias("entity"))
    rows = packed_by(wanted, "file_path", "entity").unionByName(files.select("file_path", file.alias("file")), allowMissingColumns=True)
    # Small documents are slow to write for their number, not their size, by which
    # adaptive execution would pack them into one task. A given count stays.
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    grouped = rows.repartition(tasks, "file_path").groupBy("file_path").agg(
        F.collect_list("entity").alias("entity"), F.collect_list("file").alias("files")
    )
    header = F.when(F.col("file.header.timestamp").isNotNull(), F.col("file.header"))
    documents = grouped.select("entity", F.explode("files").alias("file")).select(
        "file.feed_type", "file.run_timestamp", header.alias("header"), "entity"
    )
    return unpacked(documents, "entity").withColumn("entity", F.concat(F.lit("["), "entity", F.lit("]")))


def snapshot_documents(files: DataFrame, trip_updates: DataFrame, vehicle_positions: DataFrame) -> DataFrame:
    """One snapshot document per landed file: ``feed_type, run_timestamp,
    header, entity``. The header is omitted when its timestamp is missing;
    a file without entities gets an empty list. Entities are grouped per file,
    so a document holds one poll of one feed."""
    texts = document_texts(files, trip_updates, vehicle_positions)
    return texts.withColumn("entity", F.from_json("entity", ArrayType(schemas.ENTITY)))


def land_snapshots(documents: DataFrame, root: str) -> None:
    """Writes each document as compressed JSON under ``feed_type=<type>/run_timestamp=<poll>``.

    Dynamic partition overwrite replaces only the polls being written, so
    landing a poll again replaces that poll's document and nothing else."""
    (
        documents.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "gzip")
        .partitionBy("feed_type", "run_timestamp")
        .json(root)
    )


def append_snapshots(documents: DataFrame, root: str, files: int | None = None) -> None:
    """Appends documents as compressed JSON lines, each carrying its ``feed_type`` and
    ``run_timestamp``, for backfills that land many polls at once, in at most
    ``files`` files. Existing files are never touched, so a file stream over
    ``root`` sees each appended file exactly once."""
    out = documents.coalesce(files) if files else documents
    out.write.mode("append").option("compression", "gzip").json(root)


def write_layer(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replaces a stored table. Readers (``read_layer``) see the old version
    until the new one is complete."""
    with next_version(df.sparkSession, path) as version:
        df.write.format(fmt).save(version)


def write_stop_events(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replaces the stop-event table as ``write_layer`` does, partitioned by
    ``service_date``.

    A rebalance on the partition column groups each day's rows into few
    files, while adaptive execution splits a day too large for one task."""
    with next_version(df.sparkSession, path) as version:
        df.hint("rebalance", "service_date").write.format(fmt).partitionBy("service_date").save(version)


def land_timetables(stop_times: DataFrame, trips: DataFrame, calendar: DataFrame, stops: DataFrame, root: str) -> None:
    """Writes every timetable snapshot as a folder ``<snapshot_id>`` with one
    folder of CSV files for each of the four tables (see ``read_timetable_csv``).
    NULL is an empty field and empty text a quoted one."""
    for name, table in (("stop_times", stop_times), ("trips", trips), ("calendar", calendar), ("stops", stops)):
        for row in table.select("snapshot_id").distinct().collect():
            snapshot = table.where(F.col("snapshot_id") == row["snapshot_id"]).drop("snapshot_id")
            snapshot.write.mode("overwrite").options(**CSV_OPTIONS).csv(f"{root.rstrip('/')}/{row['snapshot_id']}/{name}")


def export_scores_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Exports a score table as CSV with a header; NULL is an empty field and
    text with commas or quotes is quoted with doubled quotes."""
    out = df.repartition(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
