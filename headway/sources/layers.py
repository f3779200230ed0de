"""Stored layers and CSV exports read back with declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from headway import schemas
from headway.sinks.files import CSV_OPTIONS, CSV_TIMESTAMP_FORMAT
from headway.versions import MissingTableError, current_version

SCORE_SCHEMAS = {"route": schemas.ROUTE_SCORES, "stop": schemas.STOP_SCORES}


# Stands for empty text while CSV fields are read, where an unquoted empty field is NULL.
EMPTY_TEXT = "\x01"


def read_layer(spark: SparkSession, path: str, schema: StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """Reads the current version of a stored bronze, silver or gold table, or
    the files that a stream has appended at ``path``.

    With a declared schema, columns come in declared order, and a partition
    column such as ``service_date`` keeps its declared type."""
    reader = spark.read.format(fmt)
    if schema is None:
        return reader.load(current_version(spark, path) or path)
    return reader.schema(schema).load(current_version(spark, path) or path).select(*schema.fieldNames())


def read_published(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """As ``read_layer``, for a table that must have been published."""
    if current_version(spark, path) is None:
        raise MissingTableError(f"no table has been published at {path}")
    return read_layer(spark, path, schema, fmt)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """CSV files with a header, every column as text by its name. An empty field
    is NULL, a quoted empty one is empty text, and blank lines are skipped."""
    raw = spark.read.options(**CSV_OPTIONS).option("emptyValue", EMPTY_TEXT).option("inferSchema", "false").csv(path)
    text = [F.when(F.col(f"`{name}`") == EMPTY_TEXT, "").otherwise(F.col(f"`{name}`")) for name in raw.columns]
    return raw.select(*[one.alias(name) for one, name in zip(text, raw.columns)])


def read_scores_csv(spark: SparkSession, path: str, kind: str = "route") -> DataFrame:
    """Reads exported route or stop scores by column name.

    Every field is read as text first and cast by name, so column order and
    leading zeros in ids do not matter; an empty field is NULL, a quoted empty
    one is empty text, and blank lines are skipped."""
    schema = SCORE_SCHEMAS[kind]
    raw = read_csv_text(spark, path)
    cols = []
    for field in schema.fields:
        col = F.col(field.name)
        if field.dataType.typeName() == "timestamp":
            col = F.to_timestamp(col, CSV_TIMESTAMP_FORMAT)
        elif field.dataType.typeName() != "string":
            col = col.try_cast(field.dataType)
        cols.append(col.alias(field.name))
    return raw.select(*cols)
