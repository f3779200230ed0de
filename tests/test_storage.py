"""Sinks and readers: round trips, idempotent reruns and stage-alone runs."""

import os

from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from headway import schemas
from headway.sinks.files import export_scores_csv, write_stop_events
from headway.sources.layers import read_layer, read_scores_csv

from .compare import spark_rows


def _row_type(payload, kind):
    entity = StructType([StructField("id", StringType()), StructField(payload, kind)])
    return StructType([StructField("file_path", StringType()), StructField("entity", entity)])


def test_csv_export_keeps_awkward_names(spark, scratch):
    # Made-up stop rows with commas, quotes, padding, non-ASCII letters, NULLs and a leading-zero id.
    rows = [
        ("007", ' Main St, "The Quay" ', 53.1, -6.2, "weekday", "am_peak", None, 50.0, -0.5, None, 1, 1762160400),
        ("00000001", "Sráid an Mhuilinn", None, None, "sunday", "night", 4.5, 100.0, 0.0, 0.0, 30, 1762160400),
        (None, None, 1e-05, 180.0, "saturday", "midday", 1.0, 0.0, 12.34, 5.67, 31, 1762160400),
    ]
    df = spark.createDataFrame(rows, "stop_id string, stop_name string, stop_lat double, stop_lon double, day_type string, hour_bucket string, score_1_to_5 double, pct_on_time double, avg_delay_minutes double, delay_stddev_minutes double, sample_size bigint, t bigint")
    df = df.withColumn("last_updated", F.timestamp_seconds("t")).drop("t")
    path = os.path.join(scratch, "csv")
    export_scores_csv(df, path, single_file=True)
    assert spark_rows(read_scores_csv(spark, path, "stop")) == spark_rows(df)


def test_stop_events_partitioned_by_service_date(spark, scratch):
    # Made-up events, including a NULL and a dashed service date.
    rows = [("R", "T", "S", 1, d, 1, 1, 0, "weekday", "night", 1) for d in ("20251027", "2025-10-25", None)]
    df = spark.createDataFrame(rows, schemas.STOP_EVENTS)
    path = os.path.join(scratch, "silver")
    write_stop_events(df, path)
    assert spark_rows(read_layer(spark, path, schemas.STOP_EVENTS)) == spark_rows(df)
