"""Display texts: score bands, arrival labels and delay texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from headway.settings import DEFAULTS, Settings


def score_band(score: Column) -> Column:
    """Map colour of a score: gray without a score, then green, lime, amber, red."""
    return (
        F.when(score.isNull(), F.lit("gray"))
        .when(score >= 4, F.lit("green"))
        .when(score >= 3, F.lit("lime"))
        .when(score >= 2, F.lit("amber"))
        .otherwise(F.lit("red"))
    )


def score_label(score: Column) -> Column:
    """The score with one decimal, or ``No data``."""
    return F.when(score.isNull(), F.lit("No data")).otherwise(F.format_string("%.1f", score))


def _half_up_minutes(seconds: Column) -> Column:
    """floor(seconds / 60 + 0.5) for a non-negative whole number of seconds."""
    return F.floor((seconds + F.lit(30)) / F.lit(60)).cast("bigint")


def eta_label(predicted_time: Column, now: Column, settings: Settings = DEFAULTS) -> Column:
    """``Due`` when at most 30 s away (or past), else ``N min``."""
    ahead = predicted_time - now
    minutes = _half_up_minutes(ahead)
    return (
        F.when(predicted_time.isNull(), F.lit(None).cast("string"))
        .when(ahead <= settings.due_within_seconds, F.lit("Due"))
        .when(minutes <= 1, F.lit("1 min"))
        .otherwise(F.concat(minutes.cast("string"), F.lit(" min")))
    )


def delay_label(delay_sec: Column, settings: Settings = DEFAULTS) -> Column:
    """``On time`` within a minute either way, else ``N min late`` or ``N min early``."""
    magnitude = F.abs(delay_sec.cast("bigint"))
    minutes = _half_up_minutes(magnitude).cast("string")
    return (
        F.when(delay_sec.isNull(), F.lit(None).cast("string"))
        .when(magnitude < settings.on_time_label_seconds, F.lit("On time"))
        .when(delay_sec > 0, F.concat(minutes, F.lit(" min late")))
        .otherwise(F.concat(minutes, F.lit(" min early")))
    )


def delay_text(delay: Column) -> Column:
    """``[-]XmYs`` of a delay in seconds, ``n/a`` when unknown."""
    magnitude = F.abs(delay.cast("bigint"))
    sign = F.when(delay < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(delay.isNull(), F.lit("n/a")).otherwise(
        F.concat(
            sign,
            F.floor(magnitude / 60).cast("bigint").cast("string"),
            F.lit("m"),
            F.pmod(magnitude, F.lit(60)).cast("string"),
            F.lit("s"),
        )
    )
