"""Thresholds, time zones and size bounds shared by every operator."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    """Scoring and cleaning parameters.

    The values are part of the product's published semantics: a stop arrival
    is on time when it is at most five minutes late, a score needs thirty
    samples, and delays outside (-1 h, +3 h) are treated as feed errors.
    """

    on_time_seconds: int = 300
    min_samples: int = 30
    min_delay_exclusive: int = -3600
    max_delay_exclusive: int = 10800
    arrivals_grace_seconds: int = 60
    due_within_seconds: int = 30
    on_time_label_seconds: int = 60
    poll_seconds: int = 180
    sighting_seconds: int = 900
    sighting_metres: int = 200
    batch_tz: str = "UTC"
    local_tz: str = "Europe/Dublin"


DEFAULTS = Settings()

# Default publication instant of the scores: 2025-11-03 09:00:00 UTC.
DEFAULT_AS_OF = 1762160400

# The two realtime feed types a deployment polls.
FEED_TYPES = ("trip_updates", "vehicle_positions")

# Hour-of-day buckets as [start, end) local hours; every other hour is night.
HOUR_BUCKETS = (
    ("am_peak", 7, 10),
    ("midday", 10, 16),
    ("pm_peak", 16, 19),
    ("evening", 19, 23),
)
NIGHT = "night"

# Member files of a GTFS timetable archive that are kept when unpacking.
TIMETABLE_MEMBERS = (
    "agency.txt",
    "routes.txt",
    "stops.txt",
    "trips.txt",
    "stop_times.txt",
    "calendar.txt",
    "calendar_dates.txt",
    "feed_info.txt",
)
