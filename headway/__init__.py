"""headway: public-transport reliability analytics on Apache Spark.

Realtime GTFS feed snapshots and static timetables go in; stop-level delay
events, route and stop reliability scores, rankings, live vehicle views and
arrivals boards come out. Every operator is a plain DataFrame function, so the
same code runs on a laptop session or a large cluster, in batch or streaming.
"""

__version__ = "0.1.0"
