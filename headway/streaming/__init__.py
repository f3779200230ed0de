"""Structured Streaming jobs over landed snapshot files.

Polls land continuously and late files count when they land, so none of
these streams uses a watermark: bronze and silver are appended exactly once
through checkpointed file sinks; the newest snapshot per feed is held as
aggregation state; route and stop scores keep their mergeable integer sums
as state and republish the whole table after every micro-batch."""
