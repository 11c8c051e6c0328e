"""Availability analytics for car-park snapshot feeds, built on Spark DataFrames.

A poller records, every few minutes, how many lots are free at each car park. The
package turns those snapshots into a typed history, profiles it by day type and
time-of-day bucket, gates and fits a regression forest, and reports prediction
error against the newest readings, in batch or as Structured Streaming jobs.
"""

from lotcast.schemas import GRAIN, PROFILE

__all__ = ["GRAIN", "PROFILE"]
