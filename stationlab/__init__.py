"""stationlab: daily station weather observations on Spark.

Layers raw readings into bronze, silver and gold tables, fits and evaluates a
precipitation regression, and provides the station-day analytics, audits,
incremental merges and streaming jobs built on the same cleaning rules.
"""

__all__ = []
