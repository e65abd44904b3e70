"""The unique station-day table kept current from the reading stream.

Each micro-batch's valid readings are reduced to per-station-day partials
(the preferred row and a report count) and upserted into the month-partitioned
station-day store. The months of a batch appear together with its id, so a
batch replayed after a failure is known to be merged and no report is counted
twice. No lateness limit applies: a year-late reading still
replaces an older one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from stationlab.operators.station_day import station_day_partials, valid_readings
from stationlab.plans.incremental import merge_station_day_partials, read_station_day_store
from stationlab.streaming.owners import ForeignStoreError, claim


def upsert_batch_merger(store_dir: str, owner: str | None = None):
    """A ``foreachBatch`` function; ``owner`` names the stream whose batch ids the store holds."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        if owner is not None:
            claim(batch.sparkSession, store_dir, owner)
        merge_station_day_partials(station_day_partials(valid_readings(batch)), store_dir, batch_id)

    return merge


def station_day_stream_writer(readings: DataFrame, store_dir: str, checkpoint_dir: str):
    return readings.writeStream.foreachBatch(upsert_batch_merger(store_dir, checkpoint_dir)).option(
        "checkpointLocation", checkpoint_dir
    )


__all__ = ["ForeignStoreError", "station_day_stream_writer", "upsert_batch_merger", "read_station_day_store"]
