"""Exactly-once streaming ingestion of rides into the trip store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyloom.operators.trips.ingest import RIDE_FIELDS, driver_key, with_parsed_times
from tallyloom.sources import schemas
from tallyloom.sources.tables import StagedTable
from tallyloom.sources.trip_store import TripStore
from tallyloom.streaming.arrivals import FileStreamConfig


def stream_trips(store: TripStore, stream_config: FileStreamConfig) -> StreamingQuery:
    """Ingest each micro-batch of rides, writing invalid rows and their rejection reasons to ``quarantine/<batch>``.

    The store deduplicates against existing rides, so the stream is stateless and a batch that is
    replayed after a restart inserts only the missing rides.
    """

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        invalid_df = (
            store.ingest(batch_df)
            .where(F.col("status") == "invalid")
            .select("feed_index", "reason")
        )
        rejected_df = batch_df.join(invalid_df, "feed_index")
        StagedTable(
            store.spark, f"{store.folder}/quarantine/{batch_id}", rejected_df.schema
        ).replace(rejected_df)

    return stream_config.start(
        stream_config.read(store.spark, schemas.TRIP_FEED), "append", ingest_batch
    )


def read_trips_after(store: TripStore, trip_id: int) -> DataFrame:
    """Return the trips stored after ``trip_id``, with parsed times and the name key used to match their driver."""
    driver_keys_df = store.drivers.read().select(
        "driver_id", driver_key().alias("driver")
    )
    new_trips_df = with_parsed_times(
        store.trips.read().where(F.col("trip_id") > trip_id)
    )
    return new_trips_df.join(driver_keys_df, "driver_id").select(
        "trip_id", "driver", *RIDE_FIELDS
    )
