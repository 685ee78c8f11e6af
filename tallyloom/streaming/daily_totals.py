"""Streaming daily aggregates that handle late, out-of-order and duplicate rows.

Any day may be updated at any time, so there is no watermark.
"""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyloom.functions.columns import evaluate_once
from tallyloom.plans.activity import added_at, is_made
from tallyloom.plans.catalog import is_rated
from tallyloom.plans.rentals import parse_nightly_prices
from tallyloom.sources import schemas
from tallyloom.sources.tables import StagedTable
from tallyloom.streaming.arrivals import FileStreamConfig


def stream_daily_prices(
    spark: SparkSession, stream_config: FileStreamConfig, table_dir: str
) -> StreamingQuery:
    """Upsert the daily average price per state. The state store holds one row per state code and date."""
    totals_df = (
        parse_nightly_prices(stream_config.read(spark, schemas.LISTING_CALENDAR))
        .where(F.col("stay_date").isNotNull())
        .groupBy("state_code", "stay_date")
        .agg(
            F.count("*").alias("n_rows"),
            F.count("price").alias("n_priced"),
            F.avg("price").alias("avg_price"),
        )
    )
    return stream_config.start_upserts(
        totals_df,
        StagedTable(spark, table_dir, totals_df.schema),
        ["state_code", "stay_date"],
    )


def stream_daily_activity(
    spark: SparkSession, stream_config: FileStreamConfig, table_dir: str
) -> StreamingQuery:
    """Upsert daily interaction counts, deduplicating identical rows regardless of when they arrive.

    The state store holds a 32-byte digest per distinct row. ``build_session`` keeps that state on disk.
    """
    digest = F.unhex(F.sha2(F.to_json(F.struct("*")), 256))
    totals_df = (
        stream_config.read(spark, schemas.REVIEWS)
        .select(
            digest.alias("digest"),
            evaluate_once(F.to_date(added_at())).alias("day"),
            "is_made",
            "rating",
        )
        .where(F.col("day").isNotNull())
        .dropDuplicates(["digest"])
        .groupBy("day")
        .agg(
            F.count("*").alias("n_reviews"),
            F.count_if(is_made()).alias("n_made"),
            F.avg(F.when(is_rated(), F.col("rating"))).alias("mean_rating"),
        )
    )
    return stream_config.start_upserts(
        totals_df, StagedTable(spark, table_dir, totals_df.schema), ["day"]
    )
