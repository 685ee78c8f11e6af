"""Scraped rental calendars: loading, price statistics and forecasts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.execution import materialize
from tallyloom.functions.columns import evaluate_once
from tallyloom.functions.dates import iso_date, month_start
from tallyloom.functions.numbers import money, parse_decimal, whole_number
from tallyloom.operators.aggregates import describe
from tallyloom.operators.models.forecasting import LagForecast
from tallyloom.operators.models.metrics import regression_metrics
from tallyloom.operators.models.regression import fit_polynomial, polynomial_at
from tallyloom.operators.timeseries import autocorrelation
from tallyloom.sources import schemas
from tallyloom.sources.files import input_folder_name, read_csv
from tallyloom.sources.tables import JobOutputs, StagedTable, read_table

CALENDAR_FILE_GLOB = "*calendar.csv.gz"
FORECAST = LagForecast(
    by=["state_code"],
    day="stay_date",
    value="avg_price",
    lags=7,
    cutoff=date(2022, 1, 1),
)
FORECAST_HORIZON = date(2025, 12, 31)
FOREST_PARAMS = {"trees": 100, "depth": 5, "seed": 7}
AUTOCORRELATION_LAGS = 25
QUANTILE_PERCENTS = [25, 50, 75]
# The sketch's rank error is 1 / accuracy, a tenth of a percentage point.
QUANTILE_ACCURACY = 1000
TREND_DEGREE = 2
TREND_DAYS_AHEAD = 30


def load_calendars(spark: SparkSession, source_dir: str, table_dir: str) -> DataFrame:
    """Load the calendar files under ``source_dir`` and overwrite the table at ``table_dir``, partitioned by state.

    The state code comes from each file's directory name, either ``xx`` or ``state_code=xx``.
    Values that cannot be parsed become null.
    """
    # Gzip files are not splittable anyway, so multiline parsing costs no parallelism.
    read_options = {"pathGlobFilter": CALENDAR_FILE_GLOB, "recursiveFileLookup": True}
    raw = read_csv(
        spark, source_dir, schemas.CALENDAR_FILE, multiline=True, **read_options
    )
    parsed = raw.select(
        F.regexp_replace(input_folder_name(), r"\Astate_code=", "").alias("state_code"),
        "listing_id",
        iso_date("calendar_date").alias("stay_date"),
        F.when(
            F.col("availability").isin("t", "f"), F.col("availability") == "t"
        ).alias("is_available"),
        *[
            money(name, "decimal(18,2)").alias(name)
            for name in ("price", "adjusted_price")
        ],
        *[
            whole_number(name).alias(name)
            for name in ("minimum_nights", "maximum_nights")
        ],
    )
    staged = StagedTable(spark, table_dir, parsed.schema).replace(
        parsed, partition_by=["state_code"]
    )
    # Spark reads an empty partition value back as null.
    return staged.fillna({"state_code": ""}).select(parsed.columns)


def parse_nightly_prices(calendar: DataFrame) -> DataFrame:
    """``state_code, listing_id, stay_date, price``, with null for a bad date or price."""
    with_stay_date = calendar.withColumn(
        "stay_date", evaluate_once(iso_date("calendar_date"))
    )
    return with_stay_date.select(
        "state_code", "listing_id", "stay_date", money("price").alias("price")
    )


def compute_daily_mean_price(nightly_prices: DataFrame) -> DataFrame:
    """Compute the mean price per state and day, imputing missing prices with the state's mean.

    Imputation is applied to the daily aggregates, so the raw rows are scanned once and no join is needed.
    """
    state_window = Window.partitionBy("state_code")
    state_mean = F.try_divide(
        F.sum("total").over(state_window), F.sum("n_priced").over(state_window)
    )
    return (
        nightly_prices.groupBy("state_code", "stay_date")
        .agg(
            F.count("*").alias("n_rows"),
            F.count("price").alias("n_priced"),
            F.sum("price").alias("total"),
        )
        .withColumn("n_imputed", F.col("n_rows") - F.col("n_priced"))
        .withColumn(
            "avg_price",
            (F.zeroifnull("total") + F.col("n_imputed") * state_mean) / F.col("n_rows"),
        )
        .where(F.col("stay_date").isNotNull())
        .select("state_code", "stay_date", "n_rows", "n_imputed", "avg_price")
    )


def _read_nightly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_nightly_prices(read_table(spark, data_dir, "listing_calendar"))


def _build_forecast_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = compute_daily_mean_price(_read_nightly_prices(spark, data_dir)).select(
        "state_code", "stay_date", "avg_price"
    )
    return FORECAST.examples(
        daily.dropna().where(F.col("stay_date") <= FORECAST_HORIZON)
    )


def calendar_daily_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mean listing price per state, imputing missing prices with the state's mean."""
    return compute_daily_mean_price(_read_nightly_prices(spark, data_dir))


def price_forecast_linear(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each state's next-day mean price by linear regression on seven lags; write models and forecasts."""
    outputs = JobOutputs(spark, output_dir, "price_forecast_linear")
    examples = materialize(_build_forecast_examples(spark, data_dir))
    models = outputs.save("models", FORECAST.fit_linear(examples))
    forecasts = FORECAST.predict_linear(examples, models).select(
        "state_code", "stay_date", "avg_price", "prediction"
    )
    return outputs.save("forecasts", forecasts)


def price_forecast_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each state's linear price forecast on the test period."""
    examples = materialize(_build_forecast_examples(spark, data_dir))
    forecasts = FORECAST.predict_linear(examples, FORECAST.fit_linear(examples)).where(
        F.col("n_train").isNotNull()
    )
    scores = regression_metrics(
        forecasts, "avg_price", "prediction", ["state_code", "n_train"]
    )
    return scores.withColumnRenamed("n", "n_test")


def price_forecast_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each state's next-day mean price with a random forest on seven lags; write the test metrics."""
    forecasts = materialize(
        FORECAST.predict_by_forest(
            _build_forecast_examples(spark, data_dir), **FOREST_PARAMS
        )
    )
    scores = regression_metrics(
        forecasts.where("is_test"), "avg_price", "prediction", ["state_code"]
    )
    JobOutputs(spark, output_dir, "price_forecast_forest").save("test_scores", scores)
    return forecasts


def price_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of the overall daily mean price, to help choose the number of forecast lags."""
    daily = (
        _read_nightly_prices(spark, data_dir)
        .groupBy("stay_date")
        .agg(F.avg("price").alias("price"))
    )
    return autocorrelation(
        daily.dropna().where(F.col("price") != 0),
        "stay_date",
        "price",
        AUTOCORRELATION_LAGS,
    )


def calendar_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and exact quartiles of price and minimum/maximum nights per state."""
    night_limits = [
        parse_decimal(name).alias(name) for name in ("minimum_nights", "maximum_nights")
    ]
    calendar = read_table(spark, data_dir, "listing_calendar")
    measures = calendar.select(
        "state_code", money("price").alias("price"), *night_limits
    )
    return describe(
        measures.unpivot("state_code", None, "measure", "value"),
        "value",
        ["state_code", "measure"],
    )


def calendar_price_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate price quartiles per state and month using mergeable sketches, in one pass and without a sort."""
    approx_quantiles = F.percentile_approx(
        "price", [percent / 100 for percent in QUANTILE_PERCENTS], QUANTILE_ACCURACY
    )
    price_by_percent = F.map_from_arrays(F.lit(QUANTILE_PERCENTS), "prices")
    return (
        _read_nightly_prices(spark, data_dir)
        .groupBy("state_code", month_start("stay_date").alias("month"))
        .agg(F.count("price").alias("n"), approx_quantiles.alias("prices"))
        .dropna()
        .select(
            "state_code",
            "month",
            "n",
            F.explode(price_by_percent).alias("percent", "price"),
        )
        .select("state_code", "month", "percent", "n", "price")
    )


def listing_price_polynomial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quadratic trend to each listing's prices over time and extrapolate it 30 days ahead."""
    points = _read_nightly_prices(spark, data_dir).select(
        "listing_id", F.unix_date("stay_date").alias("day"), "price"
    )
    return fit_polynomial(points, "day", "price", TREND_DEGREE, ["listing_id"]).select(
        "listing_id",
        F.col("n").alias("n_points"),
        F.date_from_unix_date("x_min").alias("first_date"),
        F.date_from_unix_date("x_max").alias("last_date"),
        polynomial_at(F.col("x_min")).alias("fit_first"),
        polynomial_at(F.col("x_max")).alias("fit_last"),
        polynomial_at(F.col("x_max") + TREND_DAYS_AHEAD).alias("fit_ahead"),
    )
