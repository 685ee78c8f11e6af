"""Currency, commodity and policy-rate series: loading, returns and statistical tests."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.dates import iso_date, period_label
from tallyloom.functions.numbers import finite_or_null, is_finite, zero_below
from tallyloom.operators.aggregates import histogram
from tallyloom.operators.cleaning import keep_last
from tallyloom.operators.statistics import correlation_test, t_test, unit_root_test
from tallyloom.operators.text.pages import extract_table_rows
from tallyloom.operators.timeseries import (
    forward_fill_months,
    difference,
    month_end_values,
    with_changes,
)
from tallyloom.sources import schemas
from tallyloom.sources.files import file_name, read_csv
from tallyloom.sources.tables import StagedTable, read_table

BASE_CURRENCY = "usd"
RATE_FILE_PREFIX = "rate"
FUNDING_RATE_FILE = "ratehome_08_to_22.csv"
INDEX_FILE = "index_08_to_22.csv"

# Inclusive start and end (day or month) of the periods that each analysis compares.
RETURN_PERIODS = {
    "before": ("2018-02-03", "2019-12-31"),
    "after": ("2020-01-01", "2022-10-01"),
}
STATIONARITY_PERIODS = {
    "early": ("2008-01-01", "2020-03-16"),
    "late": ("2020-03-17", "2022-09-30"),
}
CORRELATION_PERIODS = {"early": ("2008-01", "2020-03"), "late": ("2020-04", "2022-09")}
# Order of differencing needed to make each period's series stationary.
CORRELATION_DIFFERENCES = {"early": 1, "late": 2}
CARRY_DATE_RANGE = (date(2008, 1, 1), date(2022, 10, 1))
HISTOGRAM_BINS = 100
# 1-based positions of the rate decision tables on a central bank's page.
RATE_TABLES = {2: "rise", 3: "cut"}


def _parse_quote_day() -> Column:
    """Parse the local date as written. Converting to UTC first would shift midnight to the previous day."""
    return iso_date(F.substring("quote_date", 1, 10)).alias("quote_day")


def load_quotes(spark: SparkSession, source_dir: str, table_dir: str) -> DataFrame:
    """Overwrite the table at ``table_dir`` with one row per file and day from the CSV files in ``source_dir``.

    Duplicates are resolved by keeping the last line. Inverted currency pairs are restated against the base
    currency by taking reciprocals, which swaps their low and high prices.
    """
    raw = read_csv(spark, source_dir, schemas.QUOTE_FILE, multiline=True)
    quotes = raw.select(file_name().alias("file_name"), _parse_quote_day(), "*")
    deduplicated = keep_last(
        quotes.drop("quote_date").dropna(subset="quote_day"),
        ["file_name", "quote_day"],
        "line_no",
    )
    series = F.substring_index("file_name", "_", 1)
    is_inverted = series.endswith(BASE_CURRENCY)

    def normalize_price(price_col: str, inverted_price_col: str) -> Column:
        reciprocal = F.try_divide(F.lit(1.0), finite_or_null(inverted_price_col))
        return (
            F.when(is_inverted, reciprocal)
            .otherwise(finite_or_null(price_col))
            .alias(price_col)
        )

    table = deduplicated.select(
        "file_name",
        "quote_day",
        series.alias("series"),
        is_inverted.alias("is_inverted"),
        normalize_price("open_price", "open_price"),
        normalize_price("high_price", "low_price"),
        normalize_price("low_price", "high_price"),
        normalize_price("close_price", "close_price"),
        "volume",
    )
    return StagedTable(spark, table_dir, table.schema).replace(table)


def extract_rate_moves(pages: DataFrame) -> DataFrame:
    """Parse rate rises and cuts from stored pages (``file_name, html``) into typed rows."""
    move_by_table = F.create_map(
        *[F.lit(part) for entry in RATE_TABLES.items() for part in entry]
    )
    rows = extract_table_rows(
        pages, ["file_name"], "html", list(RATE_TABLES), ["date", "rate"]
    )
    return rows.select(
        "file_name",
        move_by_table[F.col("table_no")].alias("move"),
        "row_no",
        iso_date("date").alias("meeting_date"),
        F.col("rate").try_cast("double").alias("rate"),
    )


def get_daily_closes(quotes: DataFrame) -> DataFrame:
    """Return the last finite ``close_price`` by line number for each file and day, dropping unparseable dates."""
    return (
        quotes.where(is_finite("close_price"))
        .groupBy("file_name", _parse_quote_day())
        .agg(F.max_by("close_price", "line_no").alias("close_price"))
        .dropna()
    )


def _read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    quotes = read_table(spark, data_dir, "quotes")
    return get_daily_closes(
        quotes.where(
            ~F.col("file_name").startswith(RATE_FILE_PREFIX)
            & (F.col("close_price") > 0)
        )
    )


def _compute_period_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    changes = quotes_series_changes(spark, data_dir)
    return changes.select(
        "file_name",
        period_label("quote_day", RETURN_PERIODS).alias("period"),
        "log_return",
    ).dropna()


def quotes_series_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute differences, simple and log returns and the running mean for each price series."""
    return with_changes(
        _read_prices(spark, data_dir), "quote_day", "close_price", ["file_name"]
    )


def quotes_return_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a t-test on each price series for an increase in mean log return between the two periods."""
    return t_test(
        _compute_period_returns(spark, data_dir),
        "log_return",
        "period",
        tuple(RETURN_PERIODS),
        ["file_name"],
    )


def quotes_return_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of log returns for each price series and period."""
    return histogram(
        _compute_period_returns(spark, data_dir),
        "log_return",
        HISTOGRAM_BINS,
        ["file_name", "period"],
    )


def quotes_unit_root_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each price series for stationarity in levels, first differences and second differences."""
    prices = _read_prices(spark, data_dir).withColumn(
        "period", period_label("quote_day", STATIONARITY_PERIODS)
    )
    return unit_root_test(
        prices.dropna(),
        "quote_day",
        "close_price",
        ["file_name", "period"],
        differences=(0, 1, 2),
    )


def quotes_index_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the monthly changes of every price series with those of the currency index."""
    monthly = month_end_values(
        _read_prices(spark, data_dir), "quote_day", "close_price", ["file_name"]
    )
    monthly = monthly.withColumn(
        "period", period_label("month", CORRELATION_PERIODS)
    ).dropna()
    is_index = F.col("file_name") == INDEX_FILE
    group_cols = ["file_name", "period"]
    # Safe to broadcast: at most one row per month of the periods, regardless of input size.
    index_prices = F.broadcast(
        monthly.where(is_index).select(
            "month", F.col("close_price").alias("index_price")
        )
    )

    def difference_prices(price_col: str) -> Column:
        period_diffs = [
            F.when(
                F.col("period") == period,
                difference("month", price_col, diff_order, group_cols),
            )
            for period, diff_order in CORRELATION_DIFFERENCES.items()
        ]
        # Round so that floating-point error does not break rank ties between equal changes.
        return F.round(F.coalesce(*period_diffs), 8).alias(price_col)

    changes = (
        monthly.where(~is_index)
        .join(index_prices, "month")
        .select(
            *group_cols,
            difference_prices("close_price"),
            difference_prices("index_price")
        )
    )
    correlations = correlation_test(
        changes.dropna(), "close_price", "index_price", group_cols
    )
    return correlations.withColumn("p_value", zero_below("p_value", 1e-9))


def quotes_carry_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly gross return of borrowing at the funding rate and lending at each other policy rate."""
    quotes = read_table(spark, data_dir, "quotes").where(
        F.col("file_name").startswith(RATE_FILE_PREFIX)
    )
    rates = get_daily_closes(quotes).where(
        F.col("quote_day").between(*CARRY_DATE_RANGE)
    )
    monthly = forward_fill_months(
        month_end_values(rates, "quote_day", "close_price", ["file_name"]),
        CARRY_DATE_RANGE[1],
        ["file_name"],
    )
    is_funding = F.col("file_name") == FUNDING_RATE_FILE
    # Safe to broadcast: at most one row per month of the date range, regardless of input size.
    funding_rates = F.broadcast(
        monthly.where(is_funding).select(
            "month", F.col("close_price").alias("funding_rate")
        )
    )
    carry = F.try_divide(
        F.log1p(F.col("yield_rate") / 100), 1 + F.col("funding_rate") / 100
    )
    return (
        monthly.where(~is_funding)
        .withColumnRenamed("close_price", "yield_rate")
        .join(funding_rates, "month")
        .select(
            "file_name", "month", "yield_rate", "funding_rate", carry.alias("carry")
        )
    )
