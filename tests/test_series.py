"""Tests for forecasts, trends and hypothesis tests against NumPy reference implementations."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tallyloom.operators.statistics import unit_root_test
from tallyloom.operators.timeseries import autocorrelation
from tallyloom.plans import markets, markets_sql, rentals, rentals_sql
from tallyloom.plans.sql_fragments import iso_date, money
from tallyloom.sources.tables import StagedTable
from tests.support import assert_rows_equal, run_sql

CUTOFF = date(2022, 1, 1)
PRICED_NIGHTS_SQL = f"""(
    SELECT state_code, listing_id, {iso_date("calendar_date")} AS day, {money("price")} AS amount
    FROM listing_calendar WHERE day IS NOT NULL AND amount IS NOT NULL)"""


def load_series(data_dir, source_sql, key_col, date_col, value_col):
    sql = f"SELECT {key_col}, list({date_col} ORDER BY {date_col}), list({value_col} ORDER BY {date_col}) FROM ({source_sql})"
    _, rows = run_sql(data_dir, f"{sql} WHERE {value_col} IS NOT NULL GROUP BY 1")
    return {
        name: pd.Series(values, pd.to_datetime(days)) for name, days, values in rows
    }


def t_tail_probability(t, dof):
    """Return the upper-tail probability of Student's t by integrating the density with t = sqrt(dof) tan(angle)."""
    angles = [
        np.linspace(start, math.pi / 2, 200_001)
        for start in (math.atan(t / math.sqrt(dof)), -math.pi / 2)
    ]
    tail_area, total_area = (
        np.trapezoid(np.cos(grid) ** (dof - 1), grid) for grid in angles
    )
    return tail_area / total_area


@pytest.fixture(scope="module")
def closes(rough):
    return load_series(
        rough,
        markets_sql.QUOTES_SERIES_CHANGES,
        "file_name",
        "quote_day",
        "close_price",
    )


@pytest.fixture(scope="module")
def linear_forecasts(rough):
    forecasts = {}
    daily_prices = load_series(
        rough, rentals_sql.CALENDAR_DAILY_PRICE, "state_code", "stay_date", "avg_price"
    )
    for state, prices in daily_prices.items():
        x = np.column_stack([np.ones(len(prices)), *map(prices.shift, range(1, 8))])[7:]
        y = prices[7:]
        is_train = y.index.date < CUTOFF
        predicted = (
            x[~is_train] @ np.linalg.lstsq(x[is_train], y[is_train])[0]
            if is_train.sum() >= 8
            else None
        )
        forecasts[state] = (is_train.sum(), y[~is_train], predicted)
    return forecasts


def test_linear_forecasts_and_saved_models(spark, rough, linear_forecasts, tmp_path):
    expected = [
        (state, day.date(), price, None if predicted is None else predicted[i])
        for state, (_, actual, predicted) in linear_forecasts.items()
        for i, (day, price) in enumerate(actual.items())
    ]
    assert_rows_equal(
        rentals.price_forecast_linear(spark, rough, str(tmp_path)), expected, 1e-7
    )

    models = {
        model.state_code: model
        for model in StagedTable(spark, f"{tmp_path}/models").read().collect()
    }
    assert set(models) == {
        state
        for state, (*_, predicted) in linear_forecasts.items()
        if predicted is not None
    }
    for state, model in models.items():
        n_train, actual, predicted = linear_forecasts[state]
        lags = np.column_stack([actual.shift(days) for days in range(1, 8)])[7:]
        assert (
            model.n_train == n_train
            and model.intercept + lags @ model.coefficients
            == pytest.approx(predicted[7:])
        )


def test_forecast_scores(spark, rough, linear_forecasts):
    expected = []
    for state, (n_train, actual, predicted) in linear_forecasts.items():
        if predicted is not None and len(actual):
            abs_error = (actual - predicted).abs()
            mse = (abs_error**2).mean()
            mape = 100 * (abs_error / actual)[actual != 0].mean()
            r2 = 1 - mse / actual.var(ddof=0)
            expected.append(
                (state, n_train, len(actual), mse, mse**0.5, abs_error.mean(), mape, r2)
            )
    assert_rows_equal(rentals.price_forecast_scores(spark, rough), expected, 1e-7)


def test_constant_and_periodic_prices_are_forecast_exactly(table):
    days = [CUTOFF + timedelta(n) for n in range(-40, 5)]
    price_fns = {
        "flat": lambda day: 100.1,
        "weekly": lambda day: 80.0 + 20 * (day.weekday() > 4),
    }
    rows = [
        (state, day, price_fn(day))
        for state, price_fn in price_fns.items()
        for day in days
    ]
    series_df = table(rows, "state_code string, stay_date date, avg_price double")
    examples_df = rentals.FORECAST.examples(series_df)
    forecasts_df = rentals.FORECAST.predict_linear(
        examples_df, rentals.FORECAST.fit_linear(examples_df)
    )
    assert_rows_equal(
        forecasts_df.select("state_code", "stay_date", "prediction"),
        [row for row in rows if row[1] >= CUTOFF],
    )
    acf_df = autocorrelation(
        series_df, "stay_date", "avg_price", 50, ["state_code"]
    ).where("lag_n IN (7, 50)")
    assert_rows_equal(
        acf_df,
        [
            ("flat", 7, 38, None),
            ("flat", 50, 0, None),
            ("weekly", 7, 38, 1.0),
            ("weekly", 50, 0, None),
        ],
    )


def test_forest_forecasts_beat_mean_baseline_and_stay_within_training_range(
    spark, rough, linear_forecasts
):
    forecasts_pdf = rentals.price_forecast_forest(spark, rough).toPandas()
    sizes = {
        state: n_train + len(actual)
        for state, (n_train, actual, _) in linear_forecasts.items()
        if n_train >= 8
    }
    assert forecasts_pdf.groupby("state_code").size().to_dict() == sizes
    for _, group in forecasts_pdf.groupby("state_code"):
        train_pdf = group[~group["is_test"]]
        assert (
            group["prediction"]
            .between(train_pdf["avg_price"].min(), train_pdf["avg_price"].max())
            .all()
        )
        assert (
            (train_pdf["prediction"] - train_pdf["avg_price"]) ** 2
        ).mean() < train_pdf["avg_price"].var(ddof=0)


def test_listing_trends(spark, rough):
    expected = []
    for listing_id, points in run_sql(
        rough,
        f"SELECT listing_id, list((day, amount)) FROM {PRICED_NIGHTS_SQL} GROUP BY 1",
    )[1]:
        days, prices = zip(*points)
        x = [day.toordinal() for day in days]
        trend = np.polynomial.Polynomial.fit(x, prices, 2)
        expected.append(
            (
                listing_id,
                len(x),
                min(days),
                max(days),
                trend(min(x)),
                trend(max(x)),
                trend(max(x) + 30),
            )
        )
    assert_rows_equal(rentals.listing_price_polynomial(spark, rough), expected)


def test_approximate_quantile_rank_error_is_within_one_percent(spark, rough):
    sql = f"SELECT state_code, date_trunc('month', day)::DATE, list(amount) FROM {PRICED_NIGHTS_SQL} GROUP BY ALL"
    groups = {
        (state, month): np.array(prices)
        for state, month, prices in run_sql(rough, sql)[1]
    }
    rows = rentals.calendar_price_quantiles_approx(spark, rough).collect()
    assert len(rows) == 3 * len(groups)
    for state, month, percentile, n, price in rows:
        prices = groups[state, month]
        assert n == len(prices)
        assert price in prices
        assert (
            100 * (prices < price).mean() - 1
            <= percentile
            <= 100 * (prices <= price).mean() + 1
        )


def test_return_t_tests(spark, rough, closes):
    expected = []
    for name, prices in closes.items():
        returns = np.log(prices).diff().dropna()
        before, after = (
            returns["2018-02-03":"2019-12-31"],
            returns["2020-01-01":"2022-10-01"],
        )
        if min(len(before), len(after)) >= 2:
            dof = len(before) + len(after) - 2
            pooled_var = (
                sum((len(sample) - 1) * sample.var() for sample in (before, after))
                / dof
            )
            t = (
                (after.mean() - before.mean())
                / (pooled_var / len(before) + pooled_var / len(after)) ** 0.5
                if pooled_var
                else None
            )
            sample_stats = [
                value
                for sample in (before, after)
                for value in (len(sample), sample.mean(), sample.std())
            ]
            expected.append(
                (
                    name,
                    *sample_stats,
                    t,
                    None if t is None else t_tail_probability(t, dof),
                )
            )
    assert_rows_equal(markets.quotes_return_ttest(spark, rough), expected, 1e-7)


def test_index_correlations(spark, rough, closes):
    monthly_closes = {
        name: prices.resample("MS").last().dropna() for name, prices in closes.items()
    }
    index_prices = monthly_closes.pop("index_08_to_22.csv")
    expected = []
    for name, prices in monthly_closes.items():
        pairs = pd.concat([prices, index_prices], axis=1, join="inner")
        periods = {
            "early": pairs["2008-01":"2020-03"].diff(),
            "late": pairs["2020-04":"2022-09"].diff().diff(),
        }
        for period, diffs in periods.items():
            diffs = diffs.dropna().round(8)
            if (n := len(diffs)) < 3:
                continue
            stats = [None] * 3
            if diffs.nunique().min() > 1:
                rho = diffs.rank().corr()[0][1]
                p_value = (
                    2
                    * t_tail_probability(
                        abs(rho) * ((n - 2) / (1 - rho**2)) ** 0.5, n - 2
                    )
                    if abs(rho) < 1
                    else 0
                )
                stats = [diffs.corr()[0][1], rho, p_value]
            expected.append((name, period, n, *stats))
    assert_rows_equal(markets.quotes_index_correlation(spark, rough), expected, 1e-7)


def reference_dickey_fuller(y):
    def fit_ols(lags, offset):
        steps = range(offset + 1, len(y))
        x = np.array(
            [
                [1, y[t - 1], *(y[t - n] - y[t - n - 1] for n in range(1, lags + 1))]
                for t in steps
            ]
        )
        y_diff = np.array([y[t] - y[t - 1] for t in steps])
        if np.linalg.matrix_rank(np.column_stack([x, y_diff])) <= x.shape[1]:
            raise np.linalg.LinAlgError
        coefficients, (rss,), *_ = np.linalg.lstsq(x, y_diff)
        std_error = (rss / (len(x) - x.shape[1])) ** 0.5 * np.linalg.norm(
            np.linalg.pinv(x)[1]
        )
        return (
            len(x) * math.log(rss / len(x)) + 2 * x.shape[1],
            coefficients[1] / std_error,
            len(x),
        )

    max_lags = min(math.ceil(12 * (len(y) / 100) ** 0.25), len(y) // 2 - 2)
    try:
        lags = min(range(max_lags + 1), key=lambda lags: fit_ols(lags, max_lags)[0])
    except np.linalg.LinAlgError:
        return None, None, None
    _, statistic, n_obs = fit_ols(lags, lags)
    return (
        lags,
        statistic,
        statistic < -2.86154 - 2.8903 / n_obs - 4.234 / n_obs**2 - 40.04 / n_obs**3,
    )


def test_unit_root_results_match_dickey_fuller_reference(spark, rough, closes):
    expected = [
        (name, period, order, len(y), *reference_dickey_fuller(y.tolist()))
        for name, prices in closes.items()
        for period, period_prices in {
            "early": prices["2008":"2020-03-16"],
            "late": prices["2020-03-17":"2022-09"],
        }.items()
        for order in range(3)
        if len(y := np.diff(period_prices, order)) >= 20
    ]
    assert_rows_equal(
        markets.quotes_unit_root_test(spark, rough).drop("p_value"), expected, 1e-6
    )


def test_unit_root_statistic_is_null_for_linear_series(table):
    linear_df = table(
        [("a", CUTOFF + timedelta(n), 100 + 0.1 * n) for n in range(60)],
        "key string, day date, x double",
    )
    result_df = unit_root_test(linear_df, "day", "x", ["key"], (0, 1, 2))
    assert_rows_equal(
        result_df,
        [("a", order, 60 - order, None, None, None, None) for order in range(3)],
    )
