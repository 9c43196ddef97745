"""Tests for the daily volume forecast on held-out days."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from wardline.plans.forecast import forecast_daily_volume
from wardline.queries import exploration
from wardline.sources.tables import HISTORY

FIRST_DAY = date(2024, 1, 1)
WEEKLY_PATTERN = [9, 6, 6, 5, 7, 0, 2]


@pytest.fixture
def forecast(spark):
    def forecast_from_counts(counts):
        days = [
            FIRST_DAY + timedelta(offset)
            for offset, count in enumerate(counts)
            for _ in range(count)
        ]
        silver = spark.createDataFrame(
            pd.DataFrame({"event_date": [*days, None]}), "event_date date"
        )
        return (
            forecast_daily_volume(silver)
            .toPandas()
            .sort_values("event_date", ignore_index=True)
        )

    return forecast_from_counts


def test_weekly_seasonality_is_robust_to_spike_and_outage(forecast):
    counts = WEEKLY_PATTERN * 12
    counts[35], counts[43] = 200, 0
    result = forecast(counts)
    assert result.event_date.tolist() == [
        FIRST_DAY + timedelta(offset) for offset in range(56, 112)
    ]
    assert result.phase.tolist() == ["backtest"] * 28 + ["future"] * 28
    assert result.actual_encounters[:28].tolist() == WEEKLY_PATTERN * 4
    assert result.actual_encounters[28:].isna().all()
    assert result.forecast_encounters.tolist() == pytest.approx(WEEKLY_PATTERN * 8)


def test_backtest_does_not_train_on_held_out_days(forecast):
    result = forecast(WEEKLY_PATTERN * 4 + [3 * count for count in WEEKLY_PATTERN * 4])
    assert result.forecast_encounters.tolist() == pytest.approx(
        WEEKLY_PATTERN * 4 + [3 * count for count in WEEKLY_PATTERN * 4]
    )


@pytest.mark.parametrize("counts", [[], [1] * 55])
def test_series_too_short_for_backtest_returns_no_rows(forecast, counts):
    assert forecast(counts).empty


def test_sparse_series_forecasts_zero_instead_of_null(forecast):
    assert forecast([1, *[0] * 500, 1]).forecast_encounters.tolist() == [0] * 56


def test_backtest_mae_is_comparable_to_weekday_mean_baseline(spark, large_data):
    backtest = (
        exploration.forecast_daily_volume(spark, large_data)
        .where("phase = 'backtest'")
        .toPandas()
    )
    days = pd.to_datetime(pd.read_parquet(HISTORY.path(large_data)).event_date)
    series = days.value_counts().sort_index().asfreq("D", fill_value=0).to_numpy()
    weekday_means = np.tile(series[-56:-28].reshape(4, 7).mean(axis=0), 4)
    mae = (backtest.forecast_encounters - backtest.actual_encounters).abs().mean()
    assert mae <= 1.25 * np.abs(weekday_means - series[-28:]).mean()
