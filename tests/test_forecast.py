"""Test bed usage forecasts against a weekly refit and both baselines, and check for look-ahead leakage."""

import math
import random
from datetime import date, timedelta

import numpy as np

from dinelens import Settings
from dinelens.models import forecast
from dinelens.outputs import open_table
from dinelens.plans import hospitals_sql, models
from dinelens.sources.storage import materialize
from tests.helpers import assert_rows_equal, make_df, run_sql, collect_tuples

RESULT_COLUMNS = ("zip_code", "collection_week", "forecast", "observed")


def week(offset):
    return str(date(2020, 8, 7) + timedelta(weeks=offset))


def random_usage():
    rng = random.Random(0)
    return {
        (f"z{z}", w): 0.3 + z / 9 + rng.random() / 3
        for z in range(6)
        for w in range(20)
        if rng.random() < 0.8
    }


def run_forecast(spark, usage, *extra_rows):
    rows = [
        *(
            (zip_code, week(offset), value)
            for (zip_code, offset), value in usage.items()
        ),
        *extra_rows,
    ]
    weekly_df = make_df(
        spark, rows, "zip_code string, collection_week string, bed_usage double"
    )
    series = materialize(forecast.build_usage_series(weekly_df, 28))
    return collect_tuples(
        forecast.forecast_usage(series, forecast.fit_weekly_weights(series)),
        *RESULT_COLUMNS,
    )


def reference_forecasts(usage):
    def mean(zip_code, first_week, last_week):
        return np.mean(
            [
                value
                for (z, w), value in usage.items()
                if zip_code in (None, z) and first_week <= w <= last_week
            ]
        )

    features = {}
    for (zip_code, origin), value in usage.items():
        zip_mean = mean(zip_code, 0, origin)
        global_mean = mean(None, 0, origin)
        features[zip_code, origin] = [
            zip_mean - value,
            mean(zip_code, origin - 4, origin) - value,
            global_mean - zip_mean,
            global_mean - mean(None, origin, origin),
        ]
    for (zip_code, origin), value in usage.items():
        train_keys = [
            (z, w) for z, w in usage if w + 4 <= origin and (z, w + 4) in usage
        ]
        design_matrix = np.vstack([np.eye(4), *(features[key] for key in train_keys)])
        weights = np.linalg.lstsq(
            design_matrix,
            [0.5, 0, 0, 0, *(usage[z, w + 4] - usage[z, w] for z, w in train_keys)],
        )[0]
        yield zip_code, week(origin), float(
            value + weights @ features[zip_code, origin]
        ), usage.get((zip_code, origin + 4))


def test_forecasts_match_weekly_refit_and_skip_invalid_dates(spark):
    invalid_rows = [
        ("z0", day, 2.0)
        for day in (
            "2021-02-30",
            "2020-8-7",
            "2020-08-07 00:00",
            "2020-08-07\n",
            "soon",
        )
    ]
    assert_rows_equal(
        run_forecast(spark, random_usage(), *invalid_rows),
        reference_forecasts(random_usage()),
    )


def test_future_outliers_do_not_leak_and_forecasts_stay_finite(spark):
    usage = random_usage()
    outliers = [1e300, -1e300, math.inf, math.nan]
    corrupted_usage = {
        (zip_code, w): value if w < 12 else outliers[w % 4]
        for (zip_code, w), value in usage.items()
    } | {("new", 15): 0.1}
    actual = [row[:3] for row in run_forecast(spark, corrupted_usage)]
    assert len(actual) == len(corrupted_usage) and all(
        math.isfinite(row[2]) for row in actual
    )
    expected = [row[:3] for row in reference_forecasts(usage) if row[1] < week(12)]
    assert_rows_equal([row for row in actual if row[1] < week(12)], expected)


def test_job_outperforms_both_baselines_and_writes_rmse(spark, test_data, tmp_path):
    folder = str(test_data / "sf0.1")
    result = models.forecast_bed_usage(
        spark, folder, Settings(output_dir=str(tmp_path))
    ).toArrow()
    columns = ("zip_code", "collection_week", "bed_usage")
    assert_rows_equal(
        collect_tuples(result, *columns),
        collect_tuples(run_sql(folder, hospitals_sql.WEEKLY_ZIP_BED_USAGE), *columns),
    )

    pdf = result.to_pandas().sort_values("collection_week")
    pdf["running_mean"] = pdf.groupby("zip_code")["bed_usage"].transform(
        lambda usage: usage.expanding().mean()
    )
    errors = pdf[["forecast", "bed_usage", "running_mean"]].sub(pdf["observed"], axis=0)
    rmse = (errors**2).mean() ** 0.5
    assert rmse["forecast"] < 0.97 * min(rmse["bed_usage"], rmse["running_mean"])
    metrics_df = open_table(spark, str(tmp_path), "bed_usage_forecast_errors").read()
    assert_rows_equal(collect_tuples(metrics_df, "method", "rmse"), rmse.items())
