"""Weekly bed usage forecasts per zip code, from a single linear model pooled across zip codes.

The model predicts how far usage moves from the current value towards several reference levels. It is
refitted each week using only the outcomes known at that time, so past forecasts form a backtest with no
look-ahead bias. All fits share one pass because their normal equations are cumulative sums over weeks.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dinelens.functions.dates import day_number
from dinelens.operators.skew import join_lookup
from dinelens.sources.storage import materialize

# Feature name -> (SQL expression, prior weight used before any outcome is observed).
GAP_FEATURES = {
    "to_own_mean": ("own_mean - level", 0.5),
    "to_recent_mean": ("recent_mean - level", 0.0),
    "to_overall_mean": ("overall_mean - own_mean", 0.0),
    "overall_swing": ("overall_mean - overall_level", 0.0),
}
RECENT_DAYS = 28

# Model inputs are clipped to [0, MAX_USAGE] so that a data entry error cannot distort all later forecasts.
MAX_USAGE = 3.0

_KEY_COLUMNS = ("zip_code", "collection_week")


def build_usage_series(weekly_usage: DataFrame, horizon_days: int) -> DataFrame:
    """Build the forecast features and backtest columns for weekly rows with a valid date.

    ``gaps`` and ``running_mean`` use no future rows. ``observed`` is the usage ``horizon_days`` later, and
    ``earlier`` holds the level and gaps from ``horizon_days`` before; each is null if there is no such row.
    """
    # A zip code has at most one row per day, so both windows are bounded by the number of days.
    zip_window = Window.partitionBy("zip_code").orderBy("day")
    global_window = Window.orderBy("day")
    level = F.expr(f"least(greatest(bed_usage, 0d), {MAX_USAGE}d) as level")
    with_day = weekly_usage.select(
        *_KEY_COLUMNS, "bed_usage", level, day_number("collection_week").alias("day")
    )
    series = materialize(with_day.where("day is not null"))
    daily_totals = series.groupBy("day").agg(
        F.expr("sum(level) as total"), F.expr("count(*) as zips")
    )
    global_stats = daily_totals.select(
        "day",
        F.expr("total / zips as overall_level"),
        (F.sum("total").over(global_window) / F.sum("zips").over(global_window)).alias(
            "overall_mean"
        ),
    )
    with_stats = join_lookup(series, materialize(global_stats), ["day"]).withColumns(
        {
            "running_mean": F.avg("bed_usage").over(zip_window),
            "own_mean": F.avg("level").over(zip_window),
            "recent_mean": F.avg("level").over(
                zip_window.rangeBetween(-RECENT_DAYS, 0)
            ),
            "observed": F.first("bed_usage").over(
                zip_window.rangeBetween(horizon_days, horizon_days)
            ),
        }
    )
    gaps = F.array(*(F.expr(gap_expr) for gap_expr, _ in GAP_FEATURES.values())).alias(
        "gaps"
    )
    lagged = F.first(F.struct("level", "gaps")).over(
        zip_window.rangeBetween(-horizon_days, -horizon_days)
    )
    return with_stats.select(
        *series.columns, "running_mean", "observed", gaps
    ).withColumn("earlier", lagged)


def fit_weekly_weights(series: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Fit the feature weights for each ``collection_week`` by ridge regression, shrinking towards the priors."""
    num_features = len(GAP_FEATURES)
    prior_weights = np.array([[weight] for _, weight in GAP_FEATURES.values()])

    @F.arrow_udf("array<double>")
    def solve(sums: pa.Array) -> pa.Array:
        equations = (
            sums.flatten()
            .fill_null(0)
            .to_numpy()
            .reshape(-1, num_features, num_features + 1)
        )
        lhs = equations[..., :num_features] + penalty * np.eye(num_features)
        rhs = equations[..., num_features:] + penalty * prior_weights
        return pa.array(list(np.linalg.solve(lhs, rhs)[..., 0]))

    gaps = [f"earlier.gaps[{i}]" for i in range(num_features)]
    products = [
        f"sum({gap} * {other})"
        for gap in gaps
        for other in (*gaps, "(level - earlier.level)")
    ]
    weekly_sums = series.groupBy("day", "collection_week").agg(
        F.expr(f"array({', '.join(products)}) as sums")
    )
    cumulative_sums = F.array(
        *(
            F.sum(F.col("sums")[i]).over(Window.orderBy("day"))
            for i in range(len(products))
        )
    )
    solved = weekly_sums.withColumn("sums", cumulative_sums).select(
        "collection_week", solve("sums").alias("weights")
    )
    return solved.select(
        "collection_week",
        *(F.col("weights")[i].alias(name) for i, name in enumerate(GAP_FEATURES)),
    )


def forecast_usage(series: DataFrame, weights: DataFrame) -> DataFrame:
    """Return each row's ``forecast`` using that week's weights, along with ``observed`` and ``running_mean``."""
    change_expr = " + ".join(
        f"{name} * gaps[{i}]" for i, name in enumerate(GAP_FEATURES)
    )
    return join_lookup(series, weights, ["collection_week"]).selectExpr(
        *_KEY_COLUMNS,
        "bed_usage",
        f"level + {change_expr} as forecast",
        "observed",
        "running_mean",
    )
