"""Leave-last-out backtests: hold out each user's latest rating and predict it from the remaining ratings."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinelens.functions.significance import bonferroni, p_value
from dinelens.operators.codes import IdEncoding
from dinelens.operators.predictions import get_votes_for_pairs
from dinelens.operators.ranking import top_k_per_group
from dinelens.operators.ratings import RATING_KEYS, USERS, Axis
from dinelens.operators.recommender import get_top_unvisited
from dinelens.operators.skew import join_lookup
from dinelens.sources.storage import materialize


class Split(NamedTuple):
    """A rating matrix split into ``training`` ratings and one ``held_out`` rating per user."""

    training: DataFrame
    held_out: DataFrame

    def coded(self) -> tuple["Split", IdEncoding]:
        """Return the split with encoded ids, along with the encoding."""
        encoding = IdEncoding(self.training.unionByName(self.held_out))
        return Split(*map(encoding.encode, self)), encoding


def hold_out_latest(dated_matrix: DataFrame) -> Split:
    """Hold out each user's latest rating, breaking ties by lowest business id."""
    dated_matrix = materialize(dated_matrix)
    latest = top_k_per_group(
        dated_matrix, ["user_id"], [F.desc("review_date"), "business_id"], 1
    )
    held_out_keys = latest.selectExpr(*RATING_KEYS, "true as held")
    flagged = materialize(
        dated_matrix.drop("review_date").join(held_out_keys, list(RATING_KEYS), "left")
    )
    return Split(
        flagged.where("held is null").drop("held"), flagged.where("held").drop("held")
    )


def compute_prediction_errors(
    predictions: DataFrame,
    methods: Sequence[str] = ("prediction",),
    label_col: str = "stars",
) -> DataFrame:
    """Compute coverage, RMSE and MAE for each prediction column against ``label_col``."""
    metrics_sql = ", ".join(
        f"struct('{name}' as method, count(*) as held_out, {_errors(name)},"
        f" try_divide(count({name}), count(*)) as coverage)"
        for name in methods
    )
    labeled = predictions.withColumn("stars", F.col(label_col)).where(
        "stars is not null"
    )
    metrics = labeled.agg(F.expr(f"array({metrics_sql}) as methods"))
    return metrics.selectExpr("inline(methods)")


def with_mean_stars(df: DataFrame, training: DataFrame, axis: Axis) -> DataFrame:
    """Add ``user_mean`` or ``business_mean``: the mean training stars, or null for ids with no training ratings."""
    means = training.groupBy(axis.id).agg(F.expr(f"avg(stars) as {axis.name}_mean"))
    return join_lookup(df, means, [axis.id], "left")


def compare_errors(predictions: DataFrame, methods: Sequence[str]) -> DataFrame:
    """Run a paired t-test on the absolute errors of every pair of prediction columns, in one pass.

    Each pair is compared on the ratings that both predict, with a Bonferroni correction for the number of pairs.
    """
    pairs = list(combinations(sorted(methods), 2))
    pair_stats = predictions.agg(
        F.expr(
            f"array({', '.join(_paired_errors_sql(*pair) for pair in pairs)}) as pairs"
        )
    )
    # Convert Student's t to the equivalent correlation coefficient, which has the same p-value.
    tests = pair_stats.selectExpr("inline(pairs)").selectExpr(
        "*", "t / sqrt(t * t + n - 1) as r"
    )
    return (
        tests.withColumn("p", p_value("r", "n - 1"))
        .withColumn("p_adjusted", bonferroni("p", len(pairs)))
        .drop("r")
    )


def evaluate_neighborhood_grid(
    split: Split,
    neighbors: DataFrame,
    k_values: Sequence[int],
    support_thresholds: Sequence[int],
) -> DataFrame:
    """Run the user-based backtest for every neighborhood size and support threshold, in one pass.

    ``neighbors`` must be materialized and ranked up to the largest of ``k_values``.
    """
    user_predictions = (
        get_votes_for_pairs(split.held_out, neighbors, split.training, USERS)
        .groupBy("user_id")
        .agg(
            *(F.expr(f"count_if(rank <= {k}) as support_{k}") for k in k_values),
            *(
                F.expr(
                    f"sum(similarity * stars) filter (where rank <= {k})"
                    f" / sum(similarity) filter (where rank <= {k}) as prediction_{k}"
                )
                for k in k_values
            ),
        )
    )
    grid_sql = ", ".join(
        f"struct({k}L as k, {min_support}L as min_support, count(*) as held_out,"
        f" {_errors(f'if(support_{k} >= {min_support}, prediction_{k}, null)')})"
        for k in k_values
        for min_support in support_thresholds
    )
    predictions = split.held_out.join(user_predictions, "user_id", "left")
    return predictions.agg(F.expr(f"array({grid_sql}) as grid")).selectExpr(
        "inline(grid)"
    )


def recommend_most_popular(split: Split, n: int) -> DataFrame:
    """Recommend to each user the ``n`` most rated businesses that they have not rated."""
    users = split.held_out.select("user_id")
    popularity = split.training.groupBy("business_id").count()
    return get_top_unvisited(
        users, split.training, popularity, [F.desc("count"), "business_id"], n
    )


def evaluate_recommendation_lists(
    lists_by_method: Mapping[str, DataFrame], held_out: DataFrame
) -> DataFrame:
    """Compute users served, distinct businesses recommended and the held-out hit rate per method."""
    recommendations = reduce(
        DataFrame.union,
        (
            df.select(F.lit(name).alias("method"), *RATING_KEYS, "rank")
            for name, df in lists_by_method.items()
        ),
    )
    metrics = (
        recommendations.join(held_out, list(RATING_KEYS), "left")
        .groupBy("method")
        .agg(
            F.expr("count_if(rank = 1) as users_served"),
            F.expr("count(distinct business_id) as businesses_shown"),
            F.expr("count(stars) as hits"),
        )
    )
    methods = (
        held_out.groupBy()
        .count()
        .withColumn("method", F.explode(F.lit(list(lists_by_method))))
    )
    return (
        methods.join(metrics, "method", "left")
        .fillna(0)
        .selectExpr(*metrics.columns, "try_divide(hits, count) as hit_rate")
    )


def _errors(prediction: str) -> str:
    return (
        f"count({prediction}) as predicted,"
        f" sqrt(avg(pow({prediction} - stars, 2))) as rmse,"
        f" avg(abs({prediction} - stars)) as mae"
    )


def _paired_errors_sql(a: str, b: str) -> str:
    diff = f"round(abs({a} - stars) - abs({b} - stars), 9)"
    return f"""struct(
        '{a}' as method_a, '{b}' as method_b, count({diff}) as n,
        avg(nvl2({b}, abs({a} - stars), null)) as mae_a, avg(nvl2({a}, abs({b} - stars), null)) as mae_b,
        if(min({diff}) < max({diff}), try_divide(avg({diff}) * sqrt(count({diff})), stddev_samp({diff})), null) as t)"""
