"""Latent factor models for ratings and visits, trained with alternating least squares (ALS).

A model is a table with one row per user and one per business: ``(axis, id, bias, factors)``. An
extra row with axis ``overall`` holds the mean and range of the training stars. Models are saved
and loaded like any other table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinelens.models.biases import fit_biases
from dinelens.models.least_squares import Objective, factorize
from dinelens.operators.codes import IdEncoding
from dinelens.operators.cones import find_top_dense_matches
from dinelens.operators.predictions import exclude_rated
from dinelens.operators.ranking import top_k_per_group
from dinelens.operators.ratings import BUSINESSES, RATING_KEYS, USERS, Axis
from dinelens.operators.skew import join_lookup
from dinelens.sources.storage import materialize

# Ids with more ratings than this are aggregated across several tasks. This does not affect the model.
MAX_RATINGS_PER_SLICE = 1_000_000


def fit_rating_model(
    training: DataFrame,
    seed: int,
    rank: int = 8,
    penalty: float = 0.3,
    iterations: int = 5,
) -> DataFrame:
    """Fit user and business biases, then fit latent factors to the residuals."""
    encoding = IdEncoding(training)
    training = encoding.encode(training)
    biases = materialize(
        fit_biases(training, penalty=3.0, tolerance=0.02).select("axis", "id", "bias")
    )
    global_stats = training.selectExpr(
        "'overall' as axis",
        "avg(stars) as bias",
        "min(stars) as lowest",
        "max(stars) as highest",
    )
    residuals = (
        _join_user_and_business(training, biases, "inner")
        .withColumn("mean", global_stats.select("bias").scalar())
        .selectExpr(*RATING_KEYS, "stars - mean - user.bias - business.bias as stars")
    )
    objective = Objective(rank, penalty)
    factors = factorize(
        materialize(residuals),
        objective,
        iterations,
        seed,
        MAX_RATINGS_PER_SLICE,
        encoding,
    )
    model = biases.join(factors, ["axis", "id"])
    users, businesses = (
        encoding.decode(model.where(f"axis = '{axis.name}'"), id=axis)
        for axis in (USERS, BUSINESSES)
    )
    return users.union(businesses).unionByName(global_stats, allowMissingColumns=True)


def predict_ratings(model: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add a ``prediction`` clipped to the range of the training stars. Unknown ids are treated as average."""
    global_stats = (
        model.where("axis = 'overall'")
        .selectExpr("struct(bias, lowest, highest)")
        .scalar()
    )
    dot_product = "aggregate(zip_with(user.factors, business.factors, (a, b) -> a * b), 0d, (s, p) -> s + p)"
    raw_prediction = f"overall.bias + nvl(user.bias, 0d) + nvl(business.bias, 0d) + nvl({dot_product}, 0d)"
    return (
        _join_user_and_business(pairs, model, "left")
        .withColumn("overall", global_stats)
        .selectExpr(
            *pairs.columns,
            f"least(overall.highest, greatest(overall.lowest, {raw_prediction})) as prediction",
        )
    )


def with_business_mean(pairs: DataFrame, training: DataFrame) -> DataFrame:
    """Add a ``baseline`` prediction: the business's mean training stars, falling back to the global mean."""
    business_means = training.groupBy("business_id").agg(
        F.expr("avg(stars) as baseline")
    )
    baseline = F.coalesce("baseline", training.agg(F.avg("stars")).scalar()).alias(
        "baseline"
    )
    return join_lookup(pairs, business_means, ["business_id"], "left").select(
        *pairs.columns, baseline
    )


def fit_visit_model(
    training: DataFrame,
    seed: int,
    rank: int = 24,
    penalty: float = 0.1,
    confidence: float = 10.0,
    iterations: int = 6,
) -> DataFrame:
    """Fit implicit-feedback ALS, counting any rating as a visit (Hu, Koren and Volinsky, 2008)."""
    visits = training.selectExpr(*RATING_KEYS, "1d as stars")
    factors = factorize(
        visits,
        Objective(rank, penalty, confidence),
        iterations,
        seed,
        MAX_RATINGS_PER_SLICE,
    )
    return factors.selectExpr("axis", "id", "0d as bias", "factors")


def recommend_visits(model: DataFrame, visited: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` unvisited businesses by preference ``score`` for each user in the model."""
    users, businesses = (
        model.where(f"axis = '{axis.name}'").selectExpr("id", "factors as weights")
        for axis in (USERS, BUSINESSES)
    )
    visit_counts = visited.groupBy(F.expr("user_id as id")).count()
    queries = users.join(visit_counts, "id", "left").selectExpr(
        *users.columns, f"{n} + nvl(count, 0) as depth"
    )
    top_matches = find_top_dense_matches(
        queries, businesses.withColumnRenamed("id", "other_id")
    ).toDF(*RATING_KEYS, "score")
    order_by = [F.desc("score"), "business_id"]
    return top_k_per_group(
        exclude_rated(top_matches, visited), ["user_id"], order_by, n
    ).select("user_id", "rank", "business_id", "score")


def _join_user_and_business(pairs: DataFrame, model: DataFrame, how: str) -> DataFrame:
    """Join each pair to its two model rows, added as the struct columns ``user`` and ``business``."""

    def build_lookup(axis: Axis) -> DataFrame:
        axis_rows = model.where(f"axis = '{axis.name}'")
        return axis_rows.selectExpr(f"id as {axis.id}", f"struct(*) as {axis.name}")

    for axis in (USERS, BUSINESSES):
        pairs = join_lookup(pairs, build_lookup(axis), [axis.id], how)
    return pairs
