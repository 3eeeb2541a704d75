"""Baseline rating model with jointly fitted user and business biases."""

from numpy.polynomial import Chebyshev, Polynomial
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinelens.operators.propagation import (
    WeightedEdges,
    aggregate_messages,
    evaluate_power_series,
)
from dinelens.operators.ratings import BUSINESSES, USERS, stack_axes
from dinelens.operators.skew import join_lookup
from dinelens.sources.storage import materialize

# Beyond this degree, the coefficients grow large enough to cause precision loss.
_MAX_DEGREE = 14


def fit_biases(
    ratings_df: DataFrame, penalty: float = 10.0, tolerance: float = 1e-9
) -> DataFrame:
    """Minimize the squared error of ``mean + user bias + business bias`` with a ridge penalty.

    Returns ``(axis, id, ratings, bias, baseline)``, where ``baseline`` is the global mean plus the bias.

    At the optimum, each bias is the regularized mean of its rating residuals given the other axis's
    biases. For businesses this gives ``x = c + M x``, where ``M`` propagates values from businesses
    to users and back. ``x`` is estimated with a polynomial approximation of ``1 / (1 - M)``, which
    needs about half as many propagation rounds as alternating least squares, and is then iteratively
    refined until the equation holds within ``tolerance``.
    """
    entries_df = stack_axes(ratings_df)
    nodes_df = materialize(
        entries_df.groupBy("axis", "id").agg(
            F.expr("count(*) as ratings"),
            F.expr("sum(stars) as total"),
            F.expr(f"count(*) + {float(penalty)}d as inertia"),
        )
    )
    mean, eigenvalue_estimate = nodes_df.selectExpr(
        "nvl(sum(total) / sum(ratings), 0d)",
        f"""nvl(sum(ratings / inertia * ratings) filter (where axis = '{USERS.name}')
            / sum(inertia) filter (where axis = '{BUSINESSES.name}'), 0d)""",
    ).first()
    edges_df = join_lookup(entries_df, nodes_df, ["axis", "id"]).selectExpr(
        "axis", "feature as node", "id as destination", "-1 / inertia as weight"
    )
    edges_df = materialize(edges_df)
    axis_filters = [f"axis = '{axis.name}'" for axis in (USERS, BUSINESSES)]
    to_users, to_businesses = (
        WeightedEdges(edges_df.where(axis_filter).drop("axis"))
        for axis_filter in axis_filters
    )
    initial_user_bias_df, initial_business_bias_df = (
        nodes_df.where(axis_filter).selectExpr(
            "id as node", f"(total - ratings * {mean}d) / inertia as value"
        )
        for axis_filter in axis_filters
    )

    business_bias_df = initial_business_bias_df.selectExpr("node", "0d as value")
    user_bias_df = initial_user_bias_df
    while True:
        target_df = to_businesses.send(user_bias_df).union(initial_business_bias_df)
        residual_df = materialize(
            aggregate_messages(
                target_df.union(business_bias_df.selectExpr("node", "-value"))
            )
        )
        error = residual_df.selectExpr("nvl(max(abs(value)), 0d)").first()[0]
        if not error > tolerance * max(1.0, abs(mean) / 5):
            break
        coefficients = _approximate_inverse_coefficients(
            eigenvalue_estimate, tolerance / error
        )
        correction_df = evaluate_power_series(
            residual_df, coefficients, to_users, to_businesses
        )
        business_bias_df = materialize(
            aggregate_messages(business_bias_df.union(correction_df))
        )
        user_bias_df = aggregate_messages(
            to_users.send(business_bias_df).union(initial_user_bias_df)
        )

    biases_df = user_bias_df.selectExpr(
        f"'{USERS.name}' as axis", "node as id", "value as bias"
    ).union(business_bias_df.selectExpr(f"'{BUSINESSES.name}'", "node", "value"))
    return nodes_df.join(biases_df, ["axis", "id"]).selectExpr(
        "axis", "id", "ratings", "bias", f"{mean}d + bias as baseline"
    )


def _approximate_inverse_coefficients(
    eigenvalue_estimate: float, error_reduction: float
) -> list[float]:
    """Return the coefficients of a polynomial approximating ``1 / (1 - t)`` over the spectrum of ``M``.

    ``eigenvalue_estimate`` is the fraction of a uniform bias that remains after applying ``M``, which is
    slightly below the largest eigenvalue. Iterative refinement still converges if the estimate is too low.
    """
    upper_bound = eigenvalue_estimate + 0.15 * (1 - eigenvalue_estimate)
    sqrt_gap = (1 - upper_bound) ** 0.5
    convergence_rate = (1 - sqrt_gap) / (1 + sqrt_gap)
    degrees = (
        degree
        for degree in range(1, _MAX_DEGREE)
        if 2 * convergence_rate ** (degree + 1) <= error_reduction
    )
    inverse = Chebyshev.interpolate(
        lambda t: 1 / (1 - t), next(degrees, _MAX_DEGREE), [0, upper_bound]
    )
    return inverse.convert(kind=Polynomial).coef.tolist()
