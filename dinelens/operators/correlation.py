"""Pearson correlation of sparse scores with an outcome, and multiple testing corrections.

*Samples* have one row per unit (such as a zip code) and mentioned ``term``, with its ``score``
and the unit's outcome. Each unit also has a total row with a null term. Zero scores have no
row and are accounted for in the moments, so the cost scales with the number of mentions rather
than the cross product of units and terms.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinelens.functions.numbers import round_coefficient
from dinelens.functions.significance import bonferroni, p_value, t_statistic
from dinelens.operators.lexicon import Lexicon
from dinelens.operators.ranking import top_k_per_group
from dinelens.operators.skew import join_lookup
from dinelens.sources.storage import materialize


def join_bed_usage(scores: DataFrame, bed_usage: DataFrame) -> DataFrame:
    """Build samples by joining scores to ``bed_usage``, keeping the zip codes present in both."""
    return scores.join(bed_usage.select("zip_code", "bed_usage"), "zip_code")


def sum_squared_deviations_sql(value: str) -> str:
    """Return SQL for the sum of squared deviations. Values equal within floating-point error give exactly 0."""
    has_variance = f"max({value}) - min({value}) > 1e-14 * max(abs({value}))"
    return f"if({has_variance}, count({value}) * var_pop({value}), 0d)"


def pearson(sxy: str = "sxy", sxx: str = "sxx", syy: str = "syy") -> Column:
    """Compute Pearson's r from centered sums, rounded to 12 decimals; null if either variable is constant."""
    r = round_coefficient(
        f"greatest(-1d, least(1d, ({sxy}) / sqrt(({sxx}) * ({syy}))))"
    )
    return F.when(F.expr(f"{sxx} > 0 and {syy} > 0"), r)


def compute_term_moments(
    samples: DataFrame,
    lexicon: Lexicon | None,
    by: Sequence[str] = (),
    outcome: str = "bed_usage",
) -> DataFrame:
    """Compute the moments of each term's score and of the outcome, per group of units.

    Returns the unit count ``n``, the count of units with a score ``present``, ``mean_x``, ``mean_y`` and
    the centered sums ``sxx``, ``syy`` and ``sxy``. If a lexicon is given, its unmentioned terms are
    included. Otherwise only the terms in the samples are returned, and ``by`` must be empty.
    """
    term_stats = materialize(
        samples.groupBy(*by, "term").agg(
            F.expr("count(*) as present"),
            F.expr("avg(score) as own_x"),
            F.expr(f"avg({outcome}) as own_y"),
            F.expr(f"{sum_squared_deviations_sql('score')} as own_xx"),
            F.expr(f"{sum_squared_deviations_sql(outcome)} as own_yy"),
            F.expr(f"count(*) * covar_pop(score, {outcome}) as own_xy"),
        )
    )
    totals = term_stats.where("term is null").selectExpr(
        *by, "present as n", "own_y as mean_y", "own_yy as syy"
    )
    if lexicon is None:
        global_totals = totals.select(F.struct("*")).scalar()
        joined = (
            term_stats.where("term is not null")
            .withColumn("whole", global_totals)
            .select("*", "whole.*")
        )
    else:
        joined = lexicon.for_each_term(totals).join(term_stats, [*by, "term"], "left")
    return joined.selectExpr(
        *by,
        "term",
        "n",
        "nvl(present, 0) as present",
        "nvl(own_x * present / n, 0d) as mean_x",
        "mean_y",
        "nvl(own_xx + own_x * own_x * present * (n - present) / n, 0d) as sxx",
        "syy",
        "nvl(own_xy + own_x * present * (own_y - mean_y), 0d) as sxy",
    )


def compute_term_correlations(samples: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return ``(term, n, r)`` for every lexicon term, even if there are no samples."""
    correlations = compute_term_moments(samples, lexicon).select(
        "term", "n", pearson().alias("r")
    )
    return (
        lexicon.terms.select("term").join(correlations, "term", "left").fillna({"n": 0})
    )


def with_p_values(correlations: DataFrame, num_controls: int = 0) -> DataFrame:
    """Add Student's ``t`` and the two-sided ``p`` to rows with ``n`` and ``r``."""
    dof = f"n - {2 + num_controls}"
    return correlations.withColumns(
        {"t": t_statistic("r", dof), "p": p_value("r", dof)}
    )


def with_bonferroni(tests: DataFrame, num_tests: Column | int) -> DataFrame:
    """Add ``p_adjusted``, the Bonferroni correction for ``num_tests`` tests."""
    return tests.withColumn("p_adjusted", bonferroni("p", num_tests))


def with_stepwise_corrections(tests: DataFrame, num_tests: int) -> DataFrame:
    """Add Holm's step-down ``p_holm`` and the Benjamini-Hochberg false discovery rate ``q``.

    The windows hold one row per term, so their size does not depend on the data volume.
    """
    window = Window.partitionBy(F.isnull("p"))
    ranked = tests.withColumn("place", F.row_number().over(window.orderBy("p", "term")))
    corrections = {
        "p_holm": F.max(F.expr(f"({num_tests} - place + 1) * p")).over(
            window.orderBy("place")
        ),
        "q": F.min(F.expr(f"{num_tests} / place * p")).over(
            window.orderBy(F.desc("place"))
        ),
    }
    capped = {name: F.expr(f"if({name} > 1, 1d, {name})") for name in corrections}
    return ranked.withColumns(corrections).withColumns(capped).drop("place")


def get_top_correlated_terms(tests: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` strongest correlations per ``direction``, positive and negative."""
    with_direction = tests.where("r != 0").selectExpr(
        "*", "if(r > 0, 'positive', 'negative') as direction"
    )
    return top_k_per_group(
        with_direction, ["direction"], [F.abs("r").desc(), "term"], k
    ).select("direction", "rank", "term", "r", "p", "p_adjusted")


def standardize(scores: DataFrame, moments: DataFrame) -> DataFrame:
    """Add the z-scores ``score_z`` and ``usage_z``, using each term's population standard deviations."""
    return join_lookup(scores, moments, ["term"]).selectExpr(
        *scores.columns,
        "round(try_divide(score - mean_x, sqrt(sxx / n)), 9) as score_z",
        "round(try_divide(bed_usage - mean_y, sqrt(syy / n)), 9) as usage_z",
    )
