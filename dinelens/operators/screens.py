"""Correlation screens: one significance test per term, plus robustness checks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinelens.functions.dates import month_number
from dinelens.functions.numbers import round_coefficient
from dinelens.operators.correlation import (
    sum_squared_deviations_sql,
    pearson,
    compute_term_correlations,
    compute_term_moments,
    with_bonferroni,
    with_p_values,
)
from dinelens.operators.lexicon import Lexicon
from dinelens.operators.products import compute_cross_products
from dinelens.operators.ranking import with_average_rank
from dinelens.operators.skew import join_lookup
from dinelens.operators.usage import fill_zeros
from dinelens.sources.storage import materialize

_UNROUNDED_R = "try_divide(sxy, sqrt(sxx * syy))"


def run_pearson_screen(samples: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return ``(term, n, r, t, p, p_adjusted)``, Bonferroni-corrected over all terms, even untestable ones."""
    return with_bonferroni(
        with_p_values(compute_term_correlations(samples, lexicon)), lexicon.size
    )


def run_spearman_screen(samples: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Test each term's Spearman rank correlation. Values are rounded to 12 decimals before ranking.

    A term's zero scores tie for the lowest ranks. Subtracting their average rank from every rank
    maps them back to zero without changing the correlation, so the samples stay sparse.
    """
    rounded = materialize(
        samples.selectExpr(
            "zip_code",
            "term",
            "round(score, 12) as score",
            "round(bed_usage, 12) as bed_usage",
        ).where("score > 0")
    )
    values = rounded.selectExpr(
        "zip_code", "nvl(term, '') as term", "nvl2(term, score, bed_usage) as x"
    )
    ranked = materialize(with_average_rank(values, "x", ["term"]))
    bed_usage_ranks = ranked.where("term = ''").selectExpr(
        "zip_code", "rank as bed_usage", "group_size as n"
    )
    shifted_ranks = join_lookup(ranked, bed_usage_ranks, ["zip_code"]).selectExpr(
        "nullif(term, '') as term",
        "rank + (n - group_size - 1) / 2 as score",
        "bed_usage",
    )
    return run_pearson_screen(shifted_ranks, lexicon).drop("t")


def run_partial_screen(samples: DataFrame, lexicon: Lexicon, control: str) -> DataFrame:
    """Test each term's partial correlation with bed usage, controlling for a third variable.

    ``control`` is a SQL expression evaluated on each zip code's total row.
    """
    samples = materialize(samples)
    zips = samples.where("term is null").selectExpr(
        "zip_code", "bed_usage", f"{control} as control"
    )
    unpivoted = join_lookup(samples, zips.drop("bed_usage"), ["zip_code"]).selectExpr(
        "term",
        "score",
        "stack(2, true, bed_usage, false, control) as (is_usage, outcome)",
    )
    pairwise = (
        compute_term_moments(unpivoted, lexicon, ["is_usage"], "outcome")
        .groupBy("term", "n")
        .agg(
            F.expr(f"max({_UNROUNDED_R}) filter (where is_usage) as a"),
            F.expr(f"max({_UNROUNDED_R}) filter (where not is_usage) as b"),
        )
        .withColumn(
            "c",
            zips.agg(*_centered_sum_exprs("bed_usage", "control"))
            .selectExpr(_UNROUNDED_R)
            .scalar(),
        )
    )
    is_defined = (F.col("n") >= 4) & (round_coefficient("greatest(abs(b), abs(c))") < 1)
    r = F.when(is_defined, pearson("a - b * c", "1 - b * b", "1 - c * c"))
    correlations = lexicon.terms.select("term").join(
        pairwise.select("term", "n", r.alias("r")), "term", "left"
    )
    return _with_significance(correlations.fillna({"n": 0}), lexicon.size, controls=1)


def run_state_screen(
    samples: DataFrame, businesses: DataFrame, lexicon: Lexicon, min_zips: int = 3
) -> DataFrame:
    """Test each term within each state, with one Bonferroni correction across all states and terms."""
    zip_states = (
        businesses.where("state_code != ''")
        .groupBy(F.expr("postal_code as zip_code"))
        .agg(F.expr("min(state_code) as state_code"))
    )
    correlations = (
        compute_term_moments(
            samples.join(zip_states, "zip_code"), lexicon, ["state_code"]
        )
        .where(f"n >= {min_zips}")
        .select("state_code", "term", "n", pearson().alias("r"))
    )
    return _with_significance(correlations, correlations.groupBy().count().scalar())


def run_vocabulary_screen(
    word_counts: DataFrame, bed_usage: DataFrame, min_zips: int = 3
) -> DataFrame:
    """Test every word that occurs in at least ``min_zips`` zip codes with bed usage data."""
    counts = materialize(word_counts)
    zips = counts.where("term is null").join(bed_usage, "zip_code")
    samples = join_lookup(
        counts,
        zips.selectExpr("zip_code", "hits as documents", "bed_usage"),
        ["zip_code"],
    ).selectExpr("term", "hits / documents as score", "bed_usage")
    correlations = (
        compute_term_moments(samples, None)
        .where(f"present >= {min_zips}")
        .select(
            F.expr("term as word"), "n", F.expr("present as zips"), pearson().alias("r")
        )
    )
    return _with_significance(correlations, correlations.groupBy().count().scalar())


def run_stars_screen(counts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Test the correlation between mentioning a term and ``stars``, given counts by stars and term."""
    sums = materialize(
        counts.groupBy("term").agg(
            F.expr("sum(hits) as hits"),
            F.expr("sum(hits * stars) as stars"),
            F.expr("sum(hits * stars * stars) as squares"),
            F.expr("min(stars) < max(stars) as varies"),
        )
    )
    totals = sums.where("term is null").agg(
        F.expr("nvl(max(hits), 0) as n"),
        F.expr("max(stars) as all_stars"),
        F.expr("max(if(varies, hits * squares - stars * stars, 0d)) as syy"),
    )
    terms = lexicon.for_each_term(totals).join(sums, "term", "left").fillna({"hits": 0})
    r = pearson("n * stars - hits * all_stars", "double(hits) * (n - hits)")
    return _with_significance(
        terms.select(
            "term",
            "n",
            "hits",
            F.expr("try_divide(stars, hits) as mean_stars"),
            r.alias("r"),
        ),
        lexicon.size,
    )


def compute_lagged_correlations(
    monthly_scores: DataFrame,
    monthly_usage: DataFrame,
    lexicon: Lexicon,
    lags: Sequence[int] = (0, 1, 2, 3),
) -> DataFrame:
    """Correlate each term's monthly score with the same zip code's bed usage ``lags`` months later."""
    lag = F.explode(F.lit(list(lags)).cast("array<bigint>")).alias("lag_months")
    shifted_usage = monthly_usage.select("*", lag).select(
        "zip_code",
        "lag_months",
        "bed_usage",
        (month_number("month") - F.col("lag_months")).alias("at"),
    )
    samples = monthly_scores.withColumn("at", month_number("review_month")).join(
        shifted_usage, ["zip_code", "at"]
    )
    moments = compute_term_moments(samples, lexicon, ["lag_months"])
    return (
        lexicon.terms.select("term", lag)
        .join(moments, ["term", "lag_months"], "left")
        .select("term", "lag_months", F.expr("nvl(n, 0) as n"), pearson().alias("r"))
    )


def compute_term_pair_correlations(scored: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Correlate the scores of every pair of terms across zip codes."""
    scored = materialize(scored.select("zip_code", "term", "score"))
    n = scored.where("term is null").count()
    scores = scored.where("term is not null")
    products = compute_cross_products(
        scores.toDF("unit", "i", "x"),
        scores.toDF("unit", "j", "y"),
        {"xy": ("x", "y")},
        n,
        lexicon.size,
    )
    moments = compute_term_moments(scored, lexicon, outcome="score").select(
        "term", "mean_x", "sxx"
    )
    return (
        lexicon.for_each_term(lexicon.terms.selectExpr("term as term_a"), "term_b")
        .where("term_a < term_b")
        .join(products.toDF("term_a", "term_b", "xy"), ["term_a", "term_b"], "left")
        .join(moments.toDF("term_a", "mean_x", "sxx"), "term_a", "left")
        .join(moments.toDF("term_b", "mean_y", "syy"), "term_b", "left")
        .select(
            "term_a",
            "term_b",
            F.expr(f"{n}L as n"),
            pearson(f"nvl(xy, 0d) - {n} * mean_x * mean_y").alias("r"),
        )
    )


def compute_leave_one_out_influence(samples: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return each term's range of leave-one-out correlations and its most influential zip code.

    A zip code is excluded by subtracting its contribution from the term's sums. This loses precision
    if it accounts for nearly all of the variance, which is only possible when it has a minimum or
    maximum value. For those zip codes, at most four per term, the sums are recomputed from scratch.
    """
    dense_scores = fill_zeros(materialize(samples), lexicon, "bed_usage")
    extreme_zips_sql = ", ".join(
        f"{agg_func}(struct({column}, zip_code)).zip_code"
        for agg_func in ("min", "max")
        for column in ("score", "bed_usage")
    )
    term_stats = dense_scores.groupBy("term").agg(
        F.expr("count(*) as n"),
        F.expr("avg(score) as mean_x"),
        F.expr("avg(bed_usage) as mean_y"),
        *_centered_sum_exprs("score", "bed_usage"),
        F.expr(f"array_distinct(array({extreme_zips_sql})) as extremes"),
    )
    points = join_lookup(
        dense_scores,
        materialize(term_stats.withColumn("r", pearson()).dropna(subset="r")),
        ["term"],
    )

    dx = "(score - mean_x)"
    dy = "(bed_usage - mean_y)"
    factor = "n / (n - 1)"
    downdated_r = pearson(
        f"sxy - {factor} * {dx} * {dy}",
        f"sxx - {factor} * {dx} * {dx}",
        f"syy - {factor} * {dy} * {dy}",
    )
    downdated = points.where("not array_contains(extremes, zip_code)").select(
        "term", "r", "zip_code", downdated_r.alias("r_without")
    )
    recomputed = (
        points.selectExpr("*", "explode(array_remove(extremes, zip_code)) as left_out")
        .groupBy("term", "r", "left_out")
        .agg(*_centered_sum_exprs("score", "bed_usage"))
        .select("term", "r", "left_out", pearson())
    )
    return (
        downdated.union(recomputed)
        .where("r_without is not null")
        .groupBy("term", "r")
        .agg(
            F.expr("min(r_without) as r_min"),
            F.expr("max(r_without) as r_max"),
            F.expr(
                "min(struct(-rint(abs(r_without - r) * 1e9), zip_code, r_without)) as most"
            ),
        )
        .select("term", "r", "r_min", "r_max", "most.zip_code", "most.r_without")
    )


def _centered_sum_exprs(x: str, y: str) -> list[Column]:
    return [
        F.expr(f"{sum_squared_deviations_sql(x)} as sxx"),
        F.expr(f"{sum_squared_deviations_sql(y)} as syy"),
        F.expr(f"count(*) * covar_pop({x}, {y}) as sxy"),
    ]


def _with_significance(
    correlations: DataFrame, num_tests: Column | int, controls: int = 0
) -> DataFrame:
    return with_bonferroni(with_p_values(correlations, controls), num_tests).drop("t")
