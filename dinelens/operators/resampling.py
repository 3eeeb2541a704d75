"""Permutation tests and bootstrap intervals for the correlations between terms and bed usage.

Random draws are hashes of the seed, resample index and zip code, so they are deterministic across
runs and task retries. All resamples for all terms are computed as a single matrix product.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dinelens.operators.correlation import pearson, compute_term_moments
from dinelens.operators.lexicon import Lexicon
from dinelens.operators.products import compute_cross_products
from dinelens.operators.ranking import with_global_row_number
from dinelens.operators.skew import join_lookup, repartition_small_input
from dinelens.sources.storage import materialize


def run_permutation_tests(
    samples: DataFrame, lexicon: Lexicon, num_permutations: int, seed: int
) -> DataFrame:
    """Compute ``(term, r, p, p_family)`` by permuting bed usage across zip codes.

    ``p`` compares a term's observed absolute correlation with its value in each permutation.
    ``p_family`` compares it with the maximum over all terms in each permutation (Westfall and
    Young's single-step correction).
    """
    design = _ResamplingDesign(samples, lexicon, num_permutations, seed)
    # Every permutation has the same number of rows, so the window partitions are not skewed.
    permutation_window = Window.partitionBy("j").orderBy("draw", "zip_code")
    permuted = design.draws.select(
        F.row_number().over(permutation_window).cast("long").alias("unit"), "j", "y"
    )
    products = compute_cross_products(
        design.scores, permuted, {"xy": ("x", "y")}, design.n, num_permutations
    )
    observed = design.observed.selectExpr("*", "term as i", "abs(r) - 1e-12 as bar")
    abs_correlations = materialize(
        products.join(observed, "i").selectExpr(
            "term", "r", "bar", "j", "abs(xy) / sqrt(sxx * syy) as strength"
        )
    )
    max_correlations = abs_correlations.groupBy("j").agg(
        F.expr("max(strength) as strength")
    )
    return (
        abs_correlations.groupBy("term", "r", "bar")
        .agg(F.expr("count_if(strength >= bar) as reached"))
        .withColumn(
            "strongest", max_correlations.agg(F.collect_list("strength")).scalar()
        )
        .selectExpr(
            "term",
            "r",
            f"(1 + reached) / {num_permutations + 1} as p",
            f"(1 + size(filter(strongest, s -> s >= bar))) / {num_permutations + 1} as p_family",
        )
    )


def compute_bootstrap_intervals(
    samples: DataFrame,
    lexicon: Lexicon,
    num_resamples: int,
    seed: int,
    confidence_level: float = 0.95,
) -> DataFrame:
    """Compute percentile intervals ``(term, r, r_low, r_high)`` by sampling zip codes with replacement.

    A resample in which a term's score or the bed usage is constant is ignored for that term.
    """
    design = _ResamplingDesign(samples, lexicon, num_resamples, seed)
    n = max(design.n, 1)
    draw_counts = design.draws.groupBy(
        F.expr(f"pmod(draw, {n}) + 1 as unit"), "j"
    ).count()
    weights = materialize(
        draw_counts.join(design.zips, "unit").selectExpr("unit", "j", "count as w", "y")
    )
    usage_sums = weights.groupBy("j").agg(
        F.expr("sum(w * y) as y"),
        F.expr("sum(w * y * y) as yy"),
    )
    products = compute_cross_products(
        design.scores.selectExpr("*", "x * x as xx"),
        weights.selectExpr("unit", "j", "w", "w * y as wy"),
        {"x": ("x", "w"), "xx": ("xx", "w"), "xy": ("x", "wy")},
        n,
        num_resamples,
    )

    def build_sum_of_squares_expr(col_name: str) -> str:
        centered_expr = f"{col_name}{col_name} - {col_name} * {col_name} / {n}"
        return (
            f"if({centered_expr} > 1e-13 * {col_name}{col_name}, {centered_expr}, 0d)"
        )

    tail_probability = (1 - confidence_level) / 2
    r = pearson(
        f"xy - x * y / {n}",
        build_sum_of_squares_expr("x"),
        build_sum_of_squares_expr("y"),
    )
    bounds = (
        products.join(usage_sums, "j")
        .select(F.expr("i as term"), r.alias("r"))
        .groupBy("term")
        .agg(
            F.percentile("r", [tail_probability, 1 - tail_probability]).alias("bounds")
        )
    )
    return design.observed.join(bounds, "term", "left").selectExpr(
        "term", "r", "nvl(bounds[0], r) as r_low", "nvl(bounds[1], r) as r_high"
    )


class _ResamplingDesign:
    """Resampling inputs: zip codes indexed by ``unit``, their term scores, and one draw per zip code and resample."""

    def __init__(
        self, samples: DataFrame, lexicon: Lexicon, num_resamples: int, seed: int
    ) -> None:
        samples = materialize(samples.select("zip_code", "term", "score", "bed_usage"))
        usage_by_zip = samples.where("term is null").select("zip_code", "bed_usage")
        self.n, mean_usage = usage_by_zip.selectExpr(
            "count(*)", "nvl(avg(bed_usage), 0d)"
        ).first()
        self.zips = with_global_row_number(usage_by_zip, ["zip_code"]).selectExpr(
            "zip_code", "position as unit", f"bed_usage - double('{mean_usage!r}') as y"
        )
        term_samples = join_lookup(
            samples.where("term is not null"), self.zips, ["zip_code"]
        )
        self.scores = term_samples.selectExpr("unit", "term as i", "score as x")
        self.draws = (
            repartition_small_input(self.zips)
            .selectExpr("*", f"explode(sequence(1, {num_resamples})) as j")
            .selectExpr("zip_code", "j", "y", f"xxhash64({seed}, j, zip_code) as draw")
        )
        moments = compute_term_moments(samples, lexicon).withColumn("r", pearson())
        self.observed = moments.where("r is not null").select("term", "r", "sxx", "syy")
