"""Jobs that test review terms for correlation with hospital bed usage."""

from pyspark.sql import DataFrame, SparkSession

from dinelens.functions.numbers import is_finite
from dinelens.operators import correlation, hospitals, resampling, screens, usage
from dinelens.operators.corpus import Corpus
from dinelens.operators.skew import filter_by_ids
from dinelens.operators.zip_audit import audit_zips
from dinelens.plans.run import Run
from dinelens.settings import DEFAULTS, Settings
from dinelens.sources.storage import materialize


def correlation_screen(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write each term's correlation with bed usage across zip codes, with Bonferroni-adjusted p-values."""
    ctx = Run(spark, data_dir, settings)
    return ctx.save(
        "correlation_screen", screens.run_pearson_screen(ctx.samples, ctx.lexicon)
    )


def top_correlated_terms(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the terms most positively and most negatively correlated with bed usage."""
    ctx = Run(spark, data_dir, settings)
    correlations_df = screens.run_pearson_screen(ctx.samples, ctx.lexicon)
    return correlation.get_top_correlated_terms(
        correlations_df, settings.top_correlated
    )


def top_positive_terms(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the terms most positively correlated with bed usage."""
    return (
        top_correlated_terms(spark, data_dir, settings).where("r > 0").drop("direction")
    )


def top_negative_terms(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the terms most negatively correlated with bed usage."""
    return (
        top_correlated_terms(spark, data_dir, settings).where("r < 0").drop("direction")
    )


def standardized_samples(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the correlation screen's paired samples as raw values and z-scores."""
    ctx = Run(spark, data_dir, settings)
    samples_df = materialize(ctx.samples)
    moments_df = correlation.compute_term_moments(samples_df, ctx.lexicon)
    return correlation.standardize(_densify_samples(samples_df, ctx), moments_df)


def false_discovery_screen(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply the Holm and Benjamini-Hochberg corrections to the correlation screen's p-values."""
    ctx = Run(spark, data_dir, settings)
    p_values_df = screens.run_pearson_screen(ctx.samples, ctx.lexicon).select(
        "term", "p"
    )
    return correlation.with_stepwise_corrections(p_values_df, ctx.lexicon.size)


def rank_correlation_screen(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run a Spearman rank correlation screen, so outlier zip codes cannot dominate a result."""
    ctx = Run(spark, data_dir, settings)
    return screens.run_spearman_screen(ctx.samples, ctx.lexicon)


def partial_correlation_screen(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the screen controlling for mean review length, since longer reviews mention more terms."""
    ctx = Run(spark, data_dir, settings)
    corpus_with_lengths = ctx.corpus_of(
        ctx.read("reviews").selectExpr("*", "length(text) as characters")
    )
    counts_df = corpus_with_lengths.term_counts(ctx.lexicon, sums=["characters"])
    samples_df = correlation.join_bed_usage(usage.with_scores(counts_df), ctx.bed_usage)
    return screens.run_partial_screen(
        samples_df, ctx.lexicon, control="characters / documents"
    )


def state_correlation_screen(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the screen per state to check whether correlations are consistent across states."""
    ctx = Run(spark, data_dir, settings)
    return screens.run_state_screen(ctx.samples, ctx.read("businesses"), ctx.lexicon)


def open_vocabulary_screen(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the screen on the full review vocabulary, including words outside the lexicon."""
    ctx = Run(spark, data_dir, settings)
    return screens.run_vocabulary_screen(ctx.corpus.word_counts(), ctx.bed_usage)


def lagged_correlation_screen(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Correlate monthly term scores with bed usage zero to three months later."""
    ctx = Run(spark, data_dir, settings)
    monthly_usage_df = hospitals.compute_monthly_zip_usage(
        hospitals.compute_weekly_zip_usage(ctx.usable_reports)
    )
    return screens.compute_lagged_correlations(
        ctx.monthly_scores, monthly_usage_df, ctx.lexicon
    )


def influential_zips(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run a leave-one-out analysis to check whether a single zip code drives a term's correlation."""
    ctx = Run(spark, data_dir, settings)
    return screens.compute_leave_one_out_influence(ctx.samples, ctx.lexicon)


def permutation_screen(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute nonparametric per-term and family-wise p-values using permutation tests."""
    ctx = Run(spark, data_dir, settings)
    return resampling.run_permutation_tests(
        ctx.samples, ctx.lexicon, settings.resamples, settings.seed
    )


def bootstrap_correlation_intervals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Bootstrap a 95% confidence interval for each term's correlation by resampling zip codes."""
    ctx = Run(spark, data_dir, settings)
    return resampling.compute_bootstrap_intervals(
        ctx.samples, ctx.lexicon, settings.resamples, settings.seed
    )


def term_stars_screen(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Test each term for correlation with star ratings at the review level."""
    ctx = Run(spark, data_dir, settings)
    rated_corpus = ctx.corpus_of(ctx.read("reviews").where(is_finite("stars")))
    return screens.run_stars_screen(
        rated_corpus.term_counts(ctx.lexicon, by=["stars"]), ctx.lexicon
    )


def term_correlation_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute pairwise term correlations across zip codes to identify redundant tests."""
    ctx = Run(spark, data_dir, settings)
    return screens.compute_term_pair_correlations(
        usage.with_scores(ctx.term_counts), ctx.lexicon
    )


def zip_match_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report which zip codes the screen includes, why others are excluded, and which are likely typos."""
    ctx = Run(spark, data_dir, settings)
    return audit_zips(ctx.corpus, ctx.bed_usage)


def target_zip_samples(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all term scores and the bed usage for each target zip code, with its top terms ranked."""
    ctx = Run(spark, data_dir, settings)
    target_businesses_df = materialize(
        filter_by_ids(ctx.read("businesses"), ctx.target_zips, "postal_code")
    )
    reviews_df = filter_by_ids(
        ctx.read("reviews"), target_businesses_df.select("business_id"), "business_id"
    )
    counts_df = Corpus(
        reviews_df, target_businesses_df, settings.min_chars
    ).term_counts(ctx.lexicon)
    samples_df = materialize(
        correlation.join_bed_usage(usage.with_scores(counts_df), ctx.bed_usage)
    )
    ranks_df = usage.top_terms(samples_df, ctx.lexicon, settings.top_terms).selectExpr(
        "term", "zip_code", "rank as top_rank"
    )
    return _densify_samples(samples_df, ctx).join(
        ranks_df, ["term", "zip_code"], "left"
    )


def paired_samples(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Step: pair every term's score with bed usage for each zip code that has both."""
    ctx = Run(spark, data_dir, settings)
    return _densify_samples(materialize(ctx.samples), ctx)


def term_correlations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Step: compute the Pearson correlation between each term's scores and bed usage."""
    ctx = Run(spark, data_dir, settings)
    return correlation.compute_term_correlations(ctx.samples, ctx.lexicon)


def term_p_values(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Step: add Student's t-statistic and the two-sided p-value to each term's correlation."""
    return correlation.with_p_values(term_correlations(spark, data_dir, settings))


def corrected_p_values(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Step: return each term's raw and Bonferroni-adjusted p-values."""
    ctx = Run(spark, data_dir, settings)
    return screens.run_pearson_screen(ctx.samples, ctx.lexicon).select(
        "term", "p", "p_adjusted"
    )


def _densify_samples(samples_df: DataFrame, ctx: Run) -> DataFrame:
    dense_df = usage.fill_zeros(samples_df, ctx.lexicon, "bed_usage")
    return dense_df.select("term", "zip_code", "score", "bed_usage")
