"""The two end-to-end pipelines that build reports from archived and delivered data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from dinelens.operators import hospitals, merges, usage
from dinelens.operators.corpus import Corpus
from dinelens.operators.correlation import join_bed_usage, get_top_correlated_terms
from dinelens.operators.predictions import get_first_businesses
from dinelens.operators.ratings import RATING_KEYS
from dinelens.operators.recommender import Recommender
from dinelens.operators.screens import run_pearson_screen
from dinelens.operators.skew import filter_by_ids
from dinelens.plans.run import Run
from dinelens.settings import DEFAULTS, Settings


def recommender_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each target user's first N ratings, user-based predictions and item-based predictions.

    Reads the archived and delivered reviews. Writes the rejected lines, the rating matrix,
    both full sets of predictions and finally the report, which lists each target user's first N
    businesses per section, ordered by business ID.
    """
    ctx = Run(spark, data_dir, settings)
    reviews_df = _union_archive_and_delivery(ctx, "reviews", "review_lines")
    recommender = Recommender(
        ctx.save("rating_matrix", ctx.matrix_of(reviews_df)), settings
    )
    user_based_df = ctx.save(
        "user_based_predictions", recommender.user_based(ctx.target_users)
    )
    item_based_df = ctx.save(
        "item_based_predictions", recommender.item_based(ctx.target_users)
    )

    ratings_df = recommender.ratings_of(ctx.target_users)
    sections_df = (
        ratings_df.selectExpr("'rating' as section", *RATING_KEYS, "stars as value")
        .union(user_based_df.selectExpr("'user_based'", *RATING_KEYS, "prediction"))
        .union(item_based_df.selectExpr("'item_based'", *RATING_KEYS, "prediction"))
    )
    report_df = get_first_businesses(sections_df, settings.list_length, "section")
    return ctx.save(
        "recommender_report",
        report_df.select("section", "user_id", "rank", "business_id", "value"),
    )


def community_health_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report bed usage and top terms per target zip code, plus the terms most correlated with usage.

    Reads the archived and delivered reviews, businesses and hospital reports. Writes the
    rejected lines; the bed usage, term scores and correlation tests for all zip codes and terms;
    and finally the report.
    """
    ctx = Run(spark, data_dir, settings)
    reviews_df = _union_archive_and_delivery(ctx, "reviews", "review_lines")
    hospital_reports_df = _union_archive_and_delivery(
        ctx, "hospital_reports", "hospital_lines"
    )
    archived_zips_df = merges.get_archived_postal_codes(ctx.read("businesses"))
    businesses_df = merges.last_postal_code(
        archived_zips_df.unionByName(ctx.delivered("business_lines"))
    )

    bed_usage_df = ctx.save(
        "zip_bed_usage", hospitals.zip_bed_usage(hospital_reports_df, settings.min_beds)
    )
    counts_df = Corpus(reviews_df, businesses_df, settings.min_chars).term_counts(
        ctx.lexicon
    )
    scores_df = ctx.save("zip_term_scores", usage.with_scores(counts_df))
    correlations_df = ctx.save(
        "correlation_screen",
        run_pearson_screen(join_bed_usage(scores_df, bed_usage_df), ctx.lexicon),
    )

    target_usage_df = filter_by_ids(bed_usage_df, ctx.target_zips, "zip_code")
    target_scores_df = filter_by_ids(scores_df, ctx.target_zips, "zip_code")
    section_dfs = [
        get_top_correlated_terms(correlations_df, settings.top_correlated).selectExpr(
            "direction as section",
            "'all' as zip_code",
            "rank",
            "term",
            "r as value",
            "p",
            "p_adjusted",
        ),
        target_usage_df.selectExpr(
            "'bed_usage' as section", "zip_code", "1L as rank", "bed_usage as value"
        ),
        usage.top_terms(target_scores_df, ctx.lexicon, settings.top_terms).selectExpr(
            "'top_terms' as section", "zip_code", "rank", "term", "score as value"
        ),
    ]
    report_df = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), section_dfs
    )
    return ctx.save("community_health_report", report_df)


def _union_archive_and_delivery(ctx: Run, archive: str, delivery: str) -> DataFrame:
    delivered_df = ctx.delivered(delivery).drop("line_id")
    return ctx.read(archive).select(*delivered_df.columns).union(delivered_df)
