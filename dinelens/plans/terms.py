"""Jobs that measure lexicon term usage in reviews."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from dinelens.operators import corpus, usage
from dinelens.plans.run import Run
from dinelens.settings import DEFAULTS, Settings
from dinelens.sources.storage import materialize


def zip_term_usage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the share of each zip code's long reviews that mention each term."""
    run = Run(spark, data_dir, settings)
    return run.save("zip_term_usage", usage.compute_term_usage(run.term_counts))


def zip_top_terms(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the most used terms per zip code."""
    run = Run(spark, data_dir, settings)
    return usage.top_terms(
        usage.compute_term_usage(run.term_counts), run.lexicon, settings.top_terms
    )


def zip_top_terms_mixed_case(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the most used terms per zip code, with case-insensitive prefixes and case-sensitive whole words."""
    return zip_top_terms(spark, data_dir, replace(settings, mixed_case=True))


def distinctive_zip_terms(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the terms most overrepresented in each zip code relative to all others."""
    return usage.find_distinctive_terms(
        Run(spark, data_dir, settings).term_counts, settings.top_terms
    )


def monthly_term_usage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return term usage per zip code and month."""
    return Run(spark, data_dir, settings).monthly_scores.where("term is not null")


def lexicon_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each term's stem and usage counts, including terms with no matches."""
    run = Run(spark, data_dir, settings)
    return usage.compute_term_coverage(run.term_counts, run.lexicon)


def review_term_matches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the terms matched in each review, to trace a zip code's score back to its reviews."""
    run = Run(spark, data_dir, settings)
    return run.corpus.match_index(run.lexicon)


def term_occurrence_count(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count term occurrences in every review, including repeats."""
    run = Run(spark, data_dir, settings)
    return corpus.count_term_occurrences(run.read("reviews"), run.lexicon)


def term_cooccurrence(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute co-occurrence counts and lift for term pairs."""
    run = Run(spark, data_dir, settings)
    return run.corpus.cooccurrence(run.lexicon)


def prefix_expansions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the words matched by each prefix term, to help identify false positives."""
    run = Run(spark, data_dir, settings)
    return run.corpus.matched_words(run.lexicon)


def approx_term_reviewers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the distinct reviewer count per zip code and term."""
    run = Run(spark, data_dir, settings)
    return run.corpus.term_authors(run.lexicon).withColumnRenamed(
        "authors", "reviewers"
    )


def approx_frequent_words(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find frequent words across all reviews and flag those covered by the lexicon."""
    run = Run(spark, data_dir, settings)
    return corpus.find_frequent_words(run.read("reviews"), run.lexicon)


def long_reviews(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Intermediate step: return the reviews that meet the minimum length."""
    return Run(spark, data_dir, settings).corpus.reviews.select(
        "review_id", "business_id", "text"
    )


def located_reviews(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Intermediate step: join each review to its business's zip codes, with the listing count for each."""
    run = Run(spark, data_dir, settings)
    reviews = run.read("reviews").select("business_id", "review_id")
    return corpus.attach_zip(reviews, run.read("businesses"))


def zip_document_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Intermediate step: count the long reviews per zip code."""
    return Run(spark, data_dir, settings).corpus.document_counts()


def zip_term_hits(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Intermediate step: count the long reviews per zip code that mention each term."""
    return Run(spark, data_dir, settings).term_counts.where("term is not null")


def dense_term_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Intermediate step: return the score of every term in every zip code, including zeros."""
    run = Run(spark, data_dir, settings)
    return usage.fill_zeros(
        materialize(usage.with_scores(run.term_counts)), run.lexicon
    )
