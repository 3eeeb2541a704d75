"""Jobs that measure hospital bed usage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinelens.operators import hospitals
from dinelens.operators.skew import filter_by_ids
from dinelens.plans.run import Run
from dinelens.settings import DEFAULTS, Settings
from dinelens.sources import files
from dinelens.sources.schemas import HOSPITAL_POSITIONS


def zip_bed_usage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the mean bed usage of each zip code's hospitals."""
    run = Run(spark, data_dir, settings)
    return run.save("zip_bed_usage", run.bed_usage)


def target_bed_usage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the mean bed usage of the target zip codes."""
    run = Run(spark, data_dir, settings)
    return filter_by_ids(run.bed_usage, run.target_zips, "zip_code")


def hospital_bed_usage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each hospital's mean bed usage, zip code and count of distinct reported zip codes."""
    usable = Run(spark, data_dir, settings).usable_reports
    return hospitals.compute_hospital_usage(
        usable, F.expr("count(distinct zip_code) as zips_seen")
    )


def weekly_zip_bed_usage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute bed usage per zip code and week."""
    return hospitals.compute_weekly_zip_usage(
        Run(spark, data_dir, settings).usable_reports
    )


def approx_bed_usage_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute approximate weekly bed usage quantiles across all reports to show variation that means hide."""
    return hospitals.compute_weekly_quantiles(
        Run(spark, data_dir, settings).usable_reports
    )


def validate_hospital_reports(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write usable and rejected reports to separate tables, and count rows by validation status."""
    run = Run(spark, data_dir, settings)
    validated = hospitals.with_validation_status(
        run.read("hospital_reports"), settings.min_beds
    )
    usable = run.save("usable_reports", run.usable_reports)
    rejected = run.save("rejected_reports", validated.where("verdict != 'usable'"))
    return hospitals.count_by_validation_status(
        rejected.select("hospital_pk", "verdict").union(
            usable.selectExpr("hospital_pk", "'usable'")
        )
    )


def reports_without_headers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Step: drop embedded header rows from the reports."""
    return files.drop_header_rows(
        Run(spark, data_dir, settings).read("hospital_reports")
    )


def report_fields(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Step: select the hospital, week, zip code and measure columns by position."""
    records = reports_without_headers(spark, data_dir, settings)
    return files.select_positions(records, HOSPITAL_POSITIONS)


def filled_reports(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Step: drop reports with missing values."""
    return hospitals.drop_missing(report_fields(spark, data_dir, settings))


def numeric_reports(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Step: cast the measures to numbers, dropping reports with non-numeric or non-finite values."""
    return hospitals.cast_measures(filled_reports(spark, data_dir, settings))


def large_reports(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Step: keep the numeric reports with at least ``min_beds`` beds."""
    return hospitals.drop_low_capacity(
        numeric_reports(spark, data_dir, settings), settings.min_beds
    )


def report_ratios(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Step: add the bed usage ratio to each usable report."""
    return hospitals.with_ratio(large_reports(spark, data_dir, settings))


def hospital_means(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Step: compute each hospital's mean bed usage ratio."""
    usage = hospitals.compute_hospital_usage(report_ratios(spark, data_dir, settings))
    return usage.select("hospital_pk", "bed_usage")


def hospital_zips(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Step: return the zip code of each hospital's earliest usable report."""
    usage = hospitals.compute_hospital_usage(report_ratios(spark, data_dir, settings))
    return usage.select("hospital_pk", "zip_code")
