"""Clean raw weekly hospital reports and aggregate bed usage per hospital and per zip code."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinelens.functions.dates import extract_month
from dinelens.functions.numbers import parse_decimal

# Sentinel values that the reports use for missing data.
MISSING_NUMBERS = (-99, -999, -9999, -99999, -999999)
MISSING_TEXTS = ("", "''", *map(str, MISSING_NUMBERS))

MEASURES = ("total_beds", "inpatient")

_HAS_HOSPITAL = "coalesce(hospital_pk, '') != ''"
_HAS_WEEK = "coalesce(collection_week, '') != ''"

# The minimum of this struct per hospital gives the zip code of its earliest report. Undated reports sort last.
_REPORT_SORT_KEY = (
    f"struct(not {_HAS_WEEK} as undated, nvl(collection_week, '') as week, zip_code)"
)


def drop_missing(reports: DataFrame) -> DataFrame:
    """Drop reports with a missing hospital key, zip code or measure."""
    return reports.where(_HAS_HOSPITAL).where(_has_required_values())


def cast_measures(reports: DataFrame) -> DataFrame:
    """Cast the measures to numbers and drop reports with an unparseable or sentinel value."""
    return reports.withColumns(
        {name: _parse_measure(name) for name in MEASURES}
    ).dropna(subset=MEASURES)


def drop_low_capacity(reports: DataFrame, min_beds: float) -> DataFrame:
    """Drop reports with zero beds or too few beds for a reliable ratio."""
    return reports.where(f"total_beds >= {float(min_beds)}d and total_beds != 0")


def with_ratio(reports: DataFrame) -> DataFrame:
    """Add the ``ratio`` of beds in use. It is not clipped: a hospital can be over capacity."""
    return reports.selectExpr("*", "try_divide(inpatient, total_beds) as ratio")


def usable_reports(reports: DataFrame, min_beds: float) -> DataFrame:
    """Return the reports that are valid for computing bed usage, with numeric measures and their ``ratio``."""
    return with_ratio(drop_low_capacity(cast_measures(drop_missing(reports)), min_beds))


def with_validation_status(reports: DataFrame, min_beds: float) -> DataFrame:
    """Add ``verdict``: the first validation rule that a report fails, or ``usable`` if it passes them all."""
    is_header = F.expr(" and ".join(f"{name} = '{name}'" for name in reports.columns))
    beds, inpatient = map(_parse_measure, MEASURES)
    status = (
        F.when(is_header, "header")
        .when(F.expr(f"not {_HAS_HOSPITAL}"), "no_hospital")
        .when(~_has_required_values(), "missing_value")
        .when(beds.isNull() | inpatient.isNull(), "bad_number")
        .when((beds < min_beds) | (beds == 0), "too_small")
        .otherwise("usable")
    )
    return reports.withColumn("verdict", status)


def count_by_validation_status(validated_reports: DataFrame) -> DataFrame:
    """Count reports and distinct hospitals per validation status."""
    return validated_reports.groupBy("verdict").agg(
        F.expr("count(*) as n_rows"),
        F.expr("count(distinct nullif(hospital_pk, '')) as hospitals"),
    )


def compute_hospital_usage(valid_reports: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute each hospital's ``zip_code``, number of ``reports``, mean ``bed_usage`` and any extra aggregates.

    A hospital that reported several zip codes is assigned the one from its earliest report.
    """
    return valid_reports.groupBy("hospital_pk").agg(
        F.expr(f"min({_REPORT_SORT_KEY}).zip_code as zip_code"),
        F.expr("count(*) as reports"),
        *extra_aggs,
        F.expr("avg(ratio) as bed_usage"),
    )


def zip_usage(hospitals: DataFrame, *by: str) -> DataFrame:
    """Compute the number of ``hospitals`` and their unweighted mean ``bed_usage`` per zip code."""
    return hospitals.groupBy("zip_code", *by).agg(
        F.expr("count(*) as hospitals"), F.expr("avg(bed_usage) as bed_usage")
    )


def zip_bed_usage(reports: DataFrame, min_beds: float) -> DataFrame:
    """Compute bed usage per zip code from raw reports."""
    return zip_usage(compute_hospital_usage(usable_reports(reports, min_beds)))


def compute_weekly_zip_usage(valid_reports: DataFrame) -> DataFrame:
    """Compute bed usage per zip code and week. Each hospital is assigned one zip code across all weeks."""
    hospital_weeks = valid_reports.groupBy("hospital_pk", "collection_week").agg(
        F.expr("min(zip_code) as zip_code"), F.expr("avg(ratio) as bed_usage")
    )
    # Pre-aggregation limits each window partition to one row per week, however many reports a hospital sent.
    earliest_report = F.min(F.expr(_REPORT_SORT_KEY)).over(
        Window.partitionBy("hospital_pk")
    )
    with_earliest_zip = hospital_weeks.withColumn(
        "zip_code", earliest_report["zip_code"]
    )
    return zip_usage(with_earliest_zip.where(_HAS_WEEK), "collection_week")


def compute_monthly_zip_usage(weekly_usage: DataFrame) -> DataFrame:
    """Average each zip code's weekly bed usage by ``month``."""
    with_month = weekly_usage.withColumn(
        "month", extract_month("collection_week")
    ).where("month is not null")
    return with_month.groupBy("zip_code", "month").agg(
        F.expr("avg(bed_usage) as bed_usage")
    )


def compute_weekly_quantiles(valid_reports: DataFrame) -> DataFrame:
    """Approximate the 10th, 50th and 90th percentiles of each week's ratios, using mergeable sketches."""
    return (
        valid_reports.where(_HAS_WEEK)
        .groupBy("collection_week")
        .agg(
            F.expr("count(*) as reports"),
            F.expr("percentile_approx(ratio, array(0.1, 0.5, 0.9), 10000) as q"),
        )
        .selectExpr(
            "collection_week", "reports", "q[0] as p10", "q[1] as p50", "q[2] as p90"
        )
    )


def _has_required_values() -> Column:
    zip_missing, beds_missing, inpatient_missing = (
        F.expr(f"nvl({name}, '')").isin(*MISSING_TEXTS)
        for name in ("zip_code", *MEASURES)
    )
    return ~(zip_missing | beds_missing | inpatient_missing)


def _parse_measure(name: str) -> Column:
    number = parse_decimal(name)
    return F.when(~F.col(name).try_cast("double").isin(*MISSING_NUMBERS), number)
