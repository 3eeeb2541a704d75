"""Jobs that ingest delivered files and merge them into stored tables.

Each table is seeded from the archive on the first run in an output directory. Later runs in the
same directory merge into it, and reruns are idempotent.
"""

from pyspark.sql import DataFrame, SparkSession

from dinelens.operators import merges
from dinelens.operators.hospitals import zip_bed_usage
from dinelens.operators.ratings import RATING_KEYS, latest_ratings
from dinelens.operators.usage import compute_term_usage
from dinelens.plans.run import Run
from dinelens.settings import DEFAULTS, Settings
from dinelens.sources.csv_records import validate_records, parse_csv_records
from dinelens.sources.deliveries import (
    PARSERS,
    select_accepted,
    explode_csv_fields,
    select_rejected,
)
from dinelens.sources.schemas import HOSPITAL_POSITIONS
from dinelens.sources.storage import materialize


def ingest_review_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load delivered JSON reviews into a typed table and quarantine malformed lines."""
    return _ingest(Run(spark, data_dir, settings), "review_lines")


def ingest_hospital_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load delivered hospital CSV files by column position and quarantine malformed lines."""
    return _ingest(Run(spark, data_dir, settings), "hospital_lines")


def ingest_multiline_csv(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load delivered hospital CSV files whose records may span lines, and quarantine malformed records."""
    run = Run(spark, data_dir, settings)
    validated = validate_records(parse_csv_records(run.read("hospital_lines")))
    columns = ("line_id", "file_name", "n_lines", "fields")
    records = run.save(
        "hospital_records", validated.where("reason is null").select(*columns)
    )
    malformed = validated.where("reason is not null").select(*columns, "text", "reason")
    quarantine = run.save("rejected_hospital_records", malformed)
    return records.selectExpr(*columns, "true as well_formed").union(
        quarantine.selectExpr(*columns, "false")
    )


def hospital_fields_by_header(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Unpivot delivered hospital files to one row per field, taking column names from each file's header."""
    return explode_csv_fields(Run(spark, data_dir, settings).read("hospital_lines"))


def merge_latest_ratings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert delivered reviews into the latest ratings; late-arriving records never overwrite newer ones."""
    run = Run(spark, data_dir, settings)
    table = run.table("latest_ratings")
    stored = table.seed(latest_ratings(run.read("reviews")))
    table.upsert(latest_ratings(run.delivered("review_lines")))
    return merges.with_merge_action(table.read(), stored, RATING_KEYS)


def delivered_rating_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Dry-run a merge, comparing each delivered rating with the stored one to show whether it would apply.

    Only the buckets for users in the delivery are read, and nothing is merged.
    """
    run = Run(spark, data_dir, settings)
    table = run.table("latest_ratings")
    table.seed(latest_ratings(run.read("reviews")))
    delivered = materialize(
        latest_ratings(run.delivered("review_lines", quarantine=False))
    )
    return merges.classify_rating_changes(
        delivered, table.lookup(delivered.select(*RATING_KEYS))
    )


def merge_business_updates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert delivered postal codes into the business table, keeping the last record per business."""
    run = Run(spark, data_dir, settings)
    table = run.table("business_zips")
    stored = table.seed(merges.get_archived_postal_codes(run.read("businesses")))
    table.upsert(merges.last_postal_code(run.delivered("business_lines")))
    return merges.with_merge_action(
        table.read().drop("line_id"), stored, ["business_id"]
    )


def merge_hospital_corrections(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert new and corrected weekly reports, and write each zip code's bed usage before and after."""
    run = Run(spark, data_dir, settings)
    table = run.table("corrected_reports")
    stored = table.seed(
        merges.mark_archived(run.read("hospital_reports").select(*HOSPITAL_POSITIONS))
    )
    table.upsert(
        merges.get_latest_hospital_corrections(run.delivered("hospital_lines"))
    )
    before = zip_bed_usage(stored, settings.min_beds).selectExpr(
        "zip_code", "bed_usage as previous_usage"
    )
    after = zip_bed_usage(table.read(), settings.min_beds).select(
        "zip_code", "bed_usage"
    )
    return run.save("corrected_bed_usage", before.join(after, "zip_code", "full"))


def refresh_zip_term_usage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Incrementally update the stored term counts from delivered reviews without rescanning archived text.

    New reviews are first recorded in a ledger, then counted under the same batch label. If a refresh
    fails between the two writes, the next run completes it, so each review is counted exactly once.
    """
    run = Run(spark, data_dir, settings)
    keys = ["zip_code", "term"]
    counts = run.table("zip_term_counts")
    ledger = run.table("added_reviews")
    archived_counts = counts.seed(run.term_counts)

    existing_ids = run.read("reviews").select("review_id")
    if ledger.labels():
        existing_ids = existing_ids.union(ledger.read().select("review_id"))
    new_reviews = merges.get_new_reviews(run.delivered("review_lines"), existing_ids)
    ledger.upsert(
        new_reviews.select("review_id", "business_id", "text"),
        f"refresh-{len(ledger.labels())}",
    )
    for label in ledger.labels()[len(counts.labels()) :]:
        counts.upsert(
            run.corpus_of(ledger.added(label)).term_counts(run.lexicon), label
        )

    refreshed = compute_term_usage(counts.read()).join(
        archived_counts.toDF(*keys, "old_hits"), keys, "left"
    )
    return refreshed.selectExpr(
        *keys, "hits", "hits - nvl(old_hits, 0) as new_hits", "documents", "score"
    )


def _ingest(run: Run, name: str) -> DataFrame:
    """Write the accepted and rejected tables, and return every line with an ``accepted`` flag."""
    parsed = PARSERS[name](run.read(name))
    records = run.save(f"accepted_{name}", select_accepted(parsed))
    quarantine = run.save(f"rejected_{name}", select_rejected(parsed))
    return records.selectExpr(
        "line_id", "true as accepted", "* except (line_id)"
    ).unionByName(
        quarantine.selectExpr("line_id", "false as accepted"), allowMissingColumns=True
    )
