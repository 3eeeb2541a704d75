"""Streaming job for hospital reports."""

from pyspark.sql import DataFrame

from dinelens.operators.hospitals import (
    compute_hospital_usage,
    usable_reports,
    zip_usage,
)
from dinelens.outputs import open_table
from dinelens.streaming.job import StreamJob, upsert_stateful, write_batches


def track_zip_bed_usage(
    reports: DataFrame, output_dir: str, min_beds: float
) -> StreamJob:
    """Maintain the mean bed usage per zip code.

    The state holds a running mean and the earliest report for each hospital. A late report can change a
    hospital's zip code, so each micro-batch recomputes the zip code means from the hospital table.
    """
    hospital_table = open_table(reports.sparkSession, output_dir, "live_hospital_usage")
    zip_table = open_table(reports.sparkSession, output_dir, "live_zip_usage")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        upsert_stateful(hospital_table, batch_df, label)
        zip_table.replace(zip_usage(hospital_table.read()))

    hospital_usage = compute_hospital_usage(usable_reports(reports, min_beds))
    return StreamJob(
        write_batches(hospital_usage, hospital_table, process_batch),
        zip_table.read,
        stateful=True,
    )
