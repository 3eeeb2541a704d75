"""DuckDB reference SQL for the bed usage jobs."""

from dinelens.plans.common_sql import (
    BED_USAGE,
    MISSING_VALUES,
    bed_usage,
    parse_measure_sql,
    query,
)
from dinelens.sources.schemas import HOSPITAL_COLUMNS

_IS_HEADER = " and ".join(f"{name} = '{name}'" for name in HOSPITAL_COLUMNS)

ZIP_BED_USAGE = query(BED_USAGE, "from zip_usage")
TARGET_BED_USAGE = query(
    BED_USAGE, "from zip_usage semi join target_zips using (zip_code)"
)
HOSPITAL_BED_USAGE = query(BED_USAGE, "from hospitals")
WEEKLY_ZIP_BED_USAGE = query(BED_USAGE, "from weekly_usage")

VALIDATE_HOSPITAL_REPORTS = f"""
    select case when {_IS_HEADER} then 'header'
                when coalesce(hospital_pk, '') = '' then 'no_hospital'
                when (zip_code in {MISSING_VALUES} or total_beds in {MISSING_VALUES} or inpatient in {MISSING_VALUES})
                     is not false then 'missing_value'
                when {parse_measure_sql("total_beds")} is null or {parse_measure_sql("inpatient")} is null
                     then 'bad_number'
                when {parse_measure_sql("total_beds")} < 30 then 'too_small'
                else 'usable' end as verdict,
           count(*) as n_rows, count(distinct nullif(hospital_pk, '')) as hospitals
    from hospital_reports group by verdict"""

REPORTS_WITHOUT_HEADERS = (
    f"select * from hospital_reports where ({_IS_HEADER}) is not true"
)
REPORT_FIELDS = f"""select hospital_pk, collection_week, zip_code, total_beds, inpatient
    from ({REPORTS_WITHOUT_HEADERS})"""
FILLED_REPORTS = query(bed_usage(f"({REPORT_FIELDS})"), "from filled")
NUMERIC_REPORTS = query(BED_USAGE, "from measured")
LARGE_REPORTS = query(BED_USAGE, "select * exclude (ratio) from usable")
REPORT_RATIOS = query(BED_USAGE, "from usable")
HOSPITAL_MEANS = query(BED_USAGE, "select hospital_pk, bed_usage from hospitals")
HOSPITAL_ZIPS = query(BED_USAGE, "select hospital_pk, zip_code from hospitals")
