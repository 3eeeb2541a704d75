"""Schema definitions for all inputs."""

HOSPITAL_COLUMNS = (
    "hospital_pk",
    "collection_week",
    "state_code",
    "license_no",
    "hospital_name",
    "street",
    "city",
    "zip_code",
    "hospital_kind",
    "county_code",
    "is_metro",
    "total_beds",
    "adult_beds",
    "adult_ward_beds",
    "inpatient",
    "icu_beds",
    "icu_beds_used",
)

# Zero-based positions of the hospital CSV fields used by the jobs.
HOSPITAL_POSITIONS = {
    "hospital_pk": 0,
    "collection_week": 1,
    "zip_code": 7,
    "total_beds": 11,
    "inpatient": 14,
}

# Maps column names to raw JSON keys where the two differ.
JSON_KEYS = {"review_date": "date", "business_name": "name", "state_code": "state"}

_LINE_SCHEMA = {"line_id": "bigint", "file_name": "string", "raw_line": "string"}

TABLES = {
    "reviews": {
        "review_id": "string",
        "user_id": "string",
        "business_id": "string",
        "stars": "double",
        "review_date": "string",
        "text": "string",
    },
    "businesses": dict.fromkeys(
        ("business_id", "business_name", "city", "state_code", "postal_code"), "string"
    ),
    "hospital_reports": dict.fromkeys(HOSPITAL_COLUMNS, "string"),
    "review_lines": _LINE_SCHEMA,
    "business_lines": _LINE_SCHEMA,
    "hospital_lines": _LINE_SCHEMA,
    "pair_requests": {
        "request_id": "bigint",
        "kind": "string",
        "first_id": "string",
        "second_id": "string",
    },
    "lexicon": {"line_id": "bigint", "term": "string"},
    "target_users": {"user_id": "string"},
    "target_zips": {"zip_code": "string"},
}


def to_ddl(columns: dict[str, str]) -> str:
    """Convert a ``{column name: data type}`` mapping to a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
