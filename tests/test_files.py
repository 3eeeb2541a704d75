"""Test raw file readers, malformed line handling and the CLI. All input lines are synthetic."""

import csv
import json

import pytest

from dinelens import Settings, cli
from dinelens.functions.records import parse_csv_fields
from dinelens.plans import reports_sql
from dinelens.sources.deliveries import parse_review_lines
from dinelens.sources.files import read_lexicon, read_lines
from dinelens.sources.inputs import read_input
from dinelens.sources.schemas import JSON_KEYS, TABLES
from dinelens.sources.tables import Table
from tests import awkward
from tests.helpers import (
    LINES_SCHEMA,
    assert_tables_equal,
    make_df,
    run_sql,
    collect_tuples,
    write_tables,
)

VALID_JSON_PREFIX = (
    '{"review_id": "r", "user_id": "u", "business_id": "b", "date": "", "stars": 4'
)


def test_invalid_lines_have_rejection_reasons(spark):
    expected_reasons = {
        VALID_JSON_PREFIX + "}": None,
        VALID_JSON_PREFIX + ', "text": {"a": 1, "a": 2}, "_seal": 5}': None,
        VALID_JSON_PREFIX + "e999}": "missing or mistyped stars",
        VALID_JSON_PREFIX + ', "date": 20220801}': "missing or mistyped date",
        VALID_JSON_PREFIX + "}]": "not one JSON object",
        VALID_JSON_PREFIX + '}, {"_seal": "0"}]': "not one JSON object",
        VALID_JSON_PREFIX + ', "tags": [1': "not one JSON object",
        VALID_JSON_PREFIX + ",}": "not one JSON object",
        VALID_JSON_PREFIX[:-1] + "NaN}": "not one JSON object",
        VALID_JSON_PREFIX.replace('"', "'") + "}": "not one JSON object",
        " ": "blank line",
    }
    lines = make_df(
        spark,
        [(i, "file", line) for i, line in enumerate(expected_reasons)],
        LINES_SCHEMA,
    )
    assert (
        dict(collect_tuples(parse_review_lines(lines), "raw_line", "reason"))
        == expected_reasons
    )


def test_csv_quoting(spark):
    expected_fields = {
        'a,"b,""c""", d ,,': ["a", 'b,"c"', " d ", "", ""],
        'a"b, "c",""""': ['a"b', ' "c"', '"'],
        "": [""],
        '"open,a': None,
        '"a"b,c': None,
        '"a"",b': None,
        '"' + 'x""' * 50_000 + '"' + ",y" * 50_000: ['x"' * 50_000] + ["y"] * 50_000,
    }
    lines = make_df(spark, zip(expected_fields), "line string")
    assert (
        dict(
            collect_tuples(
                lines.select("line", parse_csv_fields("line").alias("fields"))
            )
        )
        == expected_fields
    )


def test_line_ids_preserve_order_across_splits_and_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "200")
    lines = ["" if i % 3 else f"line {i}" for i in range(600)]
    (tmp_path / "b.txt").write_text("".join(f"{line}\n" for line in lines[250:]))
    (tmp_path / "a.txt").write_text("".join(f"{line}\r\n" for line in lines[:250]))
    lines_by_id = dict(
        collect_tuples(read_lines(session, str(tmp_path)), "line_id", "raw_line")
    )
    assert [lines_by_id[line_id] for line_id in sorted(lines_by_id)] == lines


def test_lexicon_is_read_without_header(spark, tmp_path):
    (tmp_path / "terms.csv").write_text('food*,3\n"salt, pepper"\n')
    actual = sorted(collect_tuples(read_lexicon(spark, str(tmp_path))))
    assert [term for _, term in actual] == ["food*", "salt, pepper"]


def test_malformed_reviews_file_raises(spark, tmp_path):
    (tmp_path / "reviews.json").write_text(VALID_JSON_PREFIX)
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_input(spark, "reviews", str(tmp_path)).collect()


def test_invalid_settings_are_rejected():
    with pytest.raises(ValueError, match="neighbors"):
        Settings(neighbors=0)


def write_raw_files(folder, tables):
    """Write each table in its raw source format and return the matching ``--input`` arguments."""
    for name, rows in tables.items():
        (folder / name).mkdir(parents=True)
        if name.endswith("_lines"):
            for _, file_name, line in sorted(rows):
                with open(folder / name / file_name, "a", encoding="utf-8") as file:
                    print(line, file=file)
            continue
        with open(
            folder / name / "rows.txt", "w", newline="", encoding="utf-8"
        ) as file:
            if name in ("reviews", "businesses"):
                keys = [JSON_KEYS.get(column, column) for column in TABLES[name]]
                file.writelines(f"{json.dumps(dict(zip(keys, row)))}\n" for row in rows)
            elif name == "lexicon":
                csv.writer(file).writerows([term] for _, term in sorted(rows))
            else:
                csv.writer(file).writerows(rows)
    return [f"--input={name}={folder / name}" for name in tables]


@pytest.mark.parametrize("job", ["recommender_report", "community_health_report"])
def test_cli_runs_reports_on_raw_files(spark, tmp_path, capsys, job):
    tables = awkward.tables()
    cli.main(
        [
            job,
            "--output",
            str(tmp_path / "out"),
            *write_raw_files(tmp_path / "raw", tables),
        ]
    )

    expected = run_sql(
        write_tables(tmp_path / "tables", **tables), getattr(reports_sql, job.upper())
    )
    assert_tables_equal(
        Table(spark, f"{tmp_path}/out/{job}").read().toArrow(), expected
    )
    assert Table(spark, f"{tmp_path}/out/rejected_review_lines").read().count() > 10
    assert "section" in capsys.readouterr().out
