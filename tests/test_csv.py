"""Test multiline CSV parsing against Python's ``csv`` module. All input files are synthetic."""

import csv
import gzip
import io
import random

import pytest

from dinelens import Settings
from dinelens.outputs import open_table
from dinelens.plans import deliveries, deliveries_sql
from dinelens.sources.csv_records import read_csv_records
from dinelens.sources.files import read_csv, read_csv_with_header
from dinelens.sources.inputs import read_input
from dinelens.sources.schemas import HOSPITAL_COLUMNS
from tests.helpers import (
    assert_rows_equal,
    assert_tables_equal,
    run_sql,
    collect_tuples,
    write_tables,
)
from tests.test_skew import session_with_config


@pytest.fixture(scope="module")
def small_splits(spark):
    return session_with_config(
        spark,
        files_maxPartitionBytes=250,
        files_openCostInBytes=1,
        files_maxPartitionNum=8,
        execution_arrow_maxRecordsPerBatch=17,
        adaptive_coalescePartitions_enabled=False,
    )


def reference_parse_csv(text):
    return [record for record in csv.reader(io.StringIO(text, newline="")) if record]


def noise(seed, line_endings):
    """Generate random CSV-like text whose quote frequency depends on the seed."""
    tokens = [
        '"',
        *["a", "é😀", ",", ",", " ", "\\", *line_endings] * (1 + seed % 3 * 4),
    ]
    return "".join(random.Random(seed).choices(tokens, k=1500)) + "\n"


def write_files(folder, **texts):
    for name, text in texts.items():
        (folder / f"{name}.csv").write_bytes(text.encode())
    return str(folder)


def test_records_match_csv_module_across_splits(small_splits, tmp_path):
    texts = {f"noise{seed}": noise(seed, ["\n", "\r\n", "\r"]) for seed in range(9)}
    texts["long"] = 'a,"' + "looks,like,a,record\n\n" * 200 + '",b\nc\n'
    texts["unclosed"] = 'a\n"b' + ",c\n" * 300
    texts["quotes"] = '"\n' * 501
    actual = collect_tuples(
        read_csv_records(small_splits, write_files(tmp_path, **texts)).orderBy(
            "position"
        )
    )
    for name, text in texts.items():
        assert [
            row[4] for row in actual if row[0].endswith(f"/{name}.csv")
        ] == reference_parse_csv(text), name


def test_single_file_with_quoted_newlines_is_read_in_parallel(small_splits, tmp_path):
    rows = [
        (str(i), f'{i} "Main" St,\nFloor {i}\r\n' * (i % 4 + 1), "30")
        for i in range(300)
    ]
    with open(tmp_path / "beds.csv", "w", newline="") as file:
        csv.writer(file).writerows(rows)
    df = read_csv(small_splits, str(tmp_path / "beds.csv"))
    assert_rows_equal(collect_tuples(df), rows)
    assert len({name.split("/part-")[1][:5] for name in df.inputFiles()}) >= 8


def test_reads_ragged_compressed_and_empty_files_without_data_loss(spark, tmp_path):
    assert (
        collect_tuples(
            read_csv_with_header(spark, write_files(tmp_path, empty="", blank="\n\r\n"))
        )
        == []
    )
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b'4,"x\ny"\n'))
    df = read_csv(spark, write_files(tmp_path, ragged='﻿1\n2,,"two\nlines"\n3,""'))
    assert_rows_equal(
        collect_tuples(df),
        [
            ("1", None, None),
            ("2", None, "two\nlines"),
            ("3", None, None),
            ("4", "x\ny", None),
        ],
    )


def test_columns_are_mapped_by_per_file_header(small_splits, tmp_path):
    second_csv = (
        "\n" * 600 + 'BEDS,"re\nmark",id,,id\n' + '40,"a\nb",2,c,d,nameless\n' * 50
    )
    df = read_csv_with_header(
        small_splits,
        write_files(tmp_path, a="id,beds,a.b\n1,30,x\n", b=second_csv, c="extra\n"),
    )
    assert df.columns == ["id", "beds", "a.b", "re\nmark", "_c3", "id_4", "extra"]
    assert_rows_equal(
        collect_tuples(df),
        [
            ("1", "30", "x", *[None] * 4),
            *[("2", "40", None, "a\nb", "c", "d", None)] * 50,
        ],
    )


def test_reports_are_aligned_by_name_and_rejected_if_required_column_is_missing(
    spark, tmp_path
):
    header = list(HOSPITAL_COLUMNS)
    values = list(map(str, range(len(HOSPITAL_COLUMNS))))
    ordered_csv, reversed_csv = (
        f"{','.join(header[::step])}\n{','.join(values[::step])}\n" for step in (1, -1)
    )
    folder = write_files(tmp_path, a=ordered_csv, b=reversed_csv * 2)
    assert (
        collect_tuples(read_input(spark, "hospital_reports", folder))
        == [tuple(values)] * 3
    )
    with pytest.raises(ValueError, match="c.csv lacks.*total_beds"):
        read_input(
            spark,
            "hospital_reports",
            write_files(tmp_path, c=ordered_csv.replace("total_beds", "beds")),
        )


def test_requests_with_reordered_columns_are_rejected(spark, tmp_path):
    folder = write_files(
        tmp_path, a='request_id,kind,first_id,second_id\n1,user,"a\nb",c\n'
    )
    assert collect_tuples(read_input(spark, "pair_requests", folder)) == [
        (1, "user", "a\nb", "c")
    ]
    write_files(tmp_path, b="request_id,first_id,kind,second_id\n2,a,user,c\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_input(spark, "pair_requests", folder).collect()


def test_ingestion_reassembles_multiline_records_and_is_idempotent(
    small_splits, tmp_path
):
    files = {f"noise{seed}": noise(seed, ["\n"]).split("\n")[:-1] for seed in range(3)}
    files["known"] = [
        "",
        "id,note",
        '1,"a',
        "",
        'id,note"',
        '"id",note',
        "2,x\ry\nz",
        '3,"b"c',
        "4",
        '5,"open',
        "",
    ]
    lines = [
        (10 * i + n, name, line)
        for n, name in enumerate(files)
        for i, line in enumerate(files[name])
    ]
    folder = write_tables(tmp_path, hospital_lines=lines[::-1])
    settings = Settings(output_dir=f"{tmp_path}/out")
    for _ in range(2):
        result = deliveries.ingest_multiline_csv(
            small_splits, folder, settings
        ).toArrow()

    assert_tables_equal(result, run_sql(folder, deliveries_sql.INGEST_MULTILINE_CSV))
    actual = sorted(collect_tuples(result))
    assert [(row[0], *row[2:]) for row in actual if row[1] == "known"] == [
        (23, 3, ["1", "a\n\nid,note"], True),
        (63, 1, ["2", "x\ry\nz"], True),
        (73, 1, ["3", "bc"], False),
        (83, 1, ["4"], False),
        (93, 2, ["5", "open\n\n"], False),
    ]
    header, *records = reference_parse_csv(noise(0, ["\n"]))
    assert [row[3] for row in actual if row[1] == "noise0"] == [
        record for record in records if record != header
    ]
    quarantine = open_table(
        small_splits, settings.output_dir, "rejected_hospital_records"
    ).read()
    reasons = collect_tuples(
        quarantine.where("file_name = 'known'"), "line_id", "reason"
    )
    assert sorted(reasons) == [
        (73, "broken quoting"),
        (83, "1 fields instead of 2"),
        (93, "broken quoting"),
    ]


def test_unclosed_quote_over_size_limit_fails_before_record_assembly(
    small_splits, tmp_path
):
    unclosed_record = '7,"never closed\n' + "8,plain\n" * 200
    write_files(
        tmp_path, sound='1,"two\nlines"\n' * 300, stray="6,fine\n" + unclosed_record
    )
    with pytest.raises(
        ValueError, match=f"stray.csv has {len(unclosed_record)} bytes.*never closed"
    ):
        read_csv_records(
            small_splits, str(tmp_path), max_record_bytes=len(unclosed_record) - 1
        )
    assert (
        read_csv_records(
            small_splits, str(tmp_path), max_record_bytes=len(unclosed_record)
        ).count()
        == 302
    )
