from dinelens.plans.screens import zip_match_audit
from tests.helpers import collect_tuples, write_tables


def test_suggests_only_corrections_that_match_another_known_zip(spark, tmp_path):
    expected = dict.fromkeys(
        ["00123", "", "23", "999", "00123\n", "\t00123", "0123-4567", "١٢٣"]
    )
    expected |= dict.fromkeys(["123", "0123", " 00123 ", " 123", "00123-4567"], "00123")
    input_dir = write_tables(
        tmp_path,
        businesses=[
            ("b", None, None, None, zip_code) for zip_code in [*expected, None]
        ],
    )
    assert (
        dict(
            collect_tuples(zip_match_audit(spark, input_dir), "zip_code", "likely_zip")
        )
        == expected
    )
