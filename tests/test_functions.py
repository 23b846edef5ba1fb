from datetime import datetime
from decimal import Decimal

import pytest

from scanledger.functions import names, numbers, paths, tags, times


@pytest.fixture
def check(spark):
    """Return a helper that checks a column function against `(*inputs, expected)` test cases."""

    def assert_cases(column_func, input_types, cases):
        schema = ", ".join(
            f"c{index} {dtype}" for index, dtype in enumerate(input_types.split())
        )
        input_df = spark.createDataFrame([case[:-1] for case in cases], schema)
        assert [
            tuple(row)
            for row in input_df.select("*", column_func(*input_df.columns)).collect()
        ] == cases

    return assert_cases


def test_parse_integer_accepts_only_32_bit_ascii_integers(check):
    valid = [(" +07 ", 7), ("-2147483648", -(2**31))]
    invalid = [
        (text, None)
        for text in ("2147483648", "1.0", "1_23", "5\n", "\t5", "٣", "+", "", None)
    ]
    check(tags.parse_integer, "string", valid + invalid)


def test_parse_double_accepts_only_finite_decimal_numbers(check):
    invalid = [
        (text, None)
        for text in ("0,5", "NaN", "Infinity", "1e999", "1d", "0x10", "100\\135", "")
    ]
    check(
        tags.parse_double,
        "string",
        [("5e-1", 0.5), (" -2.25 ", -2.25), ("3", 3.0), *invalid],
    )


def test_parse_hex_requires_complete_digit_pairs(check):
    check(
        tags.parse_hex,
        "string",
        [
            ("00fF", b"\0\xff"),
            ("ab" * 50_000, b"\xab" * 50_000),
            ("abc", None),
            ("", None),
        ],
    )


def test_get_tag_value_distinguishes_missing_from_empty(check):
    cases = [({"A": ""}, ""), ({"B": "x"}, None), (None, None)]
    check(lambda column: tags.get_tag_value(column, "A"), "map<string,string>", cases)
    with pytest.raises(ValueError, match="decimal"):
        tags.get_tag_value("tags", "A", "decimal")


def test_combine_date_time(check):
    cases = [
        ("20240131", "101530", datetime(2024, 1, 31, 10, 15, 30)),
        ("20240131", "101530.5", datetime(2024, 1, 31, 10, 15, 30, 500_000)),
        ("20240131", "10", datetime(2024, 1, 31, 10)),
        ("20240310", "0230", datetime(2024, 3, 10, 2, 30)),
        ("20240131", "", datetime(2024, 1, 31)),
        ("20240131", None, datetime(2024, 1, 31)),
        ("20240131", "101560", None),
        ("20240131", "240000", None),
        ("20240131", "1015.5", None),
        ("20240230", None, None),
        ("00000101", None, None),
        (None, "101530", None),
    ]
    check(tags.combine_date_time, "string string", cases)


def test_percent_complete_rounds_half_up_exactly(check):
    cases = [
        (23, 160, Decimal("14.38")),
        (19_999, 20_000, Decimal("100.00")),
        (2**62, 2**63 - 1, Decimal("50.00")),
        (0, 0, None),
    ]
    check(numbers.percent_complete, "long long", cases)


def test_time_arithmetic_ignores_daylight_saving(check):
    dst_gap_ts = datetime(2024, 3, 10, 2, 30, 15, 250_000)
    check(
        times.start_of_minute,
        "timestamp_ntz",
        [(dst_gap_ts, datetime(2024, 3, 10, 2, 30))],
    )
    check(
        times.start_of_hour, "timestamp_ntz", [(dst_gap_ts, datetime(2024, 3, 10, 2))]
    )
    check(
        times.epoch_micros,
        "timestamp_ntz",
        [(datetime(1969, 12, 31, 23, 59, 59, 999_999), -1)],
    )
    check(
        times.seconds_between,
        "timestamp_ntz timestamp_ntz",
        [(datetime(2024, 3, 10), dst_gap_ts, Decimal("9015.25"))],
    )
    check(
        names.snapshot_name,
        "timestamp_ntz",
        [(dst_gap_ts, "dicom_inventory_2024-03-10_02-30-15.csv"), (None, None)],
    )


def test_is_plain_path_rejects_unsafe_paths(check):
    safe = ["a", "a/.b/c..", "a/.../ ", "x" * 255 + "/" + "y" * 255, "a\n/b"]
    unsafe = ["", "/a", "a/", "a//b", "./a", "a/..", "a\0", "a/" + "x" * 256, "é" * 128]
    check(
        paths.is_plain_path, "string", [(path, path in safe) for path in safe + unsafe]
    )


def test_extracts_parent_and_ancestor_directories(check):
    check(paths.folder_of, "string", [("a/b/é.dcm", "a/b"), ("top", "")])
    check(paths.with_ancestors, "string", [("a/b", ["", "a", "a/b"]), ("", [""])])


def test_download_paths(check):
    cases = [
        ("P", "Head CT", "1.2", "P/Head CT/1.2.dcm"),
        ("P", None, "1.2", "P/Unknown_Series/1.2.dcm"),
        ("P", "", "1.2", "P/1.2.dcm"),
        (None, "Head CT", "1.2", None),
    ]
    check(paths.ingest_path, "string string string", cases)


@pytest.mark.parametrize(
    "rule, endings",
    [
        (paths.layout_path_tail, ["8.9", "2.3", "5.6", "123"]),
        (paths.layout_path_strip, ["7.8.9", "", "", "123"]),
    ],
)
def test_layout_paths(check, rule, endings):
    uids = ["1.2.3.4.5.6.7.8.9", "1.2.3", "1.2.3.4.5.6", "123"]
    cases = [
        ("P 1", " Head CT", uid, "x.dcm", f"P 1/_Head_CT___{suffix}/x.dcm")
        for uid, suffix in zip(uids, endings)
    ]
    check(rule, "string string string string", cases)


def test_archive_names_round_trip(check):
    check(
        names.archive_name, "string long", [("0042-A", 7, "0042-A__seriesCount7.zip")]
    )
    check(
        names.archive_source_dir,
        "string",
        [("0042-A__seriesCount7__seriesCount.zip", "0042-A")],
    )
    invalid = [
        "__seriesCount7.zip",
        "A__seriesCount.zip",
        "A__seriesCount7.ZIP",
        "A__seriesCount7.zip\n",
        "A7.zip",
    ]
    check(
        names.archive_series_count,
        "string",
        [("A__seriesCount007.zip", 7), *[(name, None) for name in invalid]],
    )
