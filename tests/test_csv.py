"""Tests for CSV reading and parsing. Input lines are synthetic, and many deliberately malformed."""

import gzip

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from pulsemart.sources.csv_lines import parse_lines, read_lines
from tests.support import create_df, collect_sorted_rows, settings


def parse_and_collect(spark, lines: list[str]) -> list[tuple]:
    lines_df = create_df(
        spark, enumerate(lines, start=2), "line_no long, line_text string"
    )
    parsed_df = parse_lines(
        lines_df, StructType.fromDDL("id long, name string, x double"), "id"
    )
    return [
        row[1:]
        for row in collect_sorted_rows(
            parsed_df, "line_no", "status", "id", "name", "x"
        )
    ]


def test_parses_valid_lines(spark):
    expected = {
        "1,a,2.5": (1, "a", 2.5),
        '"-007"," a, ""b"" ","-3"': (-7, ' a, "b" ', -3.0),
        "0" * 30 + "9223372036854775807,null,.5": (2**63 - 1, "null", 0.5),
        "-9223372036854775808,\\,5.": (-(2**63), "\\", 5.0),
        '2,"",""': (2, None, None),
        "3,,": (3, None, None),
        "4,  ,1": (4, "  ", 1.0),
        '5,"' + '""x' * 50_000 + '",1': (5, '"x' * 50_000, 1.0),
    }
    assert parse_and_collect(spark, list(expected)) == [
        ("good", *fields) for fields in expected.values()
    ]


def test_flags_malformed_lines(spark):
    lines = [
        "1,a",
        "1,a,2,",
        "1;a;2",
        ",a,2",
        '"",a,2',
        '1,"a,2',
        '1,"a"b,2',
        '1,a"b,2',
        "\t",
    ]
    lines += [
        f"{bad},a,2"
        for bad in ("1.0", "+1", " 1", "id", "９", "9223372036854775808", "-")
    ]
    lines += [
        f"1,a,{bad}"
        for bad in ("1e3", "NaN", "Infinity", "2d", "82kg", '"1,68"', ".", "2 ")
    ]
    assert parse_and_collect(spark, lines) == [("malformed", None, None, None)] * len(
        lines
    )


def test_blank_lines_are_skipped(spark):
    assert [status for status, *_ in parse_and_collect(spark, ["", "   "])] == [
        "skipped"
    ] * 2


@given(st.lists(st.text('",\\ #\ta;é🏋', min_size=1), min_size=50, max_size=50))
def test_string_fields_round_trip(spark, texts):
    quoted_fields = ['"' + text.replace('"', '""') + '"' for text in texts]
    unquoted_fields = [text for text in texts if not set(text) & set('",')]
    lines = [f"1,{field},2" for field in quoted_fields + unquoted_fields]
    assert [
        name for _, _, name, _ in parse_and_collect(spark, lines)
    ] == texts + unquoted_fields


def test_line_numbers_are_contiguous_across_file_splits(spark, tmp_path):
    large_file_lines = [f"line {i}" if i % 7 else "" for i in range(3000)]
    (tmp_path / "a.csv").write_text("\r\n".join(large_file_lines) + "\r\n", newline="")
    (tmp_path / "b.csv").write_text("only")
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(b"x\ny\n"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines = collect_sorted_rows(
            read_lines(spark, str(tmp_path)), "line_id", "line_no", "line_text"
        )
    expected = [*enumerate(large_file_lines, start=1), (1, "only"), (1, "x"), (2, "y")]
    assert lines == [(line_id, *line) for line_id, line in enumerate(expected, start=1)]
