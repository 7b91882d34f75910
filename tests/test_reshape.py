"""Tests for unpivoting daily rows into hourly series, and for the CSV job that publishes them."""

import csv
from datetime import date, datetime, time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.odd_market import WIDE_HEADER, make_wide_csv
from tests.support import row_multiset, hour, make_unit, without_nan
from wattloom.jobs.preprocess import UnreadableRowError, publish_hourly_series
from wattloom.operators import reshape, rollup
from wattloom.schemas import MissingColumnsError
from wattloom.sources.wide_csv import append_wide, read_series

CELLS = st.lists(st.none() | st.floats(allow_infinity=False), min_size=24, max_size=24)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(st.dates(date(1900, 1, 1)), st.booleans(), CELLS), max_size=4)
)
def test_unpivot_emits_one_row_per_cell_at_wall_clock_hour(table, days):
    wide_rows = [
        (f"{day.month}/{day.day}/{day.year}" if us_format else str(day), "P", *cells)
        for day, us_format, cells in days
    ]
    series_df = reshape.unpivot_hours(
        reshape.parse_dates_and_drop_invalid(table("actuals_wide", wide_rows))
    )
    assert row_multiset(series_df) == row_multiset(
        (datetime.combine(day, time(h)), "P", without_nan(cell))
        for day, _, cells in days
        for h, cell in enumerate(cells)
    )


def test_settlement_points_can_join_on_resource_node(table):
    metadata_df = table(
        "unit_metadata",
        [make_unit(1, "N1", "S1", "B1"), make_unit(2, "B1", "S2", "B2")],
    )
    daily_df = reshape.parse_dates_and_drop_invalid(
        table("actuals_wide", [("2024-03-10", "N1", None, *[2.0] * 23)])
    )
    expected = [
        (hour(24), "S1", 0, 0),
        *((hour(24 + h), "S1", 2, 1) for h in range(1, 24)),
    ]
    assert row_multiset(
        rollup.settled_totals(daily_df, metadata_df, match_on="resource_node")
    ) == row_multiset(expected)


def test_special_characters_in_point_names_round_trip_through_csv(
    spark, table, tmp_path
):
    points = [
        '"',
        '""',
        "\\",
        '\\"',
        "#",
        " ",
        "\t",
        "null",
        "a,b",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "Sør ⚡",
    ]
    wide_path = str(tmp_path / "wide")
    series_path = str(tmp_path / "series")
    append_wide(
        table(
            "actuals_wide", [("2024-03-10", point, *[1e-7] * 24) for point in points]
        ),
        wide_path,
    )
    publish_hourly_series(spark, wide_path, [series_path], multi_line=True)
    published_df = read_series(spark, series_path, multi_line=True).drop(
        "dispatch_date"
    )
    assert row_multiset(published_df) == {(point, 1e-7): 24 for point in points}


def _read_published_rows(folder) -> list[list[str]]:
    rows = []
    for part_file in sorted(folder.glob("part-*.csv")):
        header, *lines = csv.reader(part_file.read_text().splitlines())
        assert header == ["dispatch_date", "settlement_point", "actual"]
        rows += lines
    return rows


def test_series_is_published_to_both_outputs_in_time_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        make_wide_csv(("", "A", "1"), ("3/10/2024", " A", "N/A"), ("TOTAL", "A", "9"))
    )
    reordered_header = ",".join(["remark", *reversed(WIDE_HEADER.split(","))])
    (tmp_path / "b.csv").write_text(
        f"{reordered_header}\nok,{','.join(map(str, range(123, 99, -1)))},B,2024-03-09\n"
    )
    output_dirs = [tmp_path / "x", tmp_path / "y"]
    publish_hourly_series(spark, str(tmp_path / "b.csv"), [str(output_dirs[0])])
    publish_hourly_series(spark, str(tmp_path / "*.csv"), list(map(str, output_dirs)))

    expected = [[str(hour(h)), "B", f"{100 + h}.0"] for h in range(24)]
    expected += [[str(hour(24 + h)), " A", ""] for h in range(24)] + [
        ["", "A", "1.0"]
    ] * 24
    assert (
        _read_published_rows(output_dirs[0])
        == _read_published_rows(output_dirs[1])
        == expected
    )
    assert (hour(26), " A", None) in row_multiset(
        read_series(spark, str(output_dirs[1]))
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "x_quarantine")).select(
        "line", "reason"
    )
    assert row_multiset(quarantined_df) == row_multiset(
        [("TOTAL,A" + ",9" * 24, "unreadable value in column dispatch_date")]
    )


@pytest.mark.parametrize(
    ("text", "error"),
    [
        (make_wide_csv(("2024-02-30", "A", "1")), UnreadableRowError),
        (make_wide_csv(("2024-02-29", "A", "--")), UnreadableRowError),
        (make_wide_csv(("2024-02-29", "A", "12d")), UnreadableRowError),
        (f"{WIDE_HEADER}\n2024-02-29,A,1,2", UnreadableRowError),
        (make_wide_csv(("2024-02-29", "A", "1")) + ",1,1", UnreadableRowError),
        (WIDE_HEADER.removesuffix(",23"), MissingColumnsError),
    ],
    ids=["date", "number", "suffix", "short", "long", "column"],
)
def test_strict_mode_fails_before_writing_output(spark, tmp_path, text, error):
    (tmp_path / "a.csv").write_text(text)
    with pytest.raises(error):
        publish_hourly_series(
            spark, str(tmp_path / "a.csv"), [str(tmp_path / "x")], strict=True
        )
    assert not (tmp_path / "x").exists()


def test_rejects_output_folder_containing_input(spark, tmp_path):
    (tmp_path / "a.csv").write_text(make_wide_csv(("2024-02-29", "A", "1")))
    with pytest.raises(ValueError, match="would replace the input"):
        publish_hourly_series(spark, str(tmp_path / "a.csv"), [tmp_path.as_uri()])
    assert (tmp_path / "a.csv").exists()
