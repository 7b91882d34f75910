"""Tests for stuck voltage sensor detection, especially runs that span midnight."""

from tests.support import row_multiset, hour
from wattloom.reports import voltage


def test_runs_merge_across_midnight_but_not_across_gaps(table):
    stuck_voltages = {
        h: 1.0
        for h in (
            *range(21, 51),
            *range(52, 58),
            *range(69, 72),
            *range(73, 76),
            *range(93, 99),
        )
    }
    rows = [
        (hour(h), "s", stuck_voltages.get(h, 100.0 + h))
        for h in range(120)
        if h not in (51, 72)
    ]
    expected = [
        ("S", hour(start), hour(end), end - start + 1, 1)
        for start, end in [(21, 50), (52, 57), (93, 98)]
    ]
    assert row_multiset(
        voltage.find_stuck_runs(table("voltages", rows))
    ) == row_multiset(expected)


def test_healthy_sensor_is_reduced_to_two_rows_per_day_before_sort(table):
    voltages_df = table("voltages", [(hour(h), "S", 100.0 + h) for h in range(72)])
    assert voltage._runs_within_days(voltages_df, 6).count() == 6
