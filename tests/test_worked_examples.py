"""Test queries on a small synthetic dataset against hand-computed results."""

import json
from datetime import date

import pytest

from spotcast.plans import audits, backtests, exploration, live_frames, prices, reports
from tests.support import HOUR, parse_instant, write_input_tables, precompute_results

DAY_START = parse_instant("2025-10-20 00:00+03:00")
SPRING_DST_DAY_START = parse_instant("2025-03-30 00:00+02:00")
NAN = float("nan")


def hour(offset):
    """Return the timestamp ``offset`` hours after local midnight on the run date."""
    return DAY_START + offset * HOUR


def spring_dst_hour(offset):
    """Return the timestamp ``offset`` elapsed hours into the spring DST transition day."""
    return SPRING_DST_DAY_START + offset * HOUR


def make_grid_response_body(*records):
    """Build a JSON grid response body from (hour offset, value) pairs."""
    data = [{"startTime": hour(n).isoformat(), "value": value} for n, value in records]
    return json.dumps({"data": data})


def make_weather_step(seq, offset, value):
    """Build a ``weather_forecasts`` row for run 1."""
    return (seq, 1, hour(offset), {"Pori": {"Wind speed": {"value": value}}})


def make_price_line(zone, offset, price, filename="a.csv"):
    """Build a ``price_lines`` row."""
    return (0, filename, zone, f"{hour(offset):%F %T}", None, price)


def make_observation_line(zone, station, offset, raw_value):
    """Build a ``weather_observations`` row using ``raw_value`` for both wind and temperature."""
    ts = hour(offset)
    return (
        zone,
        station,
        ts.year,
        ts.month,
        ts.day,
        f"{ts:%H:%M}",
        raw_value,
        raw_value,
    )


def make_document(document_id, publish_offset, history, forecast):
    """Build a document row from (hour offset, actual price, prediction[, extra fields]) tuples."""

    def make_entry(offset, real_price, pred_price, extra_fields=()):
        values = {
            "real_price": real_price,
            "pred_price": pred_price,
            **dict(extra_fields),
        }
        return {"timestamp": spring_dst_hour(offset).isoformat(), **values}

    body = {
        "history": [make_entry(*e) for e in history],
        "forecast": [make_entry(*e) for e in forecast],
    }
    return (document_id, "FI", spring_dst_hour(publish_offset), json.dumps(body))


# Zone SE has 170 complete hours of history, up to hour 1; FI has a few incomplete hours.
COMPLETE_HOUR_OFFSETS = range(-168, 2)
TABLES = {
    "fetch_runs": [(1, "FI", hour(1.5)), (2, "NO", hour(1)), (3, "SE", hour(0))],
    "grid_responses": [
        (1, 1, 188, 200, make_grid_response_body((-1, 100), (-0.5, 300))),
        (2, 1, 245, 200, make_grid_response_body((1, 10), (3, None))),
        (3, 1, 166, 200, make_grid_response_body((1, 439))),
        (4, 1, 248, 200, make_grid_response_body((1, 10))),
        (5, 1, 248, 500, make_grid_response_body((1, 999))),
        (6, 1, 242, 200, make_grid_response_body((9, 1))),
        (7, 3, 188, 200, make_grid_response_body((1, 7))),
    ],
    "weather_forecasts": [
        *[
            make_weather_step(1, -1, NAN),
            make_weather_step(3, 0, 99.0),
            make_weather_step(2, 0, 2.0),
        ],
        *[make_weather_step(4, 2, 6.0), make_weather_step(5, 3, None)],
    ],
    "price_quotes": [
        *[(1, hour(-314), 9.0), (1, hour(-170), 10.0), (1, hour(-169.5), 20.0)],
        *[
            (1, hour(-168), NAN),
            (2, hour(95.25), 1.0),
            (3, hour(0), 1.0),
            (9, hour(0), 1.0),
        ],
    ],
    "price_lines": [
        *[
            make_price_line("FI", -170, NAN),
            make_price_line("FI", -168, -10.0),
            make_price_line("FI", -168, 10.0),
        ],
        *[make_price_line("FI", -160, 1.0, "a.csv.bak"), make_price_line("fi", 0, 0.0)],
        *[make_price_line("fi", 24, 48.0), make_price_line("fi", 25, None)],
        *[make_price_line("SE", n, 5.0) for n in COMPLETE_HOUR_OFFSETS],
    ],
    "grid_readings": [
        *[
            ("FI", "nuclear", hour(n).isoformat(), None, raw_value)
            for n, raw_value in [
                (-5, "40"),
                (0, "-"),
                (1, "99"),
                (2, "50"),
                (71, "10"),
                (72, "0"),
            ]
        ],
        ("FI", "nuclear", "2025-10-20T00:00:00", None, "1"),
        *[
            ("SE", feed, hour(n).isoformat(), None, "4")
            for feed in ("nuclear", "wind", "consumption", "solar")
            for n in COMPLETE_HOUR_OFFSETS
        ],
    ],
    "weather_observations": [
        *[
            make_observation_line("FI", "pori", 0.5, "-"),
            make_observation_line("FI", "pori", 2, "1"),
        ],
        make_observation_line("FI", "helsinki", 0, "1"),
        *[
            make_observation_line("SE", station, n, "3")
            for station in ("helsinki", "pori")
            for n in COMPLETE_HOUR_OFFSETS
        ],
    ],
    "hourly_snapshots": [
        *[
            ("A", hour(n), price, *[None] * 8)
            for n, price in [(22, -4.0), (23, None), (24, -2.0)]
        ],
        *[("A", hour(48), -2.0, *[None] * 8), ("B", hour(0), NAN, *[None] * 8)],
        *[
            ("C", hour(n), *values, *[None] * 6)
            for n, values in enumerate(
                [(1.0, 5.0, 7.0), (2.0, 3.0, 7.0), (9.0, NAN, 8.0)]
            )
        ],
    ],
    "forecast_documents": [
        make_document(
            1,
            10,
            [(2, 12345.6, 10), (11, 20, 10), (12, 30, 10)],
            [(12, None, 50, {"wind_forecast": 700}), (24, None, 80)],
        ),
        make_document(2, 33, [(24, 60, 1)], [(40, None, None)]),
        make_document(3, 60, [], [(70, 1, 1)]),
    ],
}
QUERIES = [
    *(live_frames.flatten_grid_responses, live_frames.flatten_weather_forecasts),
    *(live_frames.price_history_window, live_frames.build_inference_frame),
    *(live_frames.serving_features, live_frames.fetch_health),
    *(backtests.train_serve_skew, backtests.nuclear_persistence_backtest),
    *(
        prices.single_zone_prices,
        prices.combine_price_sources,
        prices.persistence_error_from_files,
    ),
    *(audits.feed_coverage, audits.stage_row_counts),
    *(exploration.peak_price_day, exploration.pairwise_measure_correlations),
    *(reports.price_outlook, reports.driver_view, reports.raw_data_view),
    *(reports.forecast_error_by_lead, reports.dashboard_at_viewing_time),
]


@pytest.fixture(scope="module")
def rows(spark, tmp_path_factory):
    """Return a function that gets a query's sorted rows, matching and stripping an optional prefix."""
    input_dir = write_input_tables(tmp_path_factory.mktemp("worked"), **TABLES)
    results = precompute_results(QUERIES, lambda query: query(spark, input_dir))

    def get_query_rows(query, *prefix):
        table = results[query].result()
        table = table.sort_by([(name, "ascending") for name in table.column_names])
        sorted_rows = [tuple(row.values()) for row in table.to_pylist()]
        return [
            row[len(prefix) :] for row in sorted_rows if row[: len(prefix)] == prefix
        ]

    return get_query_rows


def test_flatten_grid_covers_each_feed_range_and_forward_fills_only_nuclear(rows):
    assert rows(live_frames.flatten_grid_responses, 1) == [
        (hour(-1), 200, None, None, None),
        (hour(1), 200, 10, 439, 10),
        (hour(2), 200, None, None, None),
        (hour(3), 200, None, None, None),
    ]


def test_weather_keeps_first_values_and_fills_all_but_leading_gaps(rows):
    wind_speeds = zip(range(-1, 4), [None, 2, 4, 6, 6], strict=True)
    expected = [(hour(n), None, None, wind, None) for n, wind in wind_speeds]
    assert rows(live_frames.flatten_weather_forecasts, 1) == expected


def test_price_history_keeps_in_window_quotes_and_null_hours(rows):
    assert rows(live_frames.price_history_window) == [
        *[
            (1, "FI", hour(-170), 15),
            (1, "FI", hour(-169), None),
            (1, "FI", hour(-168), None),
        ],
        (3, "SE", hour(0), 1),
    ]


def test_inference_frame_extends_planned_hours_with_price_history(rows):
    values_by_ts = {
        row[0]: row[1:] for row in rows(live_frames.build_inference_frame, 1, "FI")
    }
    assert list(values_by_ts) == [hour(n) for n in range(-170, 96)]
    assert values_by_ts[hour(-170)] == (15, *[None] * 8)
    assert values_by_ts[hour(1)] == (None, None, None, 4, None, 200, 10, 439, 10)
    assert values_by_ts[hour(95)] == (*[None] * 5, 200, None, None, None)
    assert not rows(live_frames.build_inference_frame, 2)


def test_serving_features_use_unshifted_nuclear_and_keep_nulls(rows):
    features_by_ts = {
        row[0]: row[10:] for row in rows(live_frames.serving_features, 1, "FI")
    }
    assert features_by_ts[hour(1)] == (
        1,
        0,
        10,
        0,
        None,
        None,
        220,
        219,
        0.5,
        None,
        None,
    )
    assert features_by_ts[hour(-2)] == (22, 6, 10, 1, None, 15, *[None] * 5)
    assert features_by_ts[hour(-146)][4:6] == (15, None)


def test_fetch_health_counts_feeds_and_marks_run_without_prices_as_failed(rows):
    assert rows(live_frames.fetch_health)[:2] == [
        (1, "FI", 4, 1, 1, 3, hour(-168), hour(95), 263, "degraded"),
        (2, "NO", 0, 0, 0, 0, None, hour(95), None, "failed"),
    ]


def test_train_serve_skew_compares_only_hours_with_serving_values(rows):
    skew = {row[0]: row[1:] for row in rows(backtests.train_serve_skew, "SE")}
    assert (len(skew), len(rows(backtests.train_serve_skew))) == (19, 19)
    assert skew["nuclear_mw"] == (1, 1, 7, 4, 3)
    assert skew["hour"] == (2, 0, 0.5, 0.5, 0)
    assert skew["wind_pori"] == (0, 2, None, None, None)


def test_nuclear_persistence_uses_last_completed_hour(rows):
    assert rows(backtests.nuclear_persistence_backtest) == [
        (1, "FI", hour(-5), 40, 2, 20),
        (2, "NO", None, None, 0, None),
        (3, "SE", hour(-1), 4, 2, 0),
    ]


def test_single_zone_prices_match_zone_exactly_and_ignore_backup_files(rows):
    assert rows(prices.single_zone_prices) == [
        (hour(-170), "2025-10-12T22:00:00+03:00", None, None),
        (hour(-169), "2025-10-12T23:00:00+03:00", None, None),
        (hour(-168), "2025-10-13T00:00:00+03:00", 0, 0),
    ]


def test_live_prices_only_fill_gaps_in_file_prices(rows):
    expected = [(hour(-314), 9, "live"), (hour(-170), 15, "live")]
    expected += [(hour(-169), None, "none"), (hour(-168), 0, "files")]
    assert rows(prices.combine_price_sources, "FI") == expected


def test_persistence_error_uses_gap_filled_prices(rows):
    expected = [("SE", "test", 146, 0), ("fi", "test", 2, 47)]
    assert rows(prices.persistence_error_from_files) == expected


def test_feed_coverage_counts_valid_rows_and_non_null_hours(rows):
    assert rows(audits.feed_coverage, "grid", "FI") == [
        ("nuclear", 6, hour(-5), hour(72), 78, 5)
    ]
    assert rows(audits.feed_coverage, "weather", "FI", "pori") == [
        (2, hour(0.5), hour(2), 3, 1)
    ]
    assert rows(audits.feed_coverage, "price", "FI") == [
        ("price", 3, hour(-170), hour(-168), 3, 1)
    ]


def test_row_counts_are_zero_for_empty_stages(rows):
    assert rows(audits.stage_row_counts) == [
        ("FI", 3, 1, 2, 1, 78, 0, 0, 0),
        ("SE", *[170] * 7, 2),
        ("fi", 26, *[0] * 7),
    ]


def test_peak_price_day_breaks_ties_by_earliest_date_and_allows_negative_prices(rows):
    assert rows(exploration.peak_price_day) == [
        ("A", date(2025, 10, 21), -2, 1),
        ("C", date(2025, 10, 20), 4, 3),
    ]


def test_correlations_use_pairwise_complete_observations(rows):
    actual = {
        row[:2]: row[2:] for row in rows(exploration.pairwise_measure_correlations, "C")
    }
    assert len(actual) == 81
    assert (
        actual["price", "wind_helsinki"] == actual["wind_helsinki", "price"] == (2, -1)
    )
    assert actual["price", "temp_helsinki"] == (
        3,
        pytest.approx(5 / (38 * 2 / 3) ** 0.5),
    )
    assert actual["wind_helsinki", "temp_helsinki"] == (2, None)
    assert (actual["price", "price"], actual["wind_pori", "wind_pori"]) == (
        (3, 1),
        (0, None),
    )


def test_price_outlook_starts_twelve_elapsed_hours_after_midnight(rows):
    assert rows(reports.price_outlook, 1, "FI") == [
        (spring_dst_hour(12), None, 5),
        (spring_dst_hour(24), None, 8),
    ]
    assert not rows(reports.price_outlook, 3)


def test_driver_view_returns_four_drivers_per_forecast_entry(rows):
    assert rows(reports.driver_view, 1, "FI", 1, spring_dst_hour(12)) == [
        *[("consumption_forecast", None, 5), ("residual_demand", None, 5)],
        *[("temp_helsinki", None, 5), ("wind_forecast", 700, 5)],
    ]
    assert len(rows(reports.driver_view)) == 12


def test_raw_data_view_numbers_rows_latest_first_and_formats_local_times(rows):
    assert rows(reports.raw_data_view, 1) == [
        (spring_dst_hour(2), 4, "2025-03-30 02:00:00+02:00", "1234.56", "1.00"),
        (spring_dst_hour(11), 3, "2025-03-30 12:00:00+03:00", "2.00", "1.00"),
        (spring_dst_hour(12), 2, "2025-03-30 13:00:00+03:00", None, "5.00"),
        (spring_dst_hour(24), 1, "2025-03-31 01:00:00+03:00", None, "8.00"),
    ]


def test_forecast_error_uses_actuals_from_later_documents(rows):
    assert rows(reports.forecast_error_by_lead, "FI") == [
        (0, 1, 0, None, None),
        (1, 1, 1, 2, -2),
    ]


def test_dashboard_uses_viewing_time_cutoff_without_fallback_to_older_documents(rows):
    assert rows(reports.dashboard_at_viewing_time, "FI") == [
        (
            spring_dst_hour(17),
            1,
            True,
            2,
            3,
            2,
            pytest.approx(618.28),
            2,
            "12:00",
            1234.56,
            "02:00",
        ),
        (spring_dst_hour(32), 1, True, 0, 3, 0, *[None] * 5),
        (spring_dst_hour(41), 2, True, 1, 1, 1, 6, 6, "01:00", 6, "01:00"),
        (spring_dst_hour(56), 2, True, 0, 1, 0, *[None] * 5),
        *[(spring_dst_hour(n), 3, False, *[None] * 8) for n in (65, 80, 89, 104, 113)],
    ]
