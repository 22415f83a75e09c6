"""Edge-case rows for every input table. All data, including malformed text, is synthetic."""

import json
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from spotcast.sources.tables import SCHEMAS
from tests.support import HOUR, parse_instant, write_input_tables

NAN, INF = float("nan"), float("inf")
ZONE = ' Å,"x" '
RUN, RUN_WITHOUT_PRICES, UNKNOWN_RUN = -1, -2, -3
DAY_START = parse_instant("2025-10-26 00:00+03:00")


def write_edge_case_tables(sample_dir: str, output_dir: Path) -> str:
    """Write the sample tables with edge-case rows added and return the output directory."""
    write_input_tables(
        output_dir,
        grid_readings=_grid_readings(),
        weather_observations=_weather_observations(),
        price_lines=_price_lines(),
        hourly_snapshots=_hourly_snapshots(),
        fetch_runs=[
            (RUN, ZONE, DAY_START),
            (RUN_WITHOUT_PRICES, ZONE, DAY_START + 3.5 * HOUR),
        ],
        grid_responses=_grid_responses(),
        weather_forecasts=_weather_forecasts(),
        price_quotes=_price_quotes(),
        forecast_documents=_forecast_documents(),
    )
    for name in SCHEMAS:
        edge_cases = pq.read_table(output_dir / f"{name}.parquet")
        sample = pq.read_table(f"{sample_dir}/{name}.parquet").cast(edge_cases.schema)
        pq.write_table(
            pa.concat_tables([edge_cases, sample]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _grid_readings():
    rows = [
        ("2025-01-01T00:00:00Z", "1e1"),
        ("2025-01-01T00:00:00Z", "1e1"),
        ("2025-01-01T05:59:59.999+05:30", " 40 "),
        ("2025-01-01T03:00:00Z", "Infinity"),
        ("2025-01-01T04:00:00", "5"),
        ("2025-10-25T21:00:00Z", "70"),
        (None, None),
    ]
    return [
        (ZONE, feed, ts, None, text)
        for feed in ("nuclear", "pori")
        for ts, text in rows
    ]


def _weather_observations():
    rows = [
        (2025, 1, 1, "0:00", "-", "-"),
        (2025, 1, 1, "01:00", "1", None),
        (2025, 1, 1, "01:30", "3", "-2"),
        (2025, 1, 1, "09:00", "3", "-2"),
        (2025, 2, 30, "01:00", "1", "1"),
        (10_000, 1, 1, "01:00", "1", "1"),
    ]
    return [
        (ZONE, station, *row)
        for station in ("helsinki", "pori", "price")
        for row in rows
    ]


def _price_lines():
    rows = [
        ("a.csv", ZONE, "2025-01-01 00:00:00", 3.0),
        ("b.csv", ZONE, "2025-01-01 00:00:00", -5.0),
        ("b.csv", ZONE, "2025-01-01 00:00:00", NAN),
        ("b.csv", ZONE, "2025-01-01 04:15:00", -INF),
        ("b.CSV", ZONE, "2025-01-01 09:00:00", 1.0),
        ("b.csv.bak", None, "never", 1.0),
        ("b.csv", "", "2025-01-01 00:00:00", 0.0),
        ("b.csv", "", "2025-01-01 00:00:00", -0.0),
    ]
    return [
        (-n, file, zone, ts, None, price)
        for n, (file, zone, ts, price) in enumerate(rows, 1)
    ]


def _hourly_snapshots():
    prices = {0: INF, 0.5: -4.0, 24: NAN, 24.5: None, 72: -4.0, 9000: -INF}
    rows = [
        (ZONE, DAY_START + n * HOUR, price, *[NAN] * 8) for n, price in prices.items()
    ]
    return [*rows, ("", DAY_START, *[None] * 9)]


def _grid_responses():
    def make_body(values):
        values_by_ts = {
            (DAY_START + n * HOUR).isoformat(): value for n, value in values.items()
        }
        records = [
            {"startTime": ts, "value": value} for ts, value in values_by_ts.items()
        ]
        return json.dumps({"data": [7, {"startTime": "soon", "value": 1}, *records]})

    responses = [
        (188, 200, make_body({-400: 4000, -398: None})),
        (245, 399, make_body({0: 10, 0.25: "20", 3: 30.5})),
        (245, 200, make_body({0: 40})),
        (166, 200, make_body({200: 5})),
        (248, 400, make_body({0: 1})),
        (248, 200, make_body({0: 1}) + "}"),
        (248, 200, make_body({})),
        (242, 200, make_body({-900: 1})),
    ]
    return [(-n, RUN, *response) for n, response in enumerate(responses, 1)]


def _weather_forecasts():
    def make_wind_forecast(speed):
        return {
            station: {"Wind speed": {"value": speed}}
            for station in ("Helsinki", "pori")
        }

    steps = [
        (-300, None),
        (-200, make_wind_forecast(2.0)),
        (0, make_wind_forecast(8.0)),
        (0, make_wind_forecast(4.0)),
        (0, make_wind_forecast(NAN)),
        (0.5, make_wind_forecast(6.0)),
        (1, {"Helsinki": None, "Pori": {"Air temperature": None}}),
        (150, make_wind_forecast(20.0)),
    ]
    return [
        (-n, RUN, DAY_START + hours * HOUR, step)
        for n, (hours, step) in enumerate(steps, 1)
    ]


def _price_quotes():
    first = DAY_START - 313 * HOUR
    last = DAY_START + 95 * HOUR
    epsilon = timedelta(microseconds=1)
    return [
        (RUN, first - epsilon, 1.0),
        (RUN, first + HOUR, NAN),
        (RUN, DAY_START, 0.0),
        (RUN, last, 7.0),
        (RUN, last + epsilon, 100.0),
        (RUN_WITHOUT_PRICES, last + epsilon, 3.0),
        (UNKNOWN_RUN, DAY_START, 5.0),
    ]


def _forecast_documents():
    def make_entry(time, actual, predicted):
        return {
            "timestamp": f"2025-10-26T{time}",
            "real_price": actual,
            "pred_price": predicted,
        }

    history = [
        make_entry("03:00:00+02:00", -10, 5) | {"wind_forecast": 1},
        make_entry("03:00:00", 1, 1),
        None,
        make_entry("03:00:00+03:00", -10, "5"),
        make_entry("11:00:00+02:00", 99, 99),
    ]
    forecast = [
        make_entry("09:00:00Z", 30, 20),
        make_entry("11:00:00+02:00", None, 12345.6),
    ]
    bodies = [
        json.dumps({"forecast": forecast, "history": history}, indent=2),
        json.dumps({"history": history[:1], "forecast": "none"}),
        json.dumps({"history": history[1:3], "forecast": forecast}),
        json.dumps({"history": history, "forecast": forecast}) + "]",
    ]
    return [
        (-n, ZONE, parse_instant("2025-10-26 09:00"), body)
        for n, body in enumerate(bodies, 1)
    ]
