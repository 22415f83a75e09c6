"""Tests for timestamp, numeric and JSON functions. The malformed inputs are synthetic."""

import json
import random

from pyspark.sql.functions import col, concat_ws

from spotcast.functions import clock, numbers
from spotcast.functions.json_text import with_record_arrays
from spotcast.sources.tables import create_local_dataframe
from tests.support import parse_instant, collect_rows


def assert_expression_results(spark, schema, expression, cases):
    """Assert that the expression maps each input in ``cases`` to its expected value."""
    inputs = [case if isinstance(case, tuple) else (case,) for case in cases]
    results = collect_rows(
        create_local_dataframe(spark, inputs, schema).select(expression.alias("result"))
    )
    assert dict(zip(cases, [value for [value] in results], strict=True)) == cases


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {
        " 1.5 ": 1.5,
        "1e3": 1000.0,
        "1.25e+01": 12.5,
        "+.5": 0.5,
        "-5.": -5.0,
        "0": 0.0,
    }
    invalid = [
        "-",
        "",
        ".",
        "1,5",
        "NaN",
        "Infinity",
        "1d",
        "0x1p3",
        "1e999",
        "\t1",
        "1\n",
        "١",
    ]
    cases = valid | dict.fromkeys([*invalid, None])
    assert_expression_results(
        spark, "text string", numbers.parse_number(col("text")), cases
    )


def test_parse_offset_timestamp_requires_offset_and_valid_date(spark):
    valid = {
        "2024-10-27T03:00:00+03:00": parse_instant("2024-10-27 00:00"),
        "2024-10-27T03:00:00+02:00": parse_instant("2024-10-27 01:00"),
        "2024-02-29T23:59:59.1234567891Z": parse_instant("2024-02-29 23:59:59.123456"),
        "2024-01-01T00:00:00-05:30": parse_instant("2024-01-01 05:30"),
    }
    invalid = [
        "2024-01-01T00:00:00",
        "2024-01-01 00:00:00Z",
        "2023-02-29T00:00:00Z",
        "2024-01-01T24:00:00Z",
        "2024-01-01T23:59:60Z",
        "2024-01-01T00:00:00+25:00",
        "2024-01-01T00:00:00Z\n",
        "2024-1-1T00:00:00Z",
        "now",
        None,
    ]
    cases = valid | dict.fromkeys(invalid)
    assert_expression_results(
        spark, "text string", clock.parse_offset_timestamp(col("text")), cases
    )


def test_parse_utc_timestamp_accepts_only_one_format(spark):
    invalid = [
        "2025-09-30 22:15",
        "2025-09-30T22:15:00",
        "2025-13-01 00:00:00",
        "DateTime(UTC)",
    ]
    cases = {"2025-09-30 22:15:00": parse_instant("2025-09-30 22:15")} | dict.fromkeys(
        invalid
    )
    assert_expression_results(
        spark, "text string", clock.parse_utc_timestamp(col("text")), cases
    )


def test_timestamp_from_parts(spark):
    cases = {
        (2023, 1, 2, "4:00"): parse_instant("2023-01-02 04:00"),
        (2024, 2, 29, "23:59"): parse_instant("2024-02-29 23:59"),
        (2023, 2, 30, "04:00"): None,
        (2023, 1, 1, "24:00"): None,
        (2023, 1, 1, "4:0"): None,
        (0, 1, 1, "04:00"): None,
        (2023, None, 1, "04:00"): None,
    }
    expression = clock.timestamp_from_parts(*map(col, "ymdt"))
    assert_expression_results(spark, "y int, m int, d int, t string", expression, cases)


def test_truncate_to_hour_rounds_down(spark):
    cases = {
        parse_instant("2024-01-01 00:59:59.999999"): parse_instant("2024-01-01 00:00"),
        parse_instant("1969-12-31 23:59:59.5"): parse_instant("1969-12-31 23:00"),
    }
    assert_expression_results(
        spark, "ts timestamp", clock.truncate_to_hour("ts"), cases
    )


def test_format_local_timestamp_disambiguates_repeated_dst_hour(spark):
    cases = {
        parse_instant("2024-10-27 00:00"): "2024-10-27 03:00:00+03:00",
        parse_instant("2024-10-27 01:00"): "2024-10-27 03:00:00+02:00",
        parse_instant("2024-10-27 01:00:00.25"): "2024-10-27 03:00:00.250000+02:00",
    }
    assert_expression_results(
        spark,
        "ts timestamp",
        clock.format_local_timestamp("ts", " ", keep_fraction=True),
        cases,
    )


def test_run_bounds_count_elapsed_hours_from_local_midnight(spark):
    cases = {
        parse_instant("2024-03-31 14:30+03:00"): parse_instant(
            "2024-03-31 13:00+03:00"
        ),
        parse_instant("2024-10-27 00:00+03:00"): parse_instant(
            "2024-10-27 11:00+02:00"
        ),
        parse_instant("2024-01-23 23:59:59+02:00"): parse_instant(
            "2024-01-23 12:00+02:00"
        ),
    }
    assert_expression_results(
        spark, "as_of timestamp", clock.run_bound("outlook_start"), cases
    )


def test_calendar_fields_use_local_time(spark):
    fields = clock.calendar_fields("ts")
    names = [clock.day_name(fields["day_of_week"]), clock.month_name(fields["month"])]
    cases = {
        parse_instant("2025-08-31 20:00"): "23 6 8 1 Sunday August",
        parse_instant("2025-08-31 21:00"): "0 0 9 0 Monday September",
    }
    assert_expression_results(
        spark, "ts timestamp", concat_ws(" ", *fields.values(), *names), cases
    )


def test_percentages_round_exact_ties_to_even(spark):
    cases = {
        (1, 32): 3.12,
        (3, 32): 9.38,
        (1, 4000): 0.02,
        (3, 4000): 0.08,
        (7, 7): 100.0,
    }
    assert_expression_results(
        spark,
        "part bigint, whole bigint",
        numbers.percent(col("part"), col("whole")),
        cases,
    )


def test_format_two_decimals_omits_thousands_separator(spark):
    cases = {12345.678: "12345.68", 3.125: "3.12", -0.5: "-0.50", None: None}
    assert_expression_results(
        spark, "value double", numbers.format_two_decimals(col("value")), cases
    )


def test_rejects_malformed_json_and_nulls_invalid_records_individually(spark):
    invalid = [
        None,
        "",
        "null",
        "<html></html>",
        '[{"data": []}]',
        '{"data": [{"v": 1}, {"v": 2',
        '{"data": [{"v": 1}], "page": {"n"',
        '{"data": [{"v": 1}]',
        '{"data": [{"v": 1}]} trailing',
        '{"data": [{"v": 1}]}}',
        '{"data": [{"v": 1}]}{"data": []}',
        '{"data": [{"v": 1}]}, {"data": []}',
        '{"data": [{"v": 1}]}, "page": {}',
        '{"data": [{"v": NaN}]}',
        '{"data": [{"v": 1},]}',
        "{'data': []}",
        '{"data": [{"v": 1}]}],"x":[1',
        '{"data": [{"v": 1}]}],"sealed":true} junk',
        '{"data": [{"v": 1}]}],"content":[{},{"data": [{"v": 1}]}',
        '{"data": [{"v": 1}]},{"_seal":"0"}]} junk',
    ]
    valid = {
        ' {"x": {"data": 1},\n "data": [{"v": 1, "w": []}, {"v": null}, {}]} ': [
            1.0,
            None,
            None,
        ],
        '{"data": [{"v": "2"}, {"v": true}, {"v": {"v": 1}}, {"v": 3}]}': [
            None,
            None,
            None,
            3.0,
        ],
        '{"data": [7, null, "text", [{"v": 1}], {"v": 4}]}': [
            None,
            None,
            None,
            None,
            4.0,
        ],
        r'{"data": ["{\"v\": 1}", " \u007b\"v\": 2}", {"t" : "{", "v": 5}]}': [
            None,
            None,
            5.0,
        ],
        '{"_seal": [], "data": [{"v": 6}]}': [6.0],
        '{"data": []}': [],
        '{"data": {"v": 1}}': None,
        '{"data": null}': None,
        "{}": None,
    }
    bodies_df = create_local_dataframe(
        spark, [[body] for body in (*invalid, *valid)], "body string"
    )
    parsed_df = with_record_arrays(bodies_df, col("body"), ["data"], "v: double")
    assert collect_rows(parsed_df.select("body", "readable", "data.v")) == [
        *[(body, False, None) for body in invalid],
        *[(body, True, values) for body, values in valid.items()],
    ]


def test_fuzzed_json_parsing_matches_python_json(spark):
    def parse_with_stdlib(body):
        try:
            document = json.loads(body)
        except ValueError:
            return False, None
        if not isinstance(document, dict) or not isinstance(document.get("data"), list):
            return isinstance(document, dict), None
        values = [
            item.get("v") if isinstance(item, dict) else None
            for item in document["data"]
        ]
        return True, [
            value if type(value) in (int, float) else None for value in values
        ]

    valid_body = '{"data": [{"t": "a", "v": 1.5}, {"v": -20, "w": [1, {}]}, {"v": null}], "n": {"k": 3}}'
    rng = random.Random(1)
    bodies = {valid_body[:end] for end in range(len(valid_body) + 1)}
    while len(bodies) < 5000:
        body = valid_body
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(body))
            replacement = rng.choice(["", *'{}[]",:0.e- \\\n', "true", "[]", '"x"'])
            body = (
                body[:offset]
                + replacement
                + body[offset + rng.choice([0, 1, 1, 3, 9]) :]
            )
        bodies.add(body)

    bodies_df = create_local_dataframe(
        spark, [[body] for body in bodies], "body string"
    ).repartition(4)
    parsed_df = with_record_arrays(
        bodies_df, col("body"), ["data"], "t: string, v: double"
    )
    actual = collect_rows(parsed_df.select("body", "readable", "data.v"))
    assert [row for row in actual if row[1:] != parse_with_stdlib(row[0])] == []
