"""Tests for which fields are retained when parsing the raw history."""

from spotcast.sources.raw_rows import parse_history
from spotcast.sources.tables import read_history
from tests.support import parse_instant, write_input_tables


def test_only_invalid_rows_retain_raw_fields(spark, tmp_path):
    # The malformed timestamp is synthetic.
    readings = [
        ("FI", "wind", ts, None, "1") for ts in ("2025-01-01T00:00:00Z", "noon")
    ]
    parsed_df = parse_history(
        read_history(spark, write_input_tables(tmp_path, grid_readings=readings))
    )
    actual = dict(parsed_df.select("fault", "raw.start_time").collect())
    assert actual == {None: None, "bad_time": "noon"}
