"""Shared SQL fragments for the DuckDB queries, which represent time as naive UTC timestamps."""

from collections.abc import Iterable

from spotcast.market import MARKET_TIME_ZONE

HOUR = "INTERVAL 1 HOUR"


def each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in the template and join the results."""
    return separator.join(template.format(name) for name in names)


def utc(ts: str) -> str:
    """Convert a timestamp to naive UTC, regardless of the session time zone."""
    return f"make_timestamp(epoch_us({ts}))"


def to_local_time(ts: str) -> str:
    """Convert a naive UTC timestamp to the market's local time."""
    return f"timezone('{MARKET_TIME_ZONE}', timezone('UTC', {ts}))"


def format_local_time(ts: str, separator: str = "T") -> str:
    """Format a timestamp as local time with its UTC offset."""
    offset = f"printf('%+03d:00', date_diff('hour', {ts}, {to_local_time(ts)}))"
    return f"strftime({to_local_time(ts)}, '%Y-%m-%d{separator}%H:%M:%S') || {offset}"


def after_midnight(hours: int) -> str:
    """Add ``hours`` elapsed hours to the local midnight that starts the day of ``as_of``."""
    midnight = (
        f"timezone('{MARKET_TIME_ZONE}', {to_local_time('as_of')}::DATE::TIMESTAMP)"
    )
    return f"({utc(midnight)} + to_hours({hours}))"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def parse_decimal(text: str) -> str:
    """Parse a decimal string as a finite double, or null if invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = finite_or_null(f"TRY_CAST(trim({text}) AS DOUBLE)")
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {value} END"


def parse_offset_timestamp(text: str) -> str:
    """Parse an ISO 8601 string with an offset or ``Z`` as a UTC timestamp, or null if invalid."""
    pattern = (
        r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)"
    )
    utc_ts = utc(f"TRY_CAST({text} AS TIMESTAMPTZ)")
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {utc_ts} END"


def json_array(text: str, field: str) -> str:
    """Extract the elements of a JSON array field, or null if the JSON is malformed."""
    return f"json_extract(CASE WHEN json_valid({text}) THEN {text} END, '$.{field}[*]')"


def json_number(record: str, field: str) -> str:
    """Extract a field as a double, or null if it is not a finite JSON number."""
    value = finite_or_null(
        f"TRY_CAST(json_extract_string({record}, '$.{field}') AS DOUBLE)"
    )
    field_type = f"json_type({record}, '$.{field}')"
    return f"CASE WHEN {field_type} IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN {value} END"


def hourly_spine(table: str, keys: str) -> str:
    """Generate one row per hour from each series' first ``ts`` to its last."""
    hours = f"unnest(generate_series(min(ts), max(ts), {HOUR}))"
    return f"(SELECT {keys}, {hours} AS ts FROM {table} GROUP BY {keys})"


def interpolated(
    query: str,
    key: str,
    columns: Iterable[str],
    max_gap: int | None = None,
    leading: bool = True,
) -> str:
    """Select ``key``, ``ts`` and ``columns``, linearly interpolating nulls by row position."""
    neighbours = """
        last_value({0} IGNORE NULLS) OVER earlier AS a_{0},
        max(CASE WHEN {0} IS NOT NULL THEN i END) OVER earlier AS p_{0},
        last_value({0} IGNORE NULLS) OVER later AS b_{0},
        min(CASE WHEN {0} IS NOT NULL THEN i END) OVER later AS n_{0}"""
    within_max_gap = (
        "true" if max_gap is None else f"n_{{0}} - p_{{0}} - 1 <= {max_gap}"
    )
    linear_fill = "a_{0} + (b_{0} - a_{0}) * (i - p_{0}) / (n_{0} - p_{0})"
    leading_fill = "b_{0}" if leading else "NULL"
    filled = f"coalesce({{0}}, CASE WHEN {within_max_gap} THEN {linear_fill} END, a_{{0}}, {leading_fill}) AS {{0}}"
    return f"""
    SELECT {key}, ts, {each(filled, columns)}
    FROM (
        SELECT *, {each(neighbours, columns)}
        FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY ts) AS i FROM ({query}))
        WINDOW earlier AS (PARTITION BY {key} ORDER BY ts),
               later AS (PARTITION BY {key} ORDER BY ts DESC)
    )"""


def with_features(query: str, key: str, nuclear_lag: int) -> str:
    """Lag ``nuclear_mw`` by ``nuclear_lag`` rows and add the eleven derived features."""
    rolling_mean = (
        "CASE WHEN count({0}) OVER six = 6 THEN list_avg(list({0}) OVER six) END"
    )
    return f"""
    SELECT *,
        hour({to_local_time("ts")})::INT AS hour,
        (isodow({to_local_time("ts")}) - 1)::INT AS day_of_week,
        month({to_local_time("ts")})::INT AS month,
        (isodow({to_local_time("ts")}) > 5)::INT AS is_weekend,
        lag(price, 24) OVER series AS price_lag_24,
        lag(price, 168) OVER series AS price_lag_168,
        nuclear_mw + wind_forecast_72h_mw + solar_forecast_72h_mw AS total_cheap_supply,
        consumption_forecast_72h_mw - total_cheap_supply AS residual_demand,
        total_cheap_supply / nullif(consumption_forecast_72h_mw + 1, 0) AS supply_demand_ratio,
        {rolling_mean.format("wind_forecast_72h_mw")} AS wind_forecast_roll_6h,
        {rolling_mean.format("consumption_forecast_72h_mw")} AS consumption_forecast_roll_6h
    FROM (
        SELECT * REPLACE (
            lag(nuclear_mw, {nuclear_lag}) OVER (PARTITION BY {key} ORDER BY ts) AS nuclear_mw
        )
        FROM ({query})
    )
    WINDOW series AS (PARTITION BY {key} ORDER BY ts),
           six AS (PARTITION BY {key} ORDER BY ts ROWS 5 PRECEDING)"""


def training_rows(query: str) -> str:
    """Build training features from hourly series and drop rows containing nulls."""
    return f"SELECT * FROM ({with_features(query, 'zone', 72)}) WHERE COLUMNS(*) IS NOT NULL"


SPLIT = """CASE WHEN ts < TIMESTAMP '2025-05-31 21:00:00' THEN 'train'
    WHEN ts < TIMESTAMP '2025-08-31 21:00:00' THEN 'val' ELSE 'test' END"""

RUNS = f"(SELECT run_id, zone, {utc('as_of')} AS as_of FROM fetch_runs)"
