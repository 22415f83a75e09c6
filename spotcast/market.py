"""Electricity market constants: time zone, data feeds, measures and model features."""

MARKET_TIME_ZONE = "Europe/Helsinki"
HOME_ZONE = "FI"

# The nine hourly measures. Units: EUR/MWh for prices, m/s and °C for weather, MW for the grid.
PRICE = "price"
NUCLEAR = "nuclear_mw"
WIND = "wind_forecast_72h_mw"
CONSUMPTION = "consumption_forecast_72h_mw"
SOLAR = "solar_forecast_72h_mw"
WEATHER_MEASURES = ("wind_helsinki", "temp_helsinki", "wind_pori", "temp_pori")
GRID_MEASURES = (NUCLEAR, WIND, CONSUMPTION, SOLAR)
INPUT_MEASURES = (*WEATHER_MEASURES, *GRID_MEASURES)
MEASURES = (PRICE, *INPUT_MEASURES)

# Identifiers of the model's weather stations and grid feeds in the historical data files.
STATIONS = ("helsinki", "pori")
GRID_FEEDS = {
    "nuclear": NUCLEAR,
    "wind": WIND,
    "consumption": CONSUMPTION,
    "solar": SOLAR,
}

# Identifiers in the live feeds: grid dataset codes and (station, parameter) pairs.
GRID_DATASETS = {166: CONSUMPTION, 188: NUCLEAR, 245: WIND, 248: SOLAR}
WEATHER_SIGNALS = {
    "wind_helsinki": ("Helsinki", "Wind speed"),
    "temp_helsinki": ("Helsinki", "Air temperature"),
    "wind_pori": ("Pori", "Wind speed"),
    "temp_pori": ("Pori", "Air temperature"),
}

# The 19 model features, in training order.
CALENDAR_FEATURES = ("hour", "day_of_week", "month", "is_weekend")
FEATURES = (
    *INPUT_MEASURES,
    *CALENDAR_FEATURES,
    "price_lag_24",
    "price_lag_168",
    "total_cheap_supply",
    "residual_demand",
    "supply_demand_ratio",
    "wind_forecast_roll_6h",
    "consumption_forecast_roll_6h",
)

# Market drivers published alongside each price forecast: output name -> feature.
MARKET_DRIVERS = {
    "wind_forecast": WIND,
    "consumption_forecast": CONSUMPTION,
    "temp_helsinki": "temp_helsinki",
    "residual_demand": "residual_demand",
}

# Start dates of the validation and test periods, in local time.
VALIDATION_START = "2025-06-01"
TEST_START = "2025-09-01"

# Time bounds of a daily run, in elapsed hours from local midnight at the start of the run date.
RUN_BOUND_HOURS = {
    "day_start": 0,
    "price_start": -313,
    "grid_start": -192,
    "history_start": -168,
    "outlook_start": 12,
    "scoring_end": 71,
    "fetch_end": 95,
}

SEED = 42
