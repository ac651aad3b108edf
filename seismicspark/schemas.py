"""DDL schema strings for the feed, the raw table and the warehouse models."""

# Feed event properties and their types, in the raw table's column order.
FEED_PROPERTIES = {
    "mag": "double",
    "place": "string",
    "time": "bigint",
    "updated": "bigint",
    "tz": "double",
    "url": "string",
    "detail": "string",
    "felt": "double",
    "cdi": "double",
    "mmi": "double",
    "alert": "string",
    "status": "string",
    "tsunami": "int",
    "sig": "int",
    "net": "string",
    "code": "string",
    "ids": "string",
    "sources": "string",
    "types": "string",
    "nst": "double",
    "dmin": "double",
    "rms": "double",
    "gap": "double",
    "magType": "string",
    "type": "string",
    "title": "string",
}

PROPERTY_COLUMNS = [name.lower() for name in FEED_PROPERTIES]
RAW_COLUMNS = ["id", *PROPERTY_COLUMNS, "coordinates", "inserted_at"]

_NESTED_PROPERTIES = ", ".join(
    f"{name} {sql_type}" for name, sql_type in FEED_PROPERTIES.items()
)
_FLAT_PROPERTIES = _NESTED_PROPERTIES.lower()

FEATURE = f"id string, properties struct<{_NESTED_PROPERTIES}>, geometry struct<coordinates array<double>>"

# Only the fields needed to validate and select a feature. The parser skips the rest, which is much faster.
MINIMAL_FEATURE = (
    "id string, properties struct<mag double, time bigint, updated bigint>"
)

RAW_EVENTS = (
    f"id string, {_FLAT_PROPERTIES}, coordinates string, inserted_at timestamp_ntz"
)

RESPONSES = "response_id bigint, fetched_at timestamp_ntz, request_url string, http_status int, body string"

DELIVERIES = f"delivery_id bigint, received_at timestamp_ntz, {FEATURE}"

SITES = "site_id bigint, project_id bigint, site_name string, latitude double, longitude double"

SITE_DESIGNS = "site_id bigint, soil_class string, design_life_years int"

FEED_SNAPSHOTS = (
    f"request_url string, response_id bigint, id string, {_FLAT_PROPERTIES}, "
    "longitude double, latitude double, depth double"
)

STAGED_EVENTS = (
    "id string, title string, mag double, place string, event_time timestamp_ntz, "
    "updated_time timestamp_ntz, tsunami int, sig int, net string, code string, magtype string, "
    "type string, status string, longitude double, latitude double, depth double, inserted_at timestamp_ntz"
)

LOCATIONS = "location_id string, latitude double, longitude double, depth double"

SOURCES = "source_id string, net string, code string"

CALENDAR = (
    "date_day date, prior_date_day date, next_date_day date, prior_year_date_day date, "
    "prior_year_same_weekday date, day_of_week int, day_of_week_iso int, day_name string, "
    "day_name_short string, day_of_month int, day_of_year int, week_start_date date, week_end_date date, "
    "iso_week_start_date date, iso_week_end_date date, iso_week_of_year int, iso_year int, "
    "month_of_year int, month_name string, month_name_short string, month_start_date date, "
    "month_end_date date, quarter_of_year int, quarter_start_date date, quarter_end_date date, "
    "year_number int, year_start_date date, year_end_date date"
)

EVENT_FACTS = (
    "id string, title string, magnitude double, significance int, tsunami_caused int, risk_index double, "
    "location_id string, source_id string, event_time timestamp_ntz"
)

DAILY_STATS = (
    "event_date date, latitude double, longitude double, depth double, event_count bigint, "
    "avg_magnitude double, max_magnitude double, min_magnitude double, total_significance bigint, "
    "tsunami_events bigint, daily_location_rank bigint, activity_score double"
)
