"""Column names and schemas of the market tables, and validation of required input columns."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

TIME = "ts_hour_floor"
DAY = "market_day"
SUBSTATION = "substation"
STUDY = "study_id"
TARGET = "target"
TOTAL = "actuals_substation_total"
RENEW_TOTAL = "renew_forecast_substation_total"

SUBSTATION_HOUR = [TIME, SUBSTATION]
FEATURES = ("voltage", "lmp", "zonal_demand", "zonal_lmp", RENEW_TOTAL)
HOUR_COLUMNS = tuple(f"h{hour}" for hour in range(24))

TABLE_SCHEMAS = {
    "actuals": {
        TIME: "timestamp_ntz",
        "bid_mapping": "string",
        "actual": "double",
        "meter_id": "bigint",
        "received_at": "timestamp_ntz",
    },
    "actuals_wide": {
        "dispatch_date": "string",
        "settlement_point": "string",
        **dict.fromkeys(HOUR_COLUMNS, "double"),
    },
    "unit_metadata": {
        "unit_id": "bigint",
        "resource_node": "string",
        SUBSTATION: "string",
        "bid_mapping": "string",
        "zone_id": "string",
        "capacity": "double",
        "fuel_type": "string",
    },
    "renew_forecast": {
        TIME: "timestamp_ntz",
        "unit_id": "bigint",
        "renew_forecast": "double",
        "issued_at": "timestamp_ntz",
    },
    "voltages": {TIME: "timestamp_ntz", SUBSTATION: "string", "voltage": "double"},
    "node_lmps": {TIME: "timestamp_ntz", "resource_node": "string", "lmp": "double"},
    "lmps": {TIME: "timestamp_ntz", "lmp": "double"},
    "zonal_demand": {
        TIME: "timestamp_ntz",
        "zone_id": "string",
        "zonal_demand": "double",
    },
    "zonal_lmps": {TIME: "timestamp_ntz", "zone_id": "string", "zonal_lmp": "double"},
    "studies": {
        STUDY: "bigint",
        SUBSTATION: "string",
        "start_date": "timestamp_ntz",
        "cutoff_date": "timestamp_ntz",
        "end_date": "timestamp_ntz",
        "zero_band": "double",
    },
    "exclude_periods": {
        SUBSTATION: "string",
        "period_start": "timestamp_ntz",
        "period_end": "timestamp_ntz",
    },
    "feed_files": {
        "file_id": "bigint",
        "feed": "string",
        "delivered_at": "timestamp_ntz",
        "csv_text": "string",
    },
    "monitored_hours": {
        TIME: "timestamp_ntz",
        STUDY: "bigint",
        **dict.fromkeys((TARGET, *FEATURES), "double"),
    },
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    df: DataFrame, columns: Iterable[str], input_name: str
) -> DataFrame:
    """Return `df`, or raise `MissingColumnsError` listing every missing column. Extra columns are allowed."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise MissingColumnsError(
            f"required columns are absent from {input_name}: {', '.join(missing)}"
        )
    return df


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to SQL types into a DDL schema string."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in column_types.items())
