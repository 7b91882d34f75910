"""CSV feed definitions and their required columns."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column

from wattloom.functions.parsing import (
    parse_date,
    parse_decimal,
    parse_hour,
    parse_integer,
)
from wattloom.functions.values import column
from wattloom.schemas import HOUR_COLUMNS, SUBSTATION, TIME, to_ddl

PARSERS: dict[str, Callable[[Column], Column]] = {
    "string": column,
    "bigint": parse_integer,
    "double": parse_decimal,
    "date": parse_date,
    "timestamp_ntz": parse_hour,
}


@dataclass(frozen=True)
class Field:
    """A mapping from a CSV header name to a table column name and SQL type."""

    header: str
    name: str
    sql_type: str


@dataclass(frozen=True)
class Feed:
    """A CSV feed definition. In the first `n_verbatim` fields, null markers such as `NA` are kept as literal text."""

    name: str
    fields: tuple[Field, ...]
    n_verbatim: int = 0

    @property
    def headers(self) -> list[str]:
        """The column names that must appear exactly once in a file's header."""
        return [field.header for field in self.fields]

    @property
    def schema(self) -> str:
        """The schema of the feed's table, as a DDL string."""
        return to_ddl(
            {
                "file_id": "bigint",
                **{field.name: field.sql_type for field in self.fields},
            }
        )


def _make_feed(name: str, *fields: tuple[str, str, str]) -> Feed:
    return Feed(name, tuple(Field(*field) for field in fields))


_HOUR_FIELD = (TIME, TIME, "timestamp_ntz")
_UNIT_FIELD = ("unit_id", "unit_id", "bigint")
_NODE_FIELD = ("ResourceNode", "resource_node", "string")
_SUBSTATION_FIELD = ("Substation", SUBSTATION, "string")
_ZONE_FIELD = ("zone_id", "zone_id", "string")

FEEDS = {
    feed.name: feed
    for feed in (
        _make_feed(
            "actuals_wide",
            ("dispatch_date", "dispatch_date", "date"),
            ("settlement_point", "settlement_point", "string"),
            *((str(hour), name, "double") for hour, name in enumerate(HOUR_COLUMNS)),
        ),
        _make_feed(
            "actuals",
            ("dispatch_date", TIME, "timestamp_ntz"),
            ("settlement_point", "bid_mapping", "string"),
            ("actual", "actual", "double"),
        ),
        _make_feed(
            "metadata",
            _UNIT_FIELD,
            _NODE_FIELD,
            _SUBSTATION_FIELD,
            ("BidMapping", "bid_mapping", "string"),
            _ZONE_FIELD,
            ("capacity", "capacity", "double"),
            ("fuel_type", "fuel_type", "string"),
        ),
        _make_feed(
            "voltages", _HOUR_FIELD, _SUBSTATION_FIELD, ("voltage", "voltage", "double")
        ),
        _make_feed("node_lmps", _HOUR_FIELD, _NODE_FIELD, ("lmp", "lmp", "double")),
        _make_feed(
            "renew_forecast",
            _HOUR_FIELD,
            _UNIT_FIELD,
            ("renew_forecast", "renew_forecast", "double"),
        ),
        _make_feed(
            "zonal_demand",
            _HOUR_FIELD,
            _ZONE_FIELD,
            ("zonal_demand", "zonal_demand", "double"),
        ),
        _make_feed(
            "zonal_lmps", _HOUR_FIELD, _ZONE_FIELD, ("zonal_lmp", "zonal_lmp", "double")
        ),
    )
}


def get_feed(name: str) -> Feed:
    """Look up a feed by name, or raise a `ValueError` listing the known feeds."""
    if name not in FEEDS:
        raise ValueError(f"unknown feed {name}; the feeds are {', '.join(FEEDS)}")
    return FEEDS[name]
