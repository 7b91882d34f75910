"""Hourly power-market analytics and substation forecasting on Apache Spark."""

import sys

from pyspark import cloudpickle

from wattloom.session import build_session
from wattloom.sources.tables import MarketTables

__all__ = ["MarketTables", "build_session"]

# Pickle the helpers used in Spark tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
