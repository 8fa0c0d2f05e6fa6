"""A courier-settlement warehouse on Spark that loads feeds into staging, a star schema and a monthly ledger."""

import sys

from pyspark import cloudpickle

from tallyroute.runtime import build_session
from tallyroute.warehouse.layers import Warehouse

__all__ = ["Warehouse", "build_session"]

# Pickle this package by value so executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
