"""Spark jobs for chat community leaderboards, digests and table maintenance."""

import sys

from pyspark import cloudpickle

from tallyhall.settings import FloodCheck, Settings
from tallyhall.sources.warehouse import Warehouse

__all__ = ["FloodCheck", "Settings", "Warehouse"]

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
