"""kwlens: keyword-planner analytics on Spark.

Consolidates keyword-planner exports, cleans and aggregates them to one row per
keyword, derives features and weighted scores, profiles the result and segments
it with k-means. Every step is a DataFrame operator built on Spark SQL and MLlib.
"""

import sys

from pyspark import cloudpickle

from kwlens.session import get_session, work_dir

# Functions that run inside tasks (pandas UDFs, mapInPandas and cogroup
# functions) travel to executors by value, so executors need not have this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["get_session", "work_dir"]
