"""Spark operators for daily entity-by-day energy panels.

Raw history lines, landed report files and weather payloads become tidy
staging rows, a star schema (``dim_state``, ``dim_date``,
``fact_state_daily``, ``fact_weather_daily``), data-quality checks,
analytical queries, dashboard measures and per-series statistics. Every
operator is a lazy ``DataFrame -> DataFrame`` function; only small control
values (counts, touched partitions) ever reach the Spark driver.
"""

__version__ = "0.1.0"

import sys as _sys

try:
    from pyspark import cloudpickle as _cloudpickle

    # Pandas UDFs and applyInPandas functions of this package are shipped to
    # the Python workers with their code, so executors need not have the
    # package installed.
    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
