"""parcelflow: Spark jobs that prepare land-transaction data at scale.

The library covers the whole life of a transaction extract: reading zone
polygons, fetching and bisecting tiles, flattening the service's nested JSON
answers into parcel and land-use tables, consolidating staged batches into
typed curated tables, checking data quality and publishing SQL views, plus the
analytics a data team runs on top of the curated tables.

Every operator is a function from DataFrames to DataFrames; ``parcelflow.jobs``
wraps them as ``(spark, data_dir)`` entry points that read the Parquet tables.
"""

__version__ = "0.1.0"

import sys as _sys

try:
    # UDFs and mapInPandas functions defined here are shipped by value, so
    # executors need not have the package installed (spark-submit --py-files
    # or an installed wheel work too).
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
