"""tessera: tabular preparation, profiling and modelling jobs on Spark.

The package takes raw tables from load to an evaluated model: it profiles
them, filters, derives, joins and aggregates them, treats outliers and missing
values, draws reproducible samples and splits, runs user functions per
partition or per group, and fits, saves, scores and evaluates linear models and
random forests.  Every statistic is computed over the whole table on Spark;
only summaries whose size depends on the number of columns reach the driver.

Layout:

* ``sources``    reading and writing tables (Parquet, CSV, JSON, ORC) and the
                 typed, quarantining load of raw bid records.
* ``functions``  column-expression helpers (missing values, strict date
                 parsing, keyed uniforms, text splitting, distribution tails).
* ``operators``  reusable DataFrame -> DataFrame operators (profiling,
                 quantiles, modes, cleaning, sampling, user functions,
                 least squares, forests, metrics, statistical tests).
* ``plans``      the named jobs over the raw tables, one function of
                 ``(spark, tables_dir)`` per job.
* ``streaming``  Structured Streaming jobs over the bid records.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run in Python workers (pandas UDFs, group
# functions) are shipped by value, so executors need no installed copy.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
