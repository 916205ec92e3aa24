"""Spark-native cleaning, profiling and classification of short social-media texts.

The package is organised by what a module works on:

* ``functions`` - ``Column -> Column`` building blocks (cleaning rules, n-gram
  extraction, encoding repair, stemming rules).
* ``operators`` - ``DataFrame -> DataFrame`` operators (profiling, hashtags,
  sampling and splitting, TF-IDF, classifiers, evaluation, sketches).
* ``sources`` - reading and writing CSV files and spreadsheet workbooks.
* ``plans`` - runnable jobs over a folder of tables, each taking
  ``(spark, folder)`` and returning a DataFrame.
* ``streaming`` - Structured Streaming versions of the cleaning, hashtag and
  workbook-ingest jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors by value, so the package
# need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
