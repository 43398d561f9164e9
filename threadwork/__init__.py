"""threadwork: normalize, check and query discussion-forum data with Spark.

The library is a set of functions from DataFrames to DataFrames:

* ``sources``    reading the legacy export and the forum tables under declared
                 schemas, a versioned table store and clustered layouts;
* ``functions``  column helpers (space trimming, length rules) and dense keys;
* ``operators``  migration, constraint checks, delete propagation, thread
                 analysis, lookups and activity reports;
* ``streaming``  Structured Streaming jobs for votes, submissions and deletes;
* ``plans``      runnable jobs that read a table folder and return a result.
"""

__version__ = "0.1.0"
