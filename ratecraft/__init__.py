"""ratecraft: rating analytics and baseline rating prediction on Spark.

The package loads rating logs and a raw movie catalog, cleans and enriches
them, splits them reproducibly, fits shrunk mean-residual effects
(movie, user, movie age), tunes the shrinkage over a grid in one plan and
reports errors, statistics and chart tables as DataFrames.

Subpackages:

- ``sources``    declared schemas, raw text parsing, zip archives, drop ingest
- ``functions``  column expressions (years, text fields, histogram bins)
- ``operators``  DataFrame -> DataFrame building blocks (splits, effects, stats)
- ``plans``      named jobs that read a folder of tables and return results
- ``streaming``  Structured Streaming jobs for drop files and per-movie stats
"""

__version__ = "0.1.0"
