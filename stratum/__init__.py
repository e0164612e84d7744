"""stratum: warehouse loading, history, validation and mart jobs as Spark DataFrame plans.

Sub-packages:

* ``sources``   - readers and writers: Parquet tables, JDBC slicing, delimited
  exports, workbook drops, paged HTTP APIs (as Python data sources).
* ``functions`` - column expressions: text cleaning, date parsing, key
  normalisation, column encryption.
* ``operators`` - DataFrame-to-DataFrame building blocks: upserts, anti/semi
  joins, latest-per-key, type-2 history, data-quality checks, time allocation.
* ``plans``     - the jobs themselves (bookings, finance marts, securities
  master, HR feeds, role history, table copies), each a function of
  ``(spark, data_dir)`` returning a DataFrame.
* ``streaming`` - Structured Streaming forms of the polling jobs.
"""

__version__ = "0.1.0"
