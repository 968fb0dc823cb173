"""tillwise: customer purchase analytics as composable PySpark DataFrame functions.

Layout:

* ``sources``   - typed readers for the shop tables, the raw CSV feed parser and CSV export.
* ``functions`` - column expressions shared by the operators (money, rounding, labels).
* ``operators`` - DataFrame -> DataFrame analyses (revenue, frequency, lifetime value,
  RFM, spend tiers, cohorts, data quality, forecasting).
* ``plans``     - named reports and jobs that read the tables from a folder and run the
  operators end to end, each taking ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming versions of the incremental reports.
"""

__version__ = "0.1.0"
