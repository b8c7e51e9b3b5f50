"""clickpulse: clickstream and event analytics on Spark DataFrames.

The library turns web-shop click feeds, order life cycles, payment receipts
and sign-in attempts into windowed metrics, rankings, running per-user
values, stream joins, payment reconciliation and event-sequence alerts.
Every operator is a plain function from DataFrames to a DataFrame, built on
Spark SQL expressions so that Catalyst plans it and it scales with the
cluster.

Packages:

* ``sources``   readers for the click feed, raw logs, message-bus records
  and text lines, each with a fixed schema;
* ``functions`` column expressions (window bounds, record rendering,
  string hashes, exact integer means);
* ``operators`` the analytics themselves (windows, ranking, scans,
  joins, sequences, lateness, routing, approximate summaries);
* ``sinks``     writers for files, message-bus records, JDBC and key-value
  stores;
* ``streaming`` Structured Streaming forms of the headline jobs;
* ``plans``     ready-made jobs that read a folder of tables and return a
  result DataFrame.
"""

__version__ = "0.1.0"
