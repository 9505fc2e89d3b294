"""tillcast: store sales forecasting as Spark DataFrame jobs.

The package turns daily retail facts, store profiles and state weather into
per-store time-series features, point-in-time training sets and regression
models, and moves the data in and out through files, JDBC tables and message
streams.  Every operator is a function from DataFrames to a DataFrame; the
retail column names live only in ``tillcast.schemas`` and ``tillcast.plans``.

Sub-packages:

* ``functions`` - column expressions (calendar parts, flags, safe arithmetic,
  strict parsing of wire text);
* ``operators`` - generic DataFrame operators (daily pre-aggregation, trailing
  calendar-day windows, row positions and row lags, as-of join, latest row per
  key, group statistics, model training helpers);
* ``sources`` - table loading, CSV, JDBC and JSON message codecs;
* ``streaming`` - Structured Streaming loaders with checkpointed exactly-once
  batches;
* ``plans`` - the retail jobs composed from the above.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
