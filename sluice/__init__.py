"""sluice: a PySpark batch engine that turns drifting delimited files into clean, joined tables.

The package is organised by role:

* ``functions`` -- column expressions (key padding, whitespace, missing-value tokens, strict
  integer parsing) and the header-name rule.
* ``sources``   -- listing landed files, reading their header lines, and scanning delimited
  files so that every file's columns bind by its own header.
* ``operators`` -- DataFrame-to-DataFrame building blocks (diagonal union, multi-key matching,
  fact fan-out, casts for the report and the warehouse).
* ``sinks``     -- Parquet replacement, bulk CSV export and an all-or-nothing JDBC table swap.
* ``plans``     -- the jobs (trusted tables, delivery report, full refresh) and the analytic and
  audit queries over the complaint, bank and employer data.
* ``streaming`` -- file-arrival driven jobs built on Structured Streaming.
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]
