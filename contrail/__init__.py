"""contrail: airline traffic, flight and income analytics on Apache Spark.

The package turns raw airline extracts (on-time flight records, T-100 Market
traffic, Schedule P-1.2 income filings and raw market CSV lines) into typed
tables and reports, using Spark DataFrames so that the same code runs on a
laptop and on a cluster.

Layout:
  functions/  column expressions: value parsing and period labels
  sources/    readers for CSV, text and Parquet extracts, and report writers
  operators/  reusable DataFrame operators (typing, quality checks, ranking,
              graph algorithms)
  plans/      the reports themselves, DataFrame in, DataFrame out
  streaming/  Structured Streaming versions of the incremental reports
  jobs/       one function per report taking (spark, extract_dir)
"""

__version__ = "0.1.0"
