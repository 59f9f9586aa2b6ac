"""The reports: pure DataFrame-to-DataFrame functions over typed tables.

Each module also carries, as constants ending in `_SQL`, a plain SQL statement
of what its reports compute over the raw extract tables. The tests run these
statements in DuckDB as an independent check of the Spark plans.
"""
