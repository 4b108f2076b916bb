"""Ready-made jobs over a data folder: each takes (spark, base_dir) and returns a DataFrame.

The `*_SQL` constants beside them state the same results in plain SQL over the tables (as
DuckDB views named like the files); the tests compare both.
"""
