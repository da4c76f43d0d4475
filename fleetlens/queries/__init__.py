"""Entry points that run each job and report on a snapshot directory as `query(spark, data_dir)`.

Each module has a `_sql` counterpart that computes the same results in DuckDB SQL, where possible.
"""
