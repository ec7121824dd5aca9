"""Predefined queries over a directory of raw Parquet tables.

Each query takes `(spark, data_dir)`, selects its tables and date ranges, and returns a DataFrame.
Queries that write data also take an `output` directory, which defaults to a scratch directory.

Each module has a companion `<module>_sql` with equivalent queries in plain DuckDB SQL. The SQL is
independent of the Spark code, so it serves as both a specification and a test oracle.
"""
