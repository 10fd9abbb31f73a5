"""Prebuilt jobs and reports, one module per domain.

Functions that take ``(spark, data_dir)`` run once over the Parquet tables in that directory and
write any output to a new store in the cluster's checkpoint directory. Functions that take a store
or a storage location are incremental: they are meant to be rerun and process only new data.

Each ``*_duckdb`` module provides independent DuckDB SQL reference queries for the tests.
"""
