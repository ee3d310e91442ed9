"""Predefined queries over a directory of Parquet tables.

Every query is a function ``(spark, sf_dir) -> DataFrame``, where ``sf_dir`` contains the tables described in the
README. Queries that write output use a new scratch directory. Each ``*_sql`` module provides DuckDB SQL reference
queries for its sibling module, and the tests compare their results with Spark's.
"""
