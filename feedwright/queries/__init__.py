"""Predefined queries over a data directory. Each is a function ``(spark, data_dir) -> DataFrame``.

Queries that write use an empty store in the cluster's shared directory. To persist the output, call the
jobs in ``feedwright.plans`` and ``feedwright.streaming`` with your own store. Each ``*_sql`` module
holds the DuckDB reference SQL that the tests compare the corresponding query module against.
"""
