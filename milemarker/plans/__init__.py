"""Predefined jobs. Each takes a Spark session and a warehouse directory and returns a DataFrame.

Jobs that write data also take an ``output`` directory, which defaults to a new directory under
``spark.checkpoint.dir``.

``sql/`` contains a single-node DuckDB SQL reference implementation of each job that has an exact
result. The tests compare the jobs against these queries, which are also the quickest way to look
up a definition.
"""
