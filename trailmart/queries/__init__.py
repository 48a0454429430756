"""Predefined queries over a dataset folder, each a function that takes `(spark, folder)`.

The folder contains the tables defined in `trailmart.sources.dataset` and is treated as read-only.
A query that wraps a batch write or streaming job acts as a dry run: it runs the job with a scratch
folder as the destination and returns the output.

Each module has a companion `_sql` module that expresses the same results in plain DuckDB SQL. It
serves as a readable reference implementation that the queries are tested against.
"""
