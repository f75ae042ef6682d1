"""Reusable building blocks of the analyses.

Each operator is a lazy function from DataFrames to a DataFrame, built from
Spark expressions only, and keeps to a few scale rules:

* group and join on well-spread keys, and aggregate partially before any
  shuffle, so a customer or subscription holding a third of all rows is
  folded map-side instead of landing whole in one task;
* ordered scans per customer (previous row, running counts) go through
  :mod:`retentio.operators.ordered`, which splits hot customers into
  time chunks;
* a table is broadcast only after its size has been checked.
"""
