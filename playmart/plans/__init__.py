"""Batch jobs, organized by subject area.

Each package contains functions on DataFrames and warehouses, a ``queries`` module that runs them
on a dataset folder, and ``.sql`` files that define the expected results in DuckDB SQL.
"""
