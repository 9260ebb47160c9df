"""Batch jobs. Each reads its inputs, composes operators and returns the result.

Jobs that publish results take an ``output`` directory and write named tables to it. If it is
omitted, they use a new directory under the cluster's shared directory. Each ``*_sql`` module
reimplements the jobs of the matching module in DuckDB SQL, as an independent reference for tests.
"""
