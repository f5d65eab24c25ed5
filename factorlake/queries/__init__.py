"""Predefined jobs and reports. Each takes a session and a folder of input tables, and returns a DataFrame.

Queries that write use a scratch lake under the cluster's checkpoint directory. To persist the tables,
call the job in ``factorlake.plans`` with your own lake.

Each module has a companion ``*_sql`` module with a DuckDB SQL reference implementation, using a
different approach where possible. The tests check that both return the same results.
"""
