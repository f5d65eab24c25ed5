"""DataFrame transformations. None of them writes a table.

A *panel* is a table with at most one row per entity and date. Window functions here run only on panels,
partitioned by entity, so the number of dates bounds the partition size. Raw tables, which may have any
number of rows per entity, are first reduced to panels using partial aggregation before the shuffle.
"""
