"""Batch jobs. Each takes DataFrames, writes its tables into a :class:`~factorlake.plans.lake.Lake`, and logs counts."""
