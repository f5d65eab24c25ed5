"""Structured Streaming jobs that keep the lake's tables up to date.

Input data can be arbitrarily late: a ticker's full history may be downloaded again, and an old document
can arrive at any time. The jobs therefore use no watermarks. Each keeps the highest version of every record,
so results are independent of arrival order and batch boundaries, and replaying a batch is idempotent.

Every job returns its running query. With an ``interval`` such as ``"5 minutes"``, it runs until stopped;
without one, it processes the available data and terminates. When restarted on the same lake, it resumes
from its checkpoint.
"""
