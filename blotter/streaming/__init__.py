"""Structured Streaming jobs that update stored tables as feed files arrive.

Each ``start_...`` function takes an ``Inbox`` and a ``TableStore`` and returns a running query.
Outcomes can arrive years late and no row may be dropped, so none of the jobs uses a watermark.
"""
