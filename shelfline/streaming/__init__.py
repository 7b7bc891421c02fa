"""Structured Streaming jobs: spool ingest, event landing, streaming cleaning and the live funnel.

Every job runs with a checkpoint folder and, by default, the ``availableNow``
trigger: it processes everything available, then stops, and a later run
resumes exactly where the checkpoint left off.  Outputs go through Spark's
file sink (exactly-once through its commit log) unless noted.
"""
