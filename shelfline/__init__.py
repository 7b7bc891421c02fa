"""shelfline: a PySpark retail analytics engine.

Raw application events and operational extracts land in a Bronze layer, are
validated, deduplicated and conformed into Silver tables, and roll up into
Gold marts and dashboard reports.  Every transform is a lazy
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so
Catalyst can prune, push down and plan the whole chain at once.
"""

from shelfline.session import build_session, run_clock, work_root

__all__ = ["build_session", "run_clock", "work_root"]
