"""haat: marketplace analytics and bulk processing on Spark DataFrames.

The library answers for whole tables at once: per-entity reports become grouped
aggregates, listings become ranked pages, and write requests become rows of a
request DataFrame that yield new tables plus one outcome per request.
"""

from haat.session import build_session, work_dir
from haat.sources.tables import Market, load_market

__all__ = ["Market", "build_session", "load_market", "work_dir"]
