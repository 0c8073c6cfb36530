"""A medical claims lakehouse built on plain Apache Spark and Parquet."""

from claimloom.feeds import FEEDS, ClaimFields, Feed
from claimloom.plans.bronze import load_bronze, reload_bronze
from claimloom.plans.daily import run_daily
from claimloom.plans.gold import publish_report, refresh_gold
from claimloom.plans.live import run_live
from claimloom.plans.silver import load_silver, update_silver
from claimloom.session import build_session
from claimloom.sources.lakehouse import Lakehouse, read_table

__all__ = [
    "FEEDS",
    "ClaimFields",
    "Feed",
    "Lakehouse",
    "build_session",
    "load_bronze",
    "load_silver",
    "publish_report",
    "read_table",
    "refresh_gold",
    "reload_bronze",
    "run_daily",
    "run_live",
    "update_silver",
]
