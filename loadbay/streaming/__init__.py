"""Streaming jobs that update stored tables incrementally instead of once a day.

The warehouse delivers some rows months late and redelivers others, and none may be dropped or
double-counted. No watermark can guarantee that, and without one Spark's state store would grow
without bound on the executors. These jobs deduplicate against a Parquet ledger organized by load
day instead: a duplicate has the same load time as its original, so a batch scans only its own days.

This also keeps the streaming query stateless. Each micro-batch then uses adaptive query execution,
so hot keys are pre-aggregated before the shuffle and split in skewed joins, as in the daily run.
"""

from loadbay.streaming.headers import HeaderUpsert
from loadbay.streaming.job import StreamJob, read_arrivals
from loadbay.streaming.movements import (
    LoadMonitor,
    OrderWaves,
    ReturnMatches,
    ShipmentIngest,
)
from loadbay.streaming.staging import AccountUpsert, AssetEnrich, OrderRefresh

__all__ = [
    "AccountUpsert",
    "AssetEnrich",
    "HeaderUpsert",
    "LoadMonitor",
    "OrderRefresh",
    "OrderWaves",
    "ReturnMatches",
    "ShipmentIngest",
    "StreamJob",
    "read_arrivals",
]
