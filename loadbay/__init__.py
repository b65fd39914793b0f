"""Stage warehouse shipments, orders and distributors for a CRM, on Apache Spark."""

from loadbay.config import RunConfig
from loadbay.functions.comparison import Comparison
from loadbay.sources.catalog import Sources

__all__ = ["Comparison", "RunConfig", "Sources"]
