"""A Spark retail data warehouse with audited raw, curated and gold loads, plus reporting."""

from tillhouse.sources.warehouse import Warehouse

__all__ = ["Warehouse"]
