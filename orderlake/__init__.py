"""Order analytics on Spark for marketplace order captures.

The library turns landed order-list captures (raw API response bodies kept
per capture run) and parcel-tracking reply logs into typed order, line-item,
status and shipment tables, with filters, paging, summaries, data-quality
checks, report exports and resumable streaming ingestion.

Every operator is a function from DataFrames to a DataFrame built only from
Spark SQL expressions, so Catalyst plans it and it runs distributed.
"""

__all__ = ["functions", "sources", "operators", "plans", "sinks", "streaming"]
