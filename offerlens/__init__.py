"""offerlens: dedicated-server offer comparison as Spark DataFrame jobs.

Listing pages from competitors are validated and normalized into one offer
schema, kept as an incremental configuration table with a price history, and
matched against the company's own catalog.  Every job is a plain function from
DataFrames to DataFrames, so Catalyst plans each one end to end.
"""

__all__ = ["schemas", "session"]
