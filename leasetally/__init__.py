"""Monthly per-lease billing on Spark: ingestion, counting, pricing, review, reports and the invoice upload."""

__version__ = "0.1.0"
