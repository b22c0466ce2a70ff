"""wardbook: hospital operations analytics on Spark.

Reports (intensive-care usage, doctor workload, insurance totals), table-scale
data-quality audits, and set-based business rules that validate and enrich
incoming insert batches or streams. Everything is expressed with the
DataFrame API so Catalyst and adaptive execution plan the work.

Layout:
    sources    table schemas, batch readers, JDBC transfer
    functions  column expressions (text dates, month shifts, names, money)
    operators  reusable DataFrame operators (key cuts, audits, rule chains,
               hierarchy climbing, ordered changes)
    plans      the named jobs: reports, audits, load jobs, snapshots
    streaming  micro-batch ingestion of the same jobs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
