"""Jobs and reports over the churn tables, each a function of (spark, folder).

``folder`` holds the Parquet tables (``subscribers.parquet``, ``scored_rows.parquet``, ...).
"""
