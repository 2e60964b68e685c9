"""End-to-end jobs. Each ``(spark, folder)`` function reads the operational
tables stored as ``folder/<table>.parquet`` and returns its result as a
DataFrame; jobs that write (reports, loads, outboxes) return what readers of
the target now see.
"""
