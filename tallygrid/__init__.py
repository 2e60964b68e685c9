"""tallygrid: operational reports, sheet grids, snapshot loads and message outboxes on Spark.

The library turns fact and dimension tables into zero-filled count reports and
occupancy cross-tabs, lays them out as spreadsheet-style cell grids, keeps them
current with Structured Streaming, loads header-keyed sheet exports into tables
with all-or-nothing replacement, and renders per-recipient messages into an
idempotent outbox. Every step is a DataFrame operation that Spark plans,
partitions and shuffles; only scalars (row counts, sizes) reach the driver.

Sub-packages:

* ``sources``   - table, sheet-export and database readers with declared schemas
* ``functions`` - column expressions: temporal labels, A1 addresses, messages
* ``operators`` - dense counts, strict pivots, axis numbering, grids, change logs
* ``sinks``     - versioned tables with atomic publish, outbox, ordered exports
* ``streaming`` - exactly-once file ingest, slot state and report refreshes
* ``plans``     - the end-to-end jobs, one function per report or load
"""

__version__ = "0.1.0"
