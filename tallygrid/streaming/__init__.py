"""Structured Streaming jobs: exactly-once file ingest, slot state and report refreshes.

Each job reads a folder of arriving files with a declared schema, keeps its
progress and state in a checkpoint folder, and resumes from it after a stop.
Triggers are parameters: ``{"availableNow": True}`` processes what has
arrived and stops; ``{"processingTime": "5 minutes"}`` refreshes every five
minutes, and a trigger missed while a batch runs is skipped, not caught up.
"""

from tallygrid.streaming.ingest import ingest_changes, ingest_files

__all__ = [
    "ingest_changes",
    "ingest_files",
]
