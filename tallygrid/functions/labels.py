"""Text labels for time values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def temporal_label(col: Column | str) -> Column:
    """A ``TIMESTAMP_NTZ`` as text: ``yyyy-MM-dd HH:mm:ss``, plus ``.`` and the
    fraction without trailing zeros when the fraction is not zero.

    This is Spark's own cast of a zone-less timestamp to string, so it runs in
    generated code and does not depend on the session time zone. NULL stays
    NULL. Labels of one day sort by code point in time order, except that a
    label with a fraction follows the label of its whole second.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")
