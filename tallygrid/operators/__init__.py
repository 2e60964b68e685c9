"""DataFrame operators: size checks, numbering, dense counts, pivots, grids, change logs."""

from tallygrid.operators.changelog import dedup_changes, latest_state, state_history
from tallygrid.operators.crosstab import (
    GridConflictError,
    count_pairs,
    dense_counts,
    dense_counts_from_pairs,
    product,
    strict_pivot,
)
from tallygrid.operators.lineage import cut_lineage, written
from tallygrid.operators.numbering import in_ranges, number_rows
from tallygrid.operators.sizing import bounded_broadcast

__all__ = [
    "GridConflictError",
    "bounded_broadcast",
    "count_pairs",
    "cut_lineage",
    "dedup_changes",
    "dense_counts",
    "dense_counts_from_pairs",
    "in_ranges",
    "latest_state",
    "number_rows",
    "product",
    "state_history",
    "strict_pivot",
    "written",
]
