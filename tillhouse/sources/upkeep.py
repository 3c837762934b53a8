"""Table maintenance: compact the small files left by streams and frequent loads."""

from tillhouse.sources.keyed import KeyedTable
from tillhouse.sources.table import Table

_SMALL_WRITE_ROWS = 1_000_000
_MAX_SMALL_WRITES = 30


def tidy(table: Table) -> None:
    """Compact a table if needed. Rows are unchanged and do not appear new to downstream steps.

    Pending revisions are merged once they outnumber the base rows, so amortized write
    amplification is at most 2x. Small parts are compacted together once there are too many. Call
    this only when no write to the table is awaiting a retry.
    """
    parts = table.parts
    revisions = table.pending_parts() if isinstance(table, KeyedTable) else []
    if len(revisions) > 1 and 2 * sum(p.rows for p in revisions) > sum(
        p.rows for p in parts
    ):
        table.fold()
    elif (
        len(small_parts := [p for p in parts if p.rows < _SMALL_WRITE_ROWS])
        > _MAX_SMALL_WRITES
    ):
        table.compact(small_parts)
