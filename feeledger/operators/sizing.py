"""Broadcasting only behind a proven size bound, and tasks of bounded size.

A side of a join is broadcast only when the caller can bound its rows, by a
count of it or of the smaller input it derives from (for instance the change
rows a key set comes from). Beyond the limit the join is left to a shuffle.

Spark sizes the tasks after a shuffle by compressed bytes. Ids and dates compress so
well that such a task can hold tens of millions of rows, which take gigabytes once they
are grouped or sorted. Steps over a whole table can be dealt over :func:`tasks_for` tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most rows of narrow key tables (ids, a flag, a small struct) sent to every executor.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(df: DataFrame, bound: int) -> DataFrame:
    """``df`` marked for broadcast when ``bound``, an upper bound on its rows, is small enough."""
    return F.broadcast(df) if bound <= BROADCAST_ROW_LIMIT else df


#: Rows of a large table that one task groups, joins or sorts.
TASK_ROWS = 500_000


def tasks_for(rows: DataFrame) -> int:
    """Over how many tasks to deal ``rows``, so that a task's memory does not grow with the table."""
    count = rows.count()
    # A smaller table is dealt over all cores, unless it is tiny.
    return max(count // TASK_ROWS, min(count // 10_000, rows.sparkSession.sparkContext.defaultParallelism)) + 1
