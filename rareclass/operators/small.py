"""Small result tables: per-feature, per-class or per-bin statistics.

Such a table is read several times by the job that made it (to bin rows, to lay out a
grid, to join back). Recomputing it would re-scan the source each time, so it is
collected once, checked against its size bound, and rebuilt as a local table that Spark
broadcasts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def bounded(df: DataFrame, max_rows: int, what: str = "table") -> DataFrame:
    """``df`` materialised as a local table; fails when it holds more than ``max_rows`` rows."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; it is expected to be small")
    return df.sparkSession.createDataFrame(rows, df.schema)
