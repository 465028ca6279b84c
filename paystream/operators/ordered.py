"""Running aggregates in a key's arrival or event order, without a hot task.

A plain ``Window.partitionBy(key).orderBy(...)`` sends all rows of a key to
one task; with three card types that is three tasks for the whole table.
These scans run in two passes instead:

1. Cut the order into ranges (``_range``) and aggregate each (key, range):
   a small table.
2. Over that small table, a window per key gives the aggregate of all earlier
   ranges.  Rows are then ordered only inside their (key, range), which is
   as many tasks as there are ranges, and the earlier ranges' part is added.

:func:`even_ranges` sorts the rows over the cluster and cuts them by their
number, so a range never holds more than it should, however sparse or dense the
times are and however far some lie off.  Where the order is dense already, as
the offsets of a log are, ranges of a fixed width do without that sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystream.session import stored

RANGE = "_range"
ROWS_PER_RANGE = 1_000_000


def even_ranges(df: DataFrame, by: list[str], order: list[str], rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Add ``_range``: its numbers rise with ``by`` and ``order``, and at most ``rows_per_range`` rows share one.

    The sorted rows are stored once under ``spark.checkpoint.dir``, so that
    every later pass sees the same ranges.  ``order`` should tell rows apart.
    """
    row_no = F.monotonically_increasing_id()  # the partition in the upper bits, the row within it in the lower 33
    # A user-given number of partitions keeps its bounds; adaptive execution may not merge them either.
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *by, *order).sortWithinPartitions(*by, *order)
              .withColumn("_row_no", row_no)
              .withColumn(RANGE, F.col("_row_no") - F.col("_row_no").bitwiseAND((1 << 33) - 1) % rows_per_range))
    return stored(ranged.drop("_row_no"), "ordered_ranges")


def _part(kind: str, col: str, order: list[str]) -> Column:
    if kind == "count":
        return F.count(F.lit(1))
    if kind == "sum":
        return F.sum(F.col(col))
    if kind == "max":
        return F.max(F.col(col))
    if kind == "last":
        return F.max_by(F.col(col), F.when(F.col(col).isNotNull(), F.struct(*order)))
    raise ValueError(kind)


def _over(kind: str, col: str, window) -> Column:
    return F.last(col, ignorenulls=True).over(window) if kind == "last" else _part(kind, col, []).over(window)


def running_aggregates(df: DataFrame, by: list[str], order: list[str], aggs: dict[str, tuple[str, str]],
                       range_col: Column | None = None, width: int | None = None, inclusive: bool = True,
                       rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Add running aggregates per ``by`` in ``order``.

    ``aggs`` maps an output name to ``(kind, column)`` with kind ``count``
    (rows), ``sum`` (nulls skipped, 0.0 when none, NaN propagates), ``max``
    (nulls skipped) or ``last`` (the newest value that is not null).
    ``inclusive`` includes the current row; otherwise the value covers strictly
    earlier rows.

    One task orders ``rows_per_range`` rows at most.  With ``range_col`` and
    ``width`` it orders the rows of one key within that width instead;
    ``range_col`` must then not decrease along ``order`` within a key.
    """
    if range_col is None:
        ranged = even_ranges(df, by, order, rows_per_range)
    else:
        ranged = df.withColumn(RANGE, F.floor(range_col / F.lit(width)))

    summary = ranged.groupBy(*by, RANGE).agg(
        *[_part(kind, col, order).alias(f"_r_{name}") for name, (kind, col) in aggs.items()])
    before = Window.partitionBy(*by).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    prefix = summary.select(*by, RANGE, *[
        _over("sum" if kind == "count" else kind, f"_r_{name}", before).alias(f"_p_{name}")
        for name, (kind, _) in aggs.items()])

    end = 0 if inclusive else -1
    inside = (Window.partitionBy(*by, RANGE).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, end))
    detail = ranged.select("*", *[_over(kind, col, inside).alias(f"_w_{name}") for name, (kind, col) in aggs.items()])

    joined = detail.join(prefix, on=[*by, RANGE], how="left")
    out = []
    for name, (kind, _) in aggs.items():
        p, w = F.col(f"_p_{name}"), F.col(f"_w_{name}")
        if kind == "count":
            out.append((F.coalesce(p, F.lit(0)) + F.coalesce(w, F.lit(0))).cast("bigint").alias(name))
        elif kind == "sum":
            out.append((F.lit(0.0) + F.coalesce(p, F.lit(0.0)) + F.coalesce(w, F.lit(0.0))).alias(name))
        elif kind == "last":
            out.append(F.coalesce(w, p).alias(name))
        else:
            out.append(F.greatest(p, w).alias(name))
    return joined.select(*df.columns, *out)
