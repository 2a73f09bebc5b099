"""Order-dependent operators that stay parallel inside one huge group.

A spreadsheet is an ordered sequence of rows, and two steps depend on that
order: filling blank cells from the row above, and numbering registers by
their first row.  Written as one window per sheet, both would put a whole
sheet into one task, and a single sheet can hold a large share of a corpus.

Both are computed in levels instead.  Rows are cut into chunks of at most
``chunk_rows`` consecutive order values; the window runs per chunk, and a
summary with one row per chunk carries the state across chunks.  Where order
values have large gaps there are nearly as many chunks as rows, so the
summaries are cut into chunks and summed up in the same way.  Every window
therefore sees at most ``chunk_rows`` rows of any group, as long as order
values stay below ``chunk_rows`` to the power of ``LEVELS``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regloom.session import materialize

DEFAULT_CHUNK_ROWS = 1 << 14

# Levels of chunks, the rows themselves included.
LEVELS = 3

_CHUNK = "_chunk"


@dataclass(frozen=True)
class _Carry:
    """A state that is carried through the chunks of a group, such as a sum."""

    # The state of some rows, in a window or a group; takes the column and its order.
    of: Callable[[str, str], Column]
    # The state of two stretches, the earlier one first.
    join: Callable[[Column, Column], Column]


_LAST = _Carry(
    lambda c, order: F.max_by(c, F.when(F.col(c).isNotNull(), F.col(order))),
    lambda earlier, later: F.coalesce(later, earlier),
)
_SUM = _Carry(lambda c, order: F.sum(c), lambda earlier, later: F.coalesce(earlier, F.lit(0)) + F.coalesce(later, F.lit(0)))
_MAX = _Carry(lambda c, order: F.max(c), F.greatest)


def _state_before(
    parts: DataFrame, pcols: list[str], order: str, columns: Sequence[str], carry: _Carry, chunk_rows: int, levels: int = LEVELS - 1
) -> DataFrame:
    """Each row's key and the state of all earlier rows of its group, in ``columns``."""
    upper = "_upper"
    if levels > 1:
        parts = parts.withColumn(upper, _chunk_of(order, chunk_rows))
    cut = [*pcols, upper] if levels > 1 else pcols
    earlier = Window.partitionBy(*cut).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    # Inside a window the last value is found without comparing the order again.
    over = [(F.last(c, ignorenulls=True) if carry is _LAST else carry.of(c, order)).over(earlier).alias(c) for c in columns]
    local = parts.select(*cut, order, *over)
    if levels == 1:
        return local
    summary = parts.groupBy(*cut).agg(*[carry.of(c, order).alias(c) for c in columns])
    above = _state_before(summary, pcols, upper, columns, carry, chunk_rows, levels - 1)
    above = above.select(*cut, *[F.col(c).alias(f"_above_{c}") for c in columns])
    joined = [carry.join(F.col(f"_above_{c}"), F.col(c)).alias(c) for c in columns]
    return local.join(above, cut).select(*pcols, order, *joined)


def _chunk_of(order_col: str, chunk_rows: int):
    # Integer division is monotone in the order value, so chunks keep order.
    return F.expr(f"`{order_col}` div {int(chunk_rows)}")


def fill_within(
    df: DataFrame, partition_cols: Sequence[str], order_col: str, fill_cols: Sequence[str], copies: bool = False
) -> DataFrame:
    """``forward_fill`` for groups that fit in one task, by one window."""
    group = Window.partitionBy(*partition_cols).orderBy(order_col)
    within = group.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = df.select(
        *[F.last(c, ignorenulls=True).over(within).alias(c) if c in fill_cols else F.col(c) for c in df.columns],
        *([F.lag(order_col).over(group).alias("_prev")] if copies else []),
    )
    if copies:
        filled = filled.filter(F.col("_prev").isNull() | (F.col("_prev") != F.col(order_col)))
    return filled.select(*df.columns)


def forward_fill(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_col: str,
    fill_cols: Sequence[str],
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    copies: bool = False,
) -> DataFrame:
    """Replace each null in ``fill_cols`` by the nearest earlier non-null value.

    Earlier means a smaller ``order_col`` within the same ``partition_cols``
    group; values never flow between groups.  ``order_col`` must be an
    integer.  It must be unique within a group, unless ``copies`` is set:
    then rows sharing an order value are exact copies and one of them is
    kept.  Output columns keep the input order.

    The rows are shuffled once, by chunk.  The value each chunk inherits
    comes from a separate aggregate of the last non-null value per chunk,
    carried across the chunks of a group.  Only groups with several chunks
    take part in that; they are found first, by numbers alone.
    """
    pcols = list(partition_cols)
    keyed = df.withColumn(_CHUNK, _chunk_of(order_col, chunk_rows))
    spans = keyed.groupBy(*pcols).agg(F.min(_CHUNK).alias("_low"), F.max(_CHUNK).alias("_high"))
    # Stored, so that the rows are not moved to be compared with a short list.
    long_groups = materialize(spans.where("_low < _high").select(*pcols), "long-groups")

    local = fill_within(keyed, [*pcols, _CHUNK], order_col, fill_cols, copies)
    if long_groups.isEmpty():
        return local.select(*df.columns)

    order = F.col(order_col)
    summary = keyed.join(long_groups, pcols, "left_semi").groupBy(*pcols, _CHUNK).agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), order)).alias(c) for c in fill_cols]
    )
    before = _state_before(summary, pcols, _CHUNK, fill_cols, _LAST, chunk_rows)
    carry = before.select(*pcols, _CHUNK, *[F.col(c).alias(f"_carry_{c}") for c in fill_cols])
    joined = local.join(carry, on=[*pcols, _CHUNK], how="left")
    filled = {c: F.coalesce(F.col(c), F.col(f"_carry_{c}")).alias(c) for c in fill_cols}
    return joined.select(*[filled.get(c, F.col(c)) for c in df.columns])


def ordinal(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_cols: Sequence[str],
    name: str,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Add ``name``: the 0-based position of each row within its group.

    Rows are ranked by ``order_cols``, whose first column must be an integer;
    together they must be unique within a group.  Each chunk of the first
    order column is numbered by its own window, then shifted by the number of
    rows in earlier chunks.
    """
    pcols = list(partition_cols)
    keyed = df.withColumn(_CHUNK, _chunk_of(order_cols[0], chunk_rows))
    chunk = Window.partitionBy(*pcols, _CHUNK)
    local = keyed.select("*", (F.row_number().over(chunk.orderBy(*order_cols)) - 1).alias("_local"))
    # Rows per chunk from a plain count, reduced map-side, not from the window.
    counts = keyed.groupBy(*pcols, _CHUNK).agg(F.count(F.lit(1)).alias("_rows"))
    before = _state_before(counts, pcols, _CHUNK, ["_rows"], _SUM, chunk_rows)
    offsets = before.select(*pcols, _CHUNK, F.coalesce("_rows", F.lit(0)).alias("_offset"))
    joined = local.join(offsets, on=[*pcols, _CHUNK], how="left")
    return joined.select(
        *df.columns, (F.col("_offset") + F.col("_local")).cast("int").alias(name)
    )


def running_max(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_cols: Sequence[str],
    value: str,
    name: str,
    chunk: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Add ``name``: the largest ``value`` among the earlier rows of the group.

    Null for the first row.  ``order_cols`` are as in ``ordinal``; a chunk
    spans ``chunk`` values of the first of them.
    """
    pcols = list(partition_cols)
    keyed = df.withColumn(_CHUNK, _chunk_of(order_cols[0], chunk))
    earlier = Window.partitionBy(*pcols, _CHUNK).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    local = keyed.select("*", F.max(value).over(earlier).alias("_local"))
    largest = keyed.groupBy(*pcols, _CHUNK).agg(F.max(value).alias("_carry"))
    carry = _state_before(largest, pcols, _CHUNK, ["_carry"], _MAX, chunk)
    return local.join(carry, on=[*pcols, _CHUNK], how="left").select(
        *df.columns, F.greatest("_local", "_carry").alias(name)
    )
