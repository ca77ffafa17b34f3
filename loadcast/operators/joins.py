"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast only after checking the row count against ``max_rows``.

    Use it for sides whose size does not grow with the fact data (calendars,
    parameter grids, per-key summaries of a bounded key set).  Above the
    bound the side is returned unhinted and Spark plans a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def with_each(df: DataFrame, entries: list[dict], types: dict[str, str]) -> DataFrame:
    """``df`` with every row repeated once per entry of a fixed parameter list.

    For fanning tasks out over a model grid or a set of evaluation points:
    the entries are a literal array that ``inline`` expands inside each
    task, so there is no join, no broadcast and no shuffle, and the output
    grows only by the (fixed) number of entries.
    """
    if not entries:
        # Like a join with an empty side: no rows, the same columns.
        return df.select("*", *[F.lit(None).cast(kind).alias(name) for name, kind in types.items()]).limit(0)
    structs = [F.struct(*[F.lit(e[name]).cast(kind).alias(name) for name, kind in types.items()])
               for e in entries]
    return df.select("*", F.inline(F.array(*structs)))
