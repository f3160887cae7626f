"""Choosing one row per key.

``pick_one`` keeps, per key, the row that is greatest under an ordering. It is
an aggregation, ``max`` over one struct whose leading fields are the ordering
and whose trailing fields are the rest of the row, so Spark reduces each key
on the map side before the shuffle: a key with many copies (retries,
re-delivered responses, a reading repeated in many runs) costs one row per map
task in the exchange instead of all of its rows. Rows equal on the ordering
are told apart by their remaining fields, so the choice never depends on the
order rows arrive in.

``mark_first`` is for keys that mostly have a single row, where combining before the
shuffle only costs a sort. It deals rows by part of the key, so what follows by that
part needs no other shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def pick_one(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
             extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    ``order`` is compared left to right; nulls sort lowest, so a non-null
    value wins over a null one. ``extra_aggs`` are computed over all rows of
    the key in the same aggregation.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order_cols = [F.col(c) if isinstance(c, str) else c.alias(f"_o{i}") for i, c in enumerate(order)]
    # A column that is part of the ordering travels once.
    ranked = F.struct(*order_cols, *[F.col(c) for c in rest if c not in
                                     [o for o in order if isinstance(o, str)]])
    out = df.groupBy(*keys).agg(F.max(ranked).alias("_pick"), *extra_aggs)
    extra_names = [c for c in out.columns if c not in keys and c != "_pick"]
    return out.select(*keys, *[F.col("_pick")[c].alias(c) for c in rest], *extra_names)


def mark_first(df: DataFrame, together: Sequence[str], rest: Sequence[str],
               order: Sequence[Column]) -> DataFrame:
    """Add ``_first``: whether a row is the first, in ``order``, of its key.

    The key is ``together`` and ``rest``; rows equal in ``together`` come to one task.
    Plain columns are compared, as a struct of them would be shuffled and sorted too.
    """
    within = Window.partitionBy(*together).orderBy(*(rest or []), *order)
    repeats = F.lag(F.lit(True), 1, False).over(within)
    for name in rest:
        repeats = repeats & F.lag(name).over(within).eqNullSafe(F.col(name))
    return df.withColumn("_first", ~repeats)


def first_of_each(df: DataFrame, together: Sequence[str], rest: Sequence[str],
                  order: Sequence[Column]) -> DataFrame:
    """The rows that ``mark_first`` marks."""
    return mark_first(df, together, rest, order).filter("_first").drop("_first")


def newest(df: DataFrame, column: str) -> Column:
    """The greatest value of ``column`` in ``df`` as a scalar subquery.

    Used as a filter (``col == newest(df, col)``), Spark evaluates it once and
    pushes the comparison into the Parquet scan, skipping row groups of older
    runs or crawls.
    """
    return df.select(F.max(column)).scalar()
