"""Running totals over ordered groups, of which one may hold any share of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Aggregate and the way to combine two of its results.
_KINDS = {"sum": (F.sum, lambda a, b: a + b), "xor": (F.bit_xor, lambda a, b: a.bitwiseXOR(b))}


def running(rows: DataFrame, group: str, block: str, order: list, **totals: tuple[str, Column]) -> DataFrame:
    """``rows`` with one more column per total: its value over the group's rows up to and with this one.

    A total is a kind, "sum" or "xor", and what to aggregate. ``block`` cuts a group into parts
    that follow its order; each part is a window of its own, and only the totals of the parts
    are carried from one to the next. Neither ``group`` nor ``block`` may be null.
    """
    inside = Window.partitionBy(group, block).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(group).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(group, block).agg(*[_KINDS[kind][0](value).alias(f"_{name}") for name, (kind, value) in totals.items()])
    carried = parts.select(
        group, block, F.count("*").over(before).alias("_parts"),
        *[_KINDS[kind][0](f"_{name}").over(before).alias(f"_{name}") for name, (kind, _) in totals.items()],
    ).where("_parts > 0").drop("_parts")
    here = rows.withColumns({name: _KINDS[kind][0](value).over(inside) for name, (kind, value) in totals.items()})
    joined = here.join(carried, [group, block], "left")
    return joined.select(*rows.columns, *[
        F.when(F.col(f"_{name}").isNull(), F.col(name)).otherwise(_KINDS[kind][1](F.col(name), F.col(f"_{name}"))).alias(name)
        for name, (kind, _) in totals.items()
    ])


def turn_block(turn: str, width: int = 1024) -> Column:
    """Blocks of ``width`` turn numbers; missing numbers come first."""
    return F.coalesce(F.floor(F.col(turn) / width).cast("long"), F.lit(-(2**63) + 1))
