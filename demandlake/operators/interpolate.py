"""Linear interpolation of gaps by row position within each series.

Rows count as equally spaced: a row's position is its rank in the series
order. A NULL between two values takes the straight-line value between them
by position, NULLs after the last value take that value, and NULLs before the
first value stay NULL.

A task reads its series in order, batch by batch (:func:`fill_in_order`), and holds only the
rows since the earliest gap that is still open. So every row is exchanged and sorted once.

A series that is too long for one task can be cut into buckets of a monotone key, such as
calendar weeks of the row's hour:

1. Inside a bucket, rows get a row number and the nearest non-null value on
   each side (one ascending and one descending running frame).
2. A small table with one row per bucket holds the bucket's row count and its
   first and last non-null points. A window over that table gives each bucket
   its offset (rows in earlier buckets) and the nearest non-null point in an
   earlier and in a later bucket.
3. Rows join their bucket's row and take the in-bucket neighbours, falling
   back on the carried ones.

A task then holds at most one bucket of rows, but the rows are computed twice. The next
non-null point is found with ``last`` over a descending frame, which is linear; ``first``
over an unbounded-following frame is not.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def week_bucket(ts: str = "ts", days: int = 7) -> Column:
    """Bucket number of fixed ``days``-long calendar spans, monotone in ``ts``."""
    return F.floor(F.datediff(F.to_date(F.col(ts)), F.lit("1970-01-01")) / F.lit(days)).cast("long")


def _point(c: str, pos: str) -> Column:
    return F.when(F.col(c).isNotNull(), F.struct(F.col(pos).alias("p"), F.col(c).alias("x")))


def _line(c: str, pos: Column, prev: Column, nxt: Column) -> Column:
    slope_fill = prev["x"] + (nxt["x"] - prev["x"]) * (pos - prev["p"]) / (nxt["p"] - prev["p"])
    return F.coalesce(F.col(c), F.when(nxt.isNotNull(), slope_fill), prev["x"])


def _series_numbers(rows: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """0 for the rows of the first series, 1 for those of the next, and so on; NULL keys are equal."""
    new = np.zeros(rows.num_rows, dtype=bool)
    for key in keys:
        value = rows[key].combine_chunks()
        one, other = value[1:], value[:-1]
        differs = pc.or_(pc.fill_null(pc.not_equal(one, other), False), pc.not_equal(one.is_null(), other.is_null()))
        new[1:] |= differs.to_numpy(zero_copy_only=False)
    return np.cumsum(new)


def fill_in_order(batches: Iterator[pa.RecordBatch], cols: Sequence[str], keys: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Fill NULLs of the double columns ``cols`` in rows that come sorted by ``keys`` and position.

    The last row that was handed on stays in front of the next ones, with the last value known
    there: ``before`` has its place, counted from that row, and the value.
    """
    held, before, waiting = None, {}, 0

    def fill(rows: pa.Table, first: int, more: bool) -> tuple[pa.Table, int]:
        series, stop = _series_numbers(rows, keys), rows.num_rows
        neighbours = {}
        for c in cols:
            if not rows[c].null_count:
                continue
            known = rows[c].is_valid().to_numpy()
            gaps, points = np.flatnonzero(~known), np.flatnonzero(known)
            x = rows[c].to_numpy()[points]
            # Points outside the table stand for "none"; the value known before it belongs to its first series.
            place, value = before.get(c, (0, np.nan))
            at, x = np.concatenate(([place], points, [0])), np.concatenate(([value], x, [np.nan]))
            of = np.concatenate(([0 if c in before else -1], series[points], [-1]))
            right = np.searchsorted(points, gaps) + 1
            has_left, has_right = of[right - 1] == series[gaps], of[right] == series[gaps]
            neighbours[c] = gaps, at, x, right, has_left, has_right
            if more:  # the last series may go on, with the value that its gaps wait for
                still_open = gaps[has_left & ~has_right & (series[gaps] == series[-1])]
                stop = min([stop, *still_open[:1].tolist()])
        done = rows
        for c, (gaps, at, x, right, has_left, has_right) in neighbours.items():
            left = right - 1
            with np.errstate(invalid="ignore", divide="ignore"):
                line = x[left] + (x[right] - x[left]) * (gaps - at[left]) / (at[right] - at[left])
            filled = rows[c].to_numpy().copy()
            empty = np.zeros(len(filled), dtype=bool)
            filled[gaps], empty[gaps] = np.where(has_right, line, x[left]), ~has_left
            done = done.set_column(done.column_names.index(c), c, pa.array(filled, mask=empty))
        if more:
            for c in cols:
                known = np.flatnonzero(rows[c].is_valid().to_numpy()[:stop] & (series[:stop] == series[stop - 1]))
                if len(known):
                    before[c] = int(known[-1]) - stop + 1, rows[c][int(known[-1])].as_py()
                elif c in before and series[stop - 1] == 0:
                    before[c] = before[c][0] - stop + 1, before[c][1]
                else:
                    before.pop(c, None)
        return done.slice(first, stop - first), stop

    first = 0  # 1 once a row that was handed on stands in front
    for batch in batches:
        if not batch.num_rows:
            continue
        new = pa.Table.from_batches([batch])
        held = new if held is None else pa.concat_tables([held, new])
        if held.num_rows < 2 * waiting:  # a long gap is not looked at again for every batch
            continue
        done, stop = fill(held, first, more=True)
        yield from done.to_batches()
        held, first = held.slice(stop - 1), 1
        waiting = held.num_rows
    if held is not None:
        yield from fill(held, first, more=False)[0].to_batches()


def interpolate_linear(df: DataFrame, cols: Sequence[str], keys: Sequence[str], order: Sequence[str],
                       bucket: Column | None = None) -> DataFrame:
    """Fill NULLs of ``cols`` linearly by position within each ``keys`` series.

    ``order`` must be unique within a series. With ``bucket``, which must be non-decreasing in
    ``order`` within a series, no task has to read a whole series.
    """
    if bucket is not None:
        return _interpolate_in_buckets(df, cols, keys, order, bucket)
    rows = df.withColumns({c: F.col(c).cast("double") for c in cols})
    schema = StructType([StructField(f.name, f.dataType) for f in rows.schema.fields])
    ordered = rows.repartition(*keys).sortWithinPartitions(*keys, *order)
    return ordered.mapInArrow(lambda batches: fill_in_order(batches, cols, keys), schema)


def _interpolate_in_buckets(df: DataFrame, cols: Sequence[str], keys: Sequence[str], order: Sequence[str], bucket: Column) -> DataFrame:
    keys, order = list(keys), list(order)
    seg_keys = [*keys, "_b"]
    w_up = Window.partitionBy(*seg_keys).orderBy(*[F.col(o).asc() for o in order])
    w_down = Window.partitionBy(*seg_keys).orderBy(*[F.col(o).desc() for o in order])
    running = (Window.unboundedPreceding, Window.currentRow)

    rows = df.withColumn("_b", bucket).withColumn("_r", F.row_number().over(w_up))
    rows = rows.withColumns({f"_pin_{c}": F.last(_point(c, "_r"), ignorenulls=True).over(
        w_up.rowsBetween(*running)) for c in cols})
    rows = rows.withColumns({f"_nin_{c}": F.last(_point(c, "_r"), ignorenulls=True).over(
        w_down.rowsBetween(*running)) for c in cols})

    seg_aggs = [F.count(F.lit(1)).alias("_n")]
    for c in cols:
        seg_aggs += [F.min(_point(c, "_r")).alias(f"_sf_{c}"), F.max(_point(c, "_r")).alias(f"_sl_{c}")]
    segs = rows.groupBy(*seg_keys).agg(*seg_aggs)

    w_seg = Window.partitionBy(*keys).orderBy("_b")
    segs = segs.withColumn("_off", F.coalesce(F.sum("_n").over(w_seg.rowsBetween(Window.unboundedPreceding, -1)),
                                              F.lit(0)))
    before = w_seg.rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*keys).orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carried = []
    for c in cols:
        def absolute(s):
            return F.when(F.col(s).isNotNull(),
                          F.struct((F.col("_off") + F.col(f"{s}.p")).alias("p"), F.col(f"{s}.x").alias("x")))
        segs = segs.withColumn(f"_cp_{c}", F.last(absolute(f"_sl_{c}"), ignorenulls=True).over(before))
        segs = segs.withColumn(f"_cn_{c}", F.last(absolute(f"_sf_{c}"), ignorenulls=True).over(after))
        carried += [f"_cp_{c}", f"_cn_{c}"]
    segs = segs.select(*seg_keys, "_off", *carried)

    out = rows.join(segs, seg_keys, "inner")
    pos = F.col("_off") + F.col("_r")
    filled = {}
    for c in cols:
        def local(s):
            return F.when(F.col(s).isNotNull(),
                          F.struct((F.col("_off") + F.col(f"{s}.p")).alias("p"), F.col(f"{s}.x").alias("x")))
        prev = F.coalesce(local(f"_pin_{c}"), F.col(f"_cp_{c}"))
        nxt = F.coalesce(local(f"_nin_{c}"), F.col(f"_cn_{c}"))
        filled[c] = _line(c, pos, prev, nxt)
    out = out.withColumns(filled)
    return out.select(*df.columns)


def interpolate_linear_sql(table: str, cols: Sequence[str], keys: Sequence[str], order: Sequence[str],
                           output: Sequence[str]) -> str:
    """DuckDB text of the same fill with plain windows over whole series, to check the fill.

    ``output`` lists the columns to return, in order.
    """
    part, ordr = ", ".join(keys), ", ".join(order)
    w_prev = f"PARTITION BY {part} ORDER BY {ordr} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    w_next = f"PARTITION BY {part} ORDER BY {ordr} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING"
    inner = []
    for c in cols:
        inner += [
            f"max(CASE WHEN {c} IS NOT NULL THEN _rn END) OVER ({w_prev}) AS _p0_{c}",
            f"last_value({c} IGNORE NULLS) OVER ({w_prev}) AS _x0_{c}",
            f"min(CASE WHEN {c} IS NOT NULL THEN _rn END) OVER ({w_next}) AS _p1_{c}",
            f"first_value({c} IGNORE NULLS) OVER ({w_next}) AS _x1_{c}",
        ]
    filled = {
        c: (f"coalesce({c}, CASE WHEN _p1_{c} IS NOT NULL THEN _x0_{c} + (_x1_{c} - _x0_{c}) * (_rn - _p0_{c}) "
            f"/ (_p1_{c} - _p0_{c}) END, _x0_{c}) AS {c}")
        for c in cols
    }
    numbered = f"(SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY {ordr}) AS _rn FROM {table})"
    select = ", ".join(filled.get(c, c) for c in output)
    return f"SELECT {select} FROM (SELECT *, {', '.join(inner)} FROM {numbered})"
