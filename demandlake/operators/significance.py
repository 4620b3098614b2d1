"""Pearson correlation and one-way ANOVA tests from aggregate moments.

Each test is one partial aggregation: ``regr_*`` moments for Pearson, and
per-level count, mean and population variance for ANOVA. Many columns (and
many series, through ``keys``) are tested in the same pass by unpivoting
them first. P-values come from the regularized incomplete beta function.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandlake.functions.stats import f_upper_tail, pearson_p_value

RESULT_COLUMNS = ["column_name", "test", "n", "statistic", "df1", "df2", "p_value"]


def pearson_tests(df: DataFrame, cols: Sequence[str], target: str, keys: Sequence[str] = ()) -> DataFrame:
    """Correlation of each column with ``target`` over rows where both are non-null."""
    keys = list(keys)
    long = df.select(
        *keys, F.col(target).cast("double").alias("_y"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("_x"))
                            for c in cols])).alias("_p"),
    ).select(*keys, "_y", "_p.*")
    pair = F.col("_x").isNotNull() & F.col("_y").isNotNull()
    m = long.groupBy(*keys, "column_name").agg(
        F.regr_count("_y", "_x").alias("n"), F.regr_sxx("_y", "_x").alias("sxx"),
        F.regr_syy("_y", "_x").alias("syy"), F.regr_sxy("_y", "_x").alias("sxy"),
        F.min(F.when(pair, F.col("_x"))).alias("x_lo"), F.max(F.when(pair, F.col("_x"))).alias("x_hi"),
        F.min(F.when(pair, F.col("_y"))).alias("y_lo"), F.max(F.when(pair, F.col("_y"))).alias("y_hi"),
    )
    # A constant column has no correlation; the moment sums alone can leave
    # rounding residue instead of an exact zero, so constancy is tested exactly.
    varies = (F.col("x_lo") < F.col("x_hi")) & (F.col("y_lo") < F.col("y_hi"))
    r = F.when(varies & (F.col("sxx") > 0) & (F.col("syy") > 0),
               F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))
    # greatest and least skip NULLs, so clamp only a defined r.
    r = F.when(r.isNotNull(), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r)))
    return m.select(
        *keys, "column_name", F.lit("pearson").alias("test"), F.col("n").cast("long").alias("n"),
        r.alias("statistic"), F.lit(None).cast("int").alias("df1"),
        (F.col("n") - 2).cast("long").alias("df2"),
    ).withColumn("p_value", pearson_p_value(F.col("statistic"), F.col("n")))


def anova_tests(df: DataFrame, cols: Sequence[str], target: str, keys: Sequence[str] = ()) -> DataFrame:
    """One-way ANOVA of ``target`` across the non-null levels of each column."""
    keys = list(keys)
    long = df.select(
        *keys, F.col(target).cast("double").alias("_y"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("_g"))
                            for c in cols])).alias("_p"),
    ).select(*keys, "_y", "_p.*")
    # NULL levels and targets count for nothing, but a column that has only those still gets its row.
    value = F.when(F.col("_g").isNotNull(), F.col("_y"))
    lv = long.groupBy(*keys, "column_name", "_g").agg(
        F.count(value).alias("ni"), F.avg(value).alias("mi"), F.var_pop(value).alias("vi")
    )
    w = Window.partitionBy(*keys, "column_name")
    lv = lv.withColumn("grand", F.sum(F.col("ni") * F.col("mi")).over(w) / F.sum("ni").over(w))
    t = lv.groupBy(*keys, "column_name").agg(
        F.sum("ni").alias("n"), F.count_if(F.col("ni") > 0).alias("k"),
        F.sum(F.col("ni") * F.pow(F.col("mi") - F.col("grand"), 2)).alias("ssb"),
        F.sum(F.col("ni") * F.col("vi")).alias("ssw"),
    )
    df1, df2 = F.when(F.col("k") > 0, F.col("k") - 1), F.when(F.col("k") > 0, F.col("n") - F.col("k"))
    ok = (F.col("k") >= 2) & (df2 > 0) & (F.col("ssw") > 0)
    f = F.when(ok, (F.col("ssb") / df1) / (F.col("ssw") / df2))
    out = t.select(
        *keys, "column_name", F.lit("anova").alias("test"), F.col("n").cast("long").alias("n"),
        f.alias("statistic"), df1.cast("int").alias("df1"), df2.cast("long").alias("df2"),
    )
    return out.withColumn("p_value", f_upper_tail(F.col("statistic"), F.col("df1"), F.col("df2")))


def significance(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str], target: str,
                 keys: Sequence[str] = ()) -> DataFrame:
    """Pearson rows for ``numeric`` and ANOVA rows for ``categorical``, in one schema.

    Without ``keys`` every column has its row, even if the table is empty.
    """
    found = pearson_tests(df, numeric, target, keys).unionByName(anova_tests(df, categorical, target, keys))
    if keys:
        return found
    names = [(c, "pearson") for c in numeric] + [(c, "anova") for c in categorical]
    every = df.sparkSession.createDataFrame(names, "column_name string, test string")
    return every.join(found, ["column_name", "test"], "left").fillna(0, ["n"]).select(*RESULT_COLUMNS)
