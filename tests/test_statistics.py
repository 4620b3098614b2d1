"""Pearson and ANOVA tests: statistics from moments and p-values against closed forms."""

from __future__ import annotations

import math

import numpy as np

from demandlake.operators.significance import anova_tests, pearson_tests


def test_pearson_with_one_degree_of_freedom_matches_the_cauchy_tail(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (3.0, 2.5)], "x double, y double")
    row = pearson_tests(df, ["x"], "y").first()
    r = float(np.corrcoef([1, 2, 3], [1, 3, 2.5])[0, 1])
    t = r * math.sqrt(1 / (1 - r * r))
    assert math.isclose(row.statistic, r, rel_tol=1e-12)
    assert row.n == 3 and row.df2 == 1
    assert math.isclose(row.p_value, 1 - 2 / math.pi * math.atan(abs(t)), rel_tol=1e-9)


def test_constant_column_gives_null_statistic_without_failing(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 3.0), (1.0, 2.5), (None, 4.0)], "x double, y double")
    row = pearson_tests(df, ["x"], "y").first()
    assert row.statistic is None and row.p_value is None and row.n == 3


def test_anova_two_groups_of_two_matches_the_f_1_1_tail(spark):
    # Two groups of two rows: df1 = 1, df2 = 2; check F against a direct computation,
    # and the p-value of F(1, 2): P(F > f) = 1 - sqrt(f / (f + 2)).
    rows = [("a", 1.0), ("a", 2.0), ("b", 4.0), ("b", 6.0), (None, 100.0)]
    df = spark.createDataFrame(rows, "g string, y double")
    row = anova_tests(df, ["g"], "y").first()
    grand = (1 + 2 + 4 + 6) / 4
    ssb = 2 * (1.5 - grand) ** 2 + 2 * (5 - grand) ** 2
    ssw = (0.25 + 0.25) + (1 + 1)
    f = (ssb / 1) / (ssw / 2)
    assert (row.n, row.df1, row.df2) == (4, 1, 2)
    assert math.isclose(row.statistic, f, rel_tol=1e-12)
    assert math.isclose(row.p_value, 1 - math.sqrt(f / (f + 2)), rel_tol=1e-9)


def test_anova_with_one_level_is_undefined(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0)], "g string, y double")
    row = anova_tests(df, ["g"], "y").first()
    assert row.statistic is None and row.p_value is None and row.df1 == 0


def test_tests_run_per_key_in_one_pass(spark):
    rows = [(k, float(i), float(i * (k + 1) + (i % 3))) for k in (1, 2) for i in range(20)]
    df = spark.createDataFrame(rows, "k long, x double, y double")
    got = {r.k: r.statistic for r in pearson_tests(df, ["x"], "y", keys=["k"]).collect()}
    for k in (1, 2):
        xs = [x for kk, x, _ in rows if kk == k]
        ys = [y for kk, _, y in rows if kk == k]
        assert math.isclose(got[k], float(np.corrcoef(xs, ys)[0, 1]), rel_tol=1e-9)


def test_columns_are_picked_by_type(spark):
    from demandlake.operators.profiling import select_by_type

    df = spark.createDataFrame([(1, 2.0, "a", None)], "id long, x double, s string, t timestamp_ntz")
    assert select_by_type(df, "numeric", ["id"]) == ["x"]
    assert select_by_type(df, "text") == ["s"]
