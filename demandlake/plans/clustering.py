"""Clustering one year's temperatures: k-means, Ward, and how even their clusters are.

The values are the temperatures of the clean readings of one year, one per
row, NULLs dropped. Spark reduces them to distinct values with counts first
(see :mod:`operators.clustering`), so both methods cost the same whatever
the number of readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlake.functions.timestamps import in_year
from demandlake.operators.clustering import (
    cluster_profile, kmeans_assignments, size_stddev, value_counts, ward_assignments,
)
from demandlake.plans.cleaning import clean_rows
from demandlake.session import cut_lineage

DEFAULT_YEAR = 2017
SWEEP_KS = (2, 3, 4, 12)


def temperature_summary(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """(value, weight): distinct temperatures of the year's clean readings with their row counts."""
    rows = clean_rows(spark, root).where(in_year("ts", year))
    return cut_lineage(value_counts(rows, "temp"))


def kmeans_temperature(spark: SparkSession, root: str, k: int = 3, year: int = DEFAULT_YEAR) -> DataFrame:
    """k-means clusters of the year's temperatures: centre, size and range, by ascending centre."""
    prof = cluster_profile(kmeans_assignments(temperature_summary(spark, root, year), k))
    return prof.select("cluster", F.col("mean_value").alias("centre"), "n",
                       F.col("min_value").alias("min_temp"), F.col("max_value").alias("max_temp"))


def ward_temperature(spark: SparkSession, root: str, k: int = 3, year: int = DEFAULT_YEAR) -> DataFrame:
    """Ward agglomerative clusters of the year's temperatures: size, range and mean."""
    summary = temperature_summary(spark, root, year)
    prof = cluster_profile(ward_assignments(summary, [k]).join(summary, "value").drop("k"))
    return prof.select("cluster", "n", F.col("min_value").alias("min_temp"), F.col("max_value").alias("max_temp"),
                       F.col("mean_value").alias("mean_temp"))


def temperature_cluster_sweep(spark: SparkSession, root: str, ks: Sequence[int] = SWEEP_KS,
                              year: int = DEFAULT_YEAR) -> DataFrame:
    """Cluster-size standard deviation of k-means and Ward for each k."""
    summary = temperature_summary(spark, root, year)
    parts = []
    for k in ks:
        prof = cluster_profile(kmeans_assignments(summary, k))
        parts.append(size_stddev(prof, k).select(F.lit("kmeans").alias("method"), F.lit(k).alias("k"),
                                                 "size_stddev"))
    ward = ward_assignments(summary, ks).join(summary, "value")
    ward_prof = cluster_profile(ward, ["k"])
    for k in ks:
        parts.append(size_stddev(ward_prof.where(F.col("k") == k), k).select(
            F.lit("ward").alias("method"), F.lit(k).alias("k"), "size_stddev"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("method", F.col("k").cast("int").alias("k"), "size_stddev")
