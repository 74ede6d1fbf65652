"""What changed in stored views from each build to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions import round2
from tallyspark.operators.materialize import materialize
from tallyspark.operators.ranking import rank_within
from tallyspark.plans.views.jobs import distinct_rows
from tallyspark.sources.tables import view_catalog, view_rows

#: Rows of a build that are equal in these are one point.
POINT = ["category", "view", "x", "series"]


def consecutive_builds(catalog: DataFrame) -> DataFrame:
    """snapshot_id and previous_id of every build but the first, in the order in which builds were finished."""
    builds = catalog.groupBy("snapshot_id").agg(F.max("built_at").alias("built_at"))
    numbered = materialize(rank_within(builds, [], {"n": ["built_at", "snapshot_id"]}).select("snapshot_id", "n"))
    earlier = numbered.select(F.col("snapshot_id").alias("previous_id"), (F.col("n") + 1).alias("n"))
    return numbered.join(earlier, "n").select("snapshot_id", "previous_id")


def changed_points(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every point that a build added, removed or gave another value, with both values.

    A point's value is the sum of its rows.  Each row counts for its own build and for the one
    after it, so both values come from one aggregate, and no two builds are joined.
    """
    pairs = consecutive_builds(catalog)
    sides = pairs.select(
        "snapshot_id",
        "previous_id",
        F.explode(F.array(F.struct(F.col("snapshot_id").alias("own"), F.lit(True).alias("new")), F.struct(F.col("previous_id").alias("own"), F.lit(False).alias("new")))).alias("side"),
    ).select("snapshot_id", "previous_id", F.col("side.own").alias("own"), F.col("side.new").alias("new"))
    points = distinct_rows(rows).select(F.col("snapshot_id").alias("own"), *POINT, "y").join(sides, "own")
    both = points.groupBy("snapshot_id", "previous_id", *POINT).agg(
        F.bool_or(~F.col("new")).alias("before"),
        F.bool_or("new").alias("after"),
        round2(F.sum(F.when(~F.col("new"), F.col("y")))).alias("old_y"),
        round2(F.sum(F.when(F.col("new"), F.col("y")))).alias("new_y"),
    )
    status = F.when(~F.col("before"), "added").when(~F.col("after"), "removed").when(~F.col("old_y").eqNullSafe(F.col("new_y")), "changed")
    changed = both.withColumn("status", status).filter(F.col("status").isNotNull())
    return changed.select("snapshot_id", "previous_id", *POINT, "status", "old_y", "new_y")


def compare_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes between all stored builds."""
    return changed_points(view_rows(spark, data_dir), view_catalog(spark, data_dir))
