"""How far two distributions of a measurement lie apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ranges of values that are summed side by side.
RANGES = 64


def long_form(rows: DataFrame, features: list[str], keep: list[str]) -> DataFrame:
    """Count the values of every feature: ``*keep, feature, value, n``."""
    each = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])).alias("v")
    return rows.select(*keep, each).groupBy(*keep, "v.feature", "v.value").agg(F.count(F.lit(1)).alias("n"))


def _running(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``upto``, the rows with this value or a smaller one, and ``total``, within ``keys``.

    ``range`` rises with the value, so each range is summed in its own task.
    """
    ranges = counts.groupBy(*keys, "range").agg(F.sum("n").alias("own"))
    lower = Window.partitionBy(*keys).orderBy("range")
    ranges = ranges.select(*keys, "range", (F.sum("own").over(lower) - F.col("own")).alias("below"), F.sum("own").over(Window.partitionBy(*keys)).alias("total"))
    within = F.sum("n").over(Window.partitionBy(*keys, "range").orderBy("value"))
    return counts.withColumn("within", within).join(ranges, [*keys, "range"]).withColumn("upto", F.col("below") + F.col("within")).drop("within", "below")


def largest_distances(sample: DataFrame, base: DataFrame, features: list[str], group: str) -> DataFrame:
    """For every ``group`` of ``sample`` and every feature: ``messages`` and ``distance``.

    The distance is the largest difference, over all numbers x, between the
    shares of values up to x in the group and in ``base`` (two-sample
    Kolmogorov-Smirnov); null without base rows.  Between two values of a group
    its share stays the same, so the base is only needed at each value and just below.
    """
    groups, known = long_form(sample, features, [group]), long_form(base, features, [])
    values = known.unionByName(groups.select("feature", "value", F.lit(0).cast("long").alias("n"))).groupBy("feature", "value").agg(F.sum("n").alias("n"))
    bounds = values.groupBy("feature").agg(F.percentile_approx("value", [i / RANGES for i in range(1, RANGES)], 1000).alias("bounds"))
    range_of = F.size(F.filter("bounds", lambda b: b < F.col("value"))).alias("range")
    # one row for each feature
    base_share = _running(values.join(F.broadcast(bounds), "feature").select("feature", "value", "n", range_of), ["feature"]) \
        .select("feature", "value", "range", (F.col("upto") / F.nullif("total", F.lit(0))).alias("base_upto"),
                ((F.col("upto") - F.col("n")) / F.nullif("total", F.lit(0))).alias("base_below"))
    own = _running(groups.join(base_share, ["feature", "value"]), [group, "feature"])
    apart = F.greatest(F.abs(F.col("upto") / F.col("total") - F.col("base_upto")),
                       F.abs((F.col("upto") - F.col("n")) / F.col("total") - F.col("base_below")))
    return own.groupBy(group, "feature").agg(F.sum("n").alias("messages"), F.round(F.max(apart), 6).alias("distance"))
