"""What rain does to sales: a regression within stores and weekdays, mix shifts and what-if rain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvia.operators.model import FEATURES, SalesForest, forest_input, score
from pluvia.sources.lake import ensure_checkpoint_dir

#: Factor on the observed rain per scenario.
RAIN_SCENARIOS = {"dry": 0.0, "observed": 1.0, "double": 2.0}
#: Share of the variation of sales below which what a slope leaves over is rounding noise.
PERFECT_FIT = 1e-12


def rain_significance(store_days: DataFrame, dim_store_df: DataFrame) -> DataFrame:
    """Per region, the slope of daily lines on daily mean rain with its standard error and t value.

    ``store_days`` holds one row per store and day.  Both values are taken as
    deviations from their mean on the same weekday at the same store, so store size
    and the weekly pattern do not count as effects of rain.  Each store and weekday
    gives one row of centred sums, and the regions add these up; no row is joined
    back to a mean.  Days without rain data are left out.
    """
    lines, rain = F.col("lines").cast("double"), F.col("rain_avg")
    cells = store_days.where(rain.isNotNull()).groupBy("store_id", F.dayofweek("day").alias("weekday")).agg(
        F.count(F.lit(1)).alias("n"),
        (F.count(F.lit(1)) * F.covar_pop(rain, lines)).alias("xy"),
        F.when(F.min(rain) < F.max(rain), F.count(F.lit(1)) * F.var_pop(rain)).otherwise(0.0).alias("xx"),
        (F.count(F.lit(1)) * F.var_pop(lines)).alias("yy"),
    )
    sums = cells.join(dim_store_df.select("store_id", "region_id"), "store_id", "left").groupBy("region_id").agg(
        F.sum("n").alias("store_days"), F.count(F.lit(1)).alias("cells"), *[F.sum(c).alias(c) for c in ("xy", "xx", "yy")]
    )
    left_over = F.col("yy") - F.col("slope") * F.col("xy")
    freedom = F.col("store_days") - F.col("cells") - 1
    error = F.sqrt(F.when(left_over > PERFECT_FIT * F.col("yy"), left_over).otherwise(0.0) / freedom / F.col("xx"))
    return (
        sums.withColumn("slope", F.try_divide("xy", "xx"))
        .withColumn("std_error", F.when(F.col("slope").isNotNull() & (freedom >= 1), error))
        .select("region_id", "store_days", "cells", "slope", "std_error", F.try_divide("slope", "std_error").alias("t_value"))
    )


def rain_mix_shift(lines: DataFrame) -> DataFrame:
    """Each channel's and product's share of the lines on wet days beside its share on dry days.

    A day is wet when the store's sensor measured any rain.  Lines without rain data
    are left out; NULL ids are a member of their own.  Lines are counted once per
    channel and product, and both dimensions and the totals come from these counts.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    counts = lines.where("rain_max IS NOT NULL").groupBy("channel_id", "product_id").agg(
        F.count_if(F.col("rain_max") > 0).alias("wet"), F.count_if(F.col("rain_max") <= 0).alias("dry")
    ).checkpoint()
    members = F.explode(F.array(*[
        F.struct(F.lit(name).alias("dimension"), F.col(column).cast("bigint").alias("member_id"))
        for name, column in (("channel", "channel_id"), ("product", "product_id"))
    ]))
    by_member = counts.select(members.alias("member"), "wet", "dry").groupBy("member.dimension", "member.member_id").agg(
        F.sum("wet").alias("wet_lines"), F.sum("dry").alias("dry_lines")
    )
    all_wet, all_dry = counts.agg(F.coalesce(F.sum("wet"), F.lit(0)), F.coalesce(F.sum("dry"), F.lit(0))).first()
    return by_member.select(
        "dimension", "member_id", "wet_lines", "dry_lines",
        (100.0 * F.try_divide("wet_lines", F.lit(all_wet))).alias("wet_share_pct"),
        (100.0 * F.try_divide("dry_lines", F.lit(all_dry))).alias("dry_share_pct"),
    )


def rain_scenarios(forest: SalesForest, rows: DataFrame) -> DataFrame:
    """Predicted lines per region if it had not rained, as it rained, and with twice the rain.

    ``rows`` carry the model's feature array; only its two rain values change.
    """
    rain = [FEATURES.index("rain_avg"), FEATURES.index("rain_max")]
    scenarios = F.explode(F.array(*[F.struct(F.lit(s).alias("scenario"), F.lit(x).alias("factor")) for s, x in RAIN_SCENARIOS.items()]))
    changed = rows.select("features", scenarios.alias("s")).select(
        F.col("s.scenario").alias("scenario"),
        F.get("features", F.lit(FEATURES.index("region_id"))).cast("bigint").alias("region_id"),
        F.transform("features", lambda x, i: F.when(i.isin(rain), x * F.col("s.factor")).otherwise(x)).alias("features"),
    )
    # rows that the forest cannot tell apart are scored once
    alike = forest_input(changed, forest.limits).groupBy("region_id", "scenario", "forest_features").agg(F.count(F.lit(1)).alias("n"))
    totals = score(forest, alike).groupBy("region_id", "scenario").agg(
        F.sum("n").alias("rows"), F.sum(F.col("n") * F.col("predicted")).alias("predicted_total")
    )
    return totals.groupBy("region_id").agg(  # three rows per region
        F.collect_list(F.struct("scenario", "rows", "predicted_total")).alias("found"),
        F.max(F.when(F.col("scenario") == "observed", F.col("predicted_total"))).alias("observed"),
    ).select("region_id", "observed", F.inline("found")).select(
        "region_id", "scenario", "rows", "predicted_total",
        F.coalesce(100.0 * F.try_divide(F.col("predicted_total") - F.col("observed"), F.col("observed")), F.lit(0.0)).alias("change_pct"),
    )
