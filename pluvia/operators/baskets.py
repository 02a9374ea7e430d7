"""Products bought together: frequent sets of two and three, as association rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvia.sources.lake import ensure_checkpoint_dir


def _one_longer(sets: Column, items: Column) -> Column:
    """Every set of ``sets`` with one more, later item of the sorted array ``items``."""
    return F.flatten(F.transform(sets, lambda s: F.transform(
        F.filter(items, lambda x: x > F.element_at(s, -1)), lambda x: F.concat(s, F.array(x)))))


def basket_rules(ticket_lines: DataFrame, per_mille: int = 1) -> DataFrame:
    """Rules "who buys these also buys that" of all sets in at least ``per_mille`` thousandths of the baskets.

    A basket is the set of products on one invoice.  Equal baskets are counted once with
    their number, and products that are too rare on their own leave the baskets before
    sets are formed, as no set with them can be frequent.
    """
    ensure_checkpoint_dir(ticket_lines.sparkSession)
    lines = ticket_lines.where("product_id IS NOT NULL")
    baskets = lines.groupBy("invoice_id").agg(F.sort_array(F.collect_set("product_id")).alias("items"))
    baskets = baskets.groupBy("items").agg(F.count("*").alias("baskets")).checkpoint()
    total = baskets.agg(F.sum("baskets")).first()[0] or 0
    frequent = F.col("baskets") * 1000 >= total * per_mille

    single = baskets.select(F.explode("items").alias("item"), "baskets").groupBy("item").agg(F.sum("baskets").alias("baskets")).where(frequent)
    kept = baskets.select(F.monotonically_increasing_id().alias("kind"), "items", "baskets").select("kind", F.explode("items").alias("item"), "baskets")
    items = kept.join(single.select("item"), "item").groupBy("kind").agg(
        F.sort_array(F.collect_set("item")).alias("items"), F.first("baskets").alias("baskets"))
    ones = F.transform("items", lambda x: F.array(x))
    sets = items.withColumn("twos", _one_longer(ones, F.col("items"))).select(
        F.explode(F.concat(ones, "twos", _one_longer(F.col("twos"), F.col("items")))).alias("set"), "baskets")
    counts = sets.groupBy("set").agg(F.sum("baskets").alias("baskets")).where(frequent).checkpoint()

    rules = counts.where(F.size("set") > 1).select("set", "baskets", F.explode("set").alias("then_product"))
    rules = rules.withColumn("others", F.array_remove("set", F.col("then_product")))
    others = counts.select(F.col("set").alias("others"), F.col("baskets").alias("with_others"))
    alone = counts.where(F.size("set") == 1).select(F.col("set")[0].alias("then_product"), F.col("baskets").alias("with_then"))
    confidence = F.col("baskets") / F.col("with_others")
    return rules.join(others, "others").join(alone, "then_product").select(
        F.col("others")[0].alias("if_product"), F.get("others", F.lit(1)).alias("and_product"), "then_product", "baskets",
        (F.col("baskets") / F.lit(total)).alias("support"), confidence.alias("confidence"),
        (confidence / (F.col("with_then") / F.lit(total))).alias("lift"))
