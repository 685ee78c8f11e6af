"""Frequent itemset mining with FP-Growth."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.execution import materialize, estimate_task_count


def mine_itemsets(
    purchases: DataFrame, basket_col: str, item_col: str, min_support: Fraction
) -> DataFrame:
    """Return ``items, n_baskets, support`` for every itemset of two or more items that meets ``min_support``.

    Infrequent items are pruned before baskets are collected. This bounds the size of any basket by the number
    of frequent items, which is at most the mean basket size divided by ``min_support``.
    """
    basket_items = materialize(
        purchases.select(basket_col, item_col).dropna().distinct()
    )
    n_baskets = basket_items.select(basket_col).distinct().count()
    min_count = math.ceil(n_baskets * min_support)
    frequent = basket_items.groupBy(item_col).count().where(F.col("count") >= min_count)
    baskets = (
        basket_items.join(frequent, item_col, "left_semi")
        .groupBy(basket_col)
        .agg(F.collect_list(item_col).alias("items"))
    )
    baskets = materialize(baskets.where(F.size("items") >= 2).select("items"))

    n_eligible = baskets.count()
    if n_eligible < max(min_count, 1):
        itemsets = baskets.limit(0).withColumn("freq", F.lit(0).cast("bigint"))
    else:
        # MLlib uses ceil(minSupport * count) as its threshold, so subtracting 0.5 yields exactly min_count.
        fp_growth = FPGrowth(
            minSupport=(min_count - 0.5) / n_eligible,
            numPartitions=estimate_task_count(basket_items.sparkSession),
        )
        itemsets = fp_growth.fit(baskets).freqItemsets.where(F.size("items") >= 2)
    return itemsets.select(
        F.sort_array("items").alias("items"),
        F.col("freq").alias("n_baskets"),
        F.try_divide("freq", F.lit(n_baskets)).alias("support"),
    )
