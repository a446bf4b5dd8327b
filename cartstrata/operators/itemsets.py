"""Mine frequent itemsets of any size and derive association rules from them.

The search is level-wise, as in Apriori (Agrawal and Srikant, 1994). Each level is counted with
map-side partial aggregation, so unlike in FP-growth, no task holds all baskets of a popular item.

Each level outputs *prefix groups*, identified by ``family``: the frequent itemsets of one basket
that differ only in their last item. Each pair of itemsets in a group forms a candidate for the next
level, so earlier levels are never traversed again.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    col,
    collect_list,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
)

from cartstrata.operators.joins import join_on, union_all
from cartstrata.operators.pairs import count_items
from cartstrata.operators.skew import repartition_by_size
from cartstrata.operators.sums import roll_up_sums
from cartstrata.sources.scratch import materialize


def frequent_itemsets(
    basket_items: DataFrame, min_share: float, min_count: int
) -> DataFrame:
    """Return itemsets with support of at least ``min_share`` and at least ``min_count`` baskets.

    ``basket_items`` is a materialized table of distinct ``basket`` and ``item`` rows. The result
    has the sorted ``itemset``, its ``basket_count`` and its ``support`` (fraction of all baskets).
    """
    num_baskets = basket_items.select("basket").distinct().count()
    threshold = max(min_count, math.ceil(Fraction(str(min_share)) * num_baskets))
    is_frequent = col("basket_count") >= threshold

    frequent_items = count_items(basket_items).filter(is_frequent)
    levels = [
        _materialize_level(
            frequent_items.withColumns({"parent": _root(), "itemset": array("item")})
        )
    ]
    baskets = basket_items.select(
        col("basket").alias("family"), "item", lit(1).alias("copies")
    )
    prefix_groups = _group_by_parent(baskets, levels[0], ["item"])
    while not prefix_groups.isEmpty():
        candidates = _generate_candidates(prefix_groups)
        counts = candidates.groupBy("parent", "item").agg(
            F.sum("copies").alias("basket_count")
        )
        parents = levels[-1].select(col("node").alias("parent"), "itemset")
        next_level = join_on(counts.filter(is_frequent), parents, ["parent"])
        itemset = array_append("itemset", col("item"))
        levels.append(_materialize_level(next_level.withColumn("itemset", itemset)))
        prefix_groups = _group_by_parent(candidates, levels[-1], ["parent", "item"])
    support = try_divide("basket_count", lit(num_baskets))
    return union_all(levels).select("itemset", "basket_count", support.alias("support"))


def association_rules(itemsets: DataFrame, min_confidence: float) -> DataFrame:
    """Generate association rules that have a single-item consequent and meet ``min_confidence``."""
    rules = itemsets.filter(size("itemset") > 1).select(
        "itemset", "basket_count", explode("itemset").alias("consequent")
    )
    rules = rules.withColumn("antecedent", array_remove("itemset", col("consequent")))
    antecedents = itemsets.select("itemset", "basket_count").toDF(
        "antecedent", "antecedent_count"
    )
    consequents = itemsets.filter(size("itemset") == 1).select(
        col("itemset")[0].alias("consequent"), "support"
    )
    rules = join_on(
        join_on(rules, antecedents, ["antecedent"]), consequents, ["consequent"]
    )
    confidence = col("basket_count") / col("antecedent_count")
    return rules.filter(confidence >= min_confidence).select(
        "antecedent",
        "consequent",
        "basket_count",
        confidence.alias("confidence"),
        (confidence / col("support")).alias("lift"),
    )


def _root() -> Column:
    """Return the node ID of the empty itemset, which is the parent of all 1-itemsets."""
    return lit(-1).cast("long")


def _materialize_level(itemsets: DataFrame) -> DataFrame:
    """Materialize itemsets with a surrogate ``node`` ID, so joins carry a long, not an array."""
    return materialize(itemsets.withColumn("node", monotonically_increasing_id()))


def _group_by_parent(
    candidates: DataFrame, level: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Group each basket's itemsets by parent and deduplicate identical groups, keeping a count.

    At most (mean basket size / min_share) items can be frequent, which bounds the group size.
    """
    max_rows = level.agg(F.sum("basket_count")).first()[0] or 0
    occurrences = repartition_by_size(
        join_on(candidates, level, join_keys), ["family", "parent"], max_rows
    )
    members = sort_array(collect_list(struct("item", "node"))).alias("members")
    prefix_groups = occurrences.groupBy("family", "parent", "copies").agg(members)
    deduplicated = roll_up_sums(
        prefix_groups.filter(size("members") > 1).groupBy("members"), ["copies"]
    )
    return materialize(deduplicated.withColumn("family", monotonically_increasing_id()))


def _generate_candidates(prefix_groups: DataFrame) -> DataFrame:
    """Extend each itemset (``parent``) with the last ``item`` of each later one in its group."""
    members = prefix_groups.select("*", posexplode("members").alias("index", "member"))
    extension_item = explode(F.slice("members.item", col("index") + 2, size("members")))
    parent = col("member.node").alias("parent")
    return members.select("family", "copies", parent, extension_item.alias("item"))
