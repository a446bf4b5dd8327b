"""Co-purchase analysis of products, aisles and departments. All counts are exact."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, size

from cartstrata.operators.graph import connected_components, page_rank
from cartstrata.operators.itemsets import association_rules, frequent_itemsets
from cartstrata.operators.joins import join_on, filter_not_null
from cartstrata.operators.pairs import count_pairs
from cartstrata.operators.skew import repartition_unless_skewed
from cartstrata.sources.scratch import materialize

# Co-occurrences in fewer baskets than this are treated as noise.
MIN_BASKETS = 10


def compute_product_affinity(
    lines: DataFrame, min_baskets: int = MIN_BASKETS
) -> DataFrame:
    """Compute both confidences and lift for product pairs in at least ``min_baskets`` baskets."""
    basket_items = _get_basket_products(lines)
    total_baskets = basket_items.agg(count_distinct("basket")).scalar()
    pair_count = col("pair_count")
    return count_pairs(basket_items, min_baskets).select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        pair_count,
        (pair_count / col("count_a")).alias("confidence_a_to_b"),
        (pair_count / col("count_b")).alias("confidence_b_to_a"),
        (pair_count / col("count_a") / (col("count_b") / total_baskets)).alias("lift"),
    )


def compute_department_overlap(enriched_lines: DataFrame) -> DataFrame:
    """For each department pair, count the orders that include both and those with only one."""
    pair_count = col("pair_count")
    return count_pairs(
        _materialize_basket_items(enriched_lines, "department"), min_count=1
    ).select(
        col("item_a").alias("department_a"),
        col("item_b").alias("department_b"),
        pair_count.alias("shared_orders"),
        (col("count_a") - pair_count).alias("only_a_orders"),
        (col("count_b") - pair_count).alias("only_b_orders"),
        (pair_count / (col("count_a") + col("count_b") - pair_count)).alias(
            "overlap_share"
        ),
    )


def find_frequent_product_sets(
    lines: DataFrame, min_support: float = 0.002, min_baskets: int = MIN_BASKETS
) -> DataFrame:
    """Find frequent product itemsets of any size with support of at least ``min_support``."""
    return frequent_itemsets(
        _get_basket_products(lines), min_support, min_baskets
    ).select(
        col("itemset").alias("product_ids"),
        size("itemset").alias("set_size"),
        "basket_count",
        "support",
    )


def mine_aisle_rules(
    lines: DataFrame,
    products: DataFrame,
    min_support: float = 0.01,
    min_confidence: float = 0.5,
    min_baskets: int = MIN_BASKETS,
) -> DataFrame:
    """Mine association rules that predict another aisle from the aisles already in an order."""
    product_aisles = (
        filter_not_null(products, "aisle_id")
        .select("product_id", "aisle_id")
        .distinct()
    )
    basket_items = _materialize_basket_items(
        join_on(lines, product_aisles, ["product_id"]), "aisle_id"
    )
    rules = association_rules(
        frequent_itemsets(basket_items, min_support, min_baskets), min_confidence
    )
    return rules.withColumnsRenamed(
        {
            "antecedent": "if_aisles",
            "consequent": "then_aisle",
            "basket_count": "order_count",
        }
    )


def compute_product_page_rank(
    lines: DataFrame, min_baskets: int = MIN_BASKETS, iterations: int = 20
) -> DataFrame:
    """Compute PageRank on the co-purchase graph, weighting edges by shared basket count."""
    pairs = count_pairs(_get_basket_products(lines), min_baskets)
    edges = pairs.select("item_a", "item_b", "pair_count").toDF("a", "b", "weight")
    return page_rank(edges, iterations).toDF("product_id", "neighbour_count", "score")


def find_product_families(
    lines: DataFrame, min_baskets: int = MIN_BASKETS, max_union_ratio: int = 10
) -> DataFrame:
    """Find connected components of pairs with Jaccard similarity >= ``1 / max_union_ratio``."""
    pairs = count_pairs(_get_basket_products(lines), min_baskets)
    union_count = col("count_a") + col("count_b") - col("pair_count")
    strong_pairs = pairs.filter(col("pair_count") * max_union_ratio >= union_count)
    products = connected_components(
        strong_pairs.select("item_a", "item_b").toDF("a", "b")
    )
    products = products.toDF("product_id", "family_id")
    family_sizes = products.groupBy("family_id").agg(count("*").alias("family_size"))
    return join_on(products, family_sizes, ["family_id"])


def _get_basket_products(lines: DataFrame) -> DataFrame:
    return _materialize_basket_items(
        repartition_unless_skewed(filter_not_null(lines, "order_id"), "order_id"),
        "product_id",
    )


def _materialize_basket_items(lines: DataFrame, item_column: str) -> DataFrame:
    basket_items = (
        filter_not_null(lines, "order_id", item_column)
        .select("order_id", item_column)
        .distinct()
    )
    return materialize(basket_items.toDF("basket", "item"))
