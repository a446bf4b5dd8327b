"""Substitute product recommendations.

Two signals each estimate how likely a shopper is to accept a substitute, and the higher score is
used:

* *Switches.* Between two consecutive visits to an aisle, a shopper drops one product and adds
  another. Only switches in excess of what the added product's popularity explains are evidence.
* *Kinds.* A kind is a group of products in one aisle whose names share a unigram or bigram. A
  product is scored by its share of that group's orders. The whole aisle is the broadest kind, so
  its best sellers are the fallback when there is no other evidence.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lag,
    lit,
    nullif,
    row_number,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from cartstrata.functions.text import distinct_words
from cartstrata.operators.joins import join_on, filter_not_null, union_all
from cartstrata.operators.ordered import ordered_scan
from cartstrata.operators.skew import (
    LARGE_GROUP_ROWS,
    transform_by_group_size,
    estimate_sizes,
    lookup_join,
    aggregate_and_join,
    repartition_by_size,
)
from cartstrata.plans.baskets import basket_contents
from cartstrata.sources.scratch import materialize

_USER_AISLE_KEY = ["user_id", "aisle_id"]
# Significance threshold for switches, in standard deviations above the expected count.
_DEVIATIONS = 3
# Weight, from 0 to 1, of a product's share within its kind versus its share within its aisle.
_KIND_WEIGHT = 0.75
# Typical number of kinds per product. Only used to choose the partition count for ranking.
_USUAL_KINDS = 12


def find_substitutes(
    lines: DataFrame, orders: DataFrame, products: DataFrame, places: int = 5
) -> DataFrame:
    """Return the top ``places`` substitutes for each product with an aisle, even if never sold.

    ``evidence`` indicates whether ``score`` comes from switches, a name match or just the aisle.
    """
    catalog = filter_not_null(products, "product_id", "aisle_id").groupBy("product_id")
    catalog = catalog.agg(
        F.min("aisle_id").alias("aisle_id"), F.min("product_name").alias("name")
    )
    bought = materialize(get_purchases(lines, orders, catalog))
    volumes = bought.groupBy("product_id").agg(count("*").alias("volume"))
    catalog = materialize(join_on(catalog, volumes, ["product_id"], "left"))

    scored = union_all(
        [_score_by_switches(switches(bought)), _score_by_kind(catalog, places)]
    )
    scored = repartition_by_size(
        scored, ["product_id"], catalog.count() * _USUAL_KINDS * (places + 1)
    )
    best_scores = scored.groupBy("product_id", "substitute_id", "aisle_id")
    best_scores = best_scores.agg(
        F.max(struct("score", "evidence")).alias("best")
    ).select("*", "best.*")
    rank_window = Window.partitionBy("product_id").orderBy(
        desc("score"), "substitute_id"
    )
    rank = row_number().over(rank_window).alias("place")
    ranked = best_scores.select(
        "product_id", rank, "substitute_id", "aisle_id", "score", "evidence"
    )
    return ranked.filter(col("place") <= places)


def evaluate_offers(offers: DataFrame, stockouts: DataFrame) -> DataFrame:
    """Count stockouts per aisle: in total, replaced, and replaced by one of ``offers``.

    Products with no offers are grouped under a null aisle. Self-replacements count as unreplaced.
    """
    events = filter_not_null(stockouts, "product_id").select(
        "stockout_id", "product_id", "replacement_id"
    )
    events = events.distinct().withColumn(
        "substitute_id", nullif("replacement_id", "product_id")
    )
    offers = materialize(offers)
    product_aisles = offers.filter(col("place") == 1).select("product_id", "aisle_id")
    events = join_on(events, product_aisles, ["product_id"], "left")
    events = join_on(
        events, offers.drop("aisle_id"), ["product_id", "substitute_id"], "left"
    )
    return events.groupBy("aisle_id").agg(
        count("*").alias("stockout_count"),
        count("substitute_id").alias("replaced"),
        count("place").alias("by_any_offer"),
        count_if(col("place") == 1).alias("by_first_offer"),
    )


def get_purchases(lines: DataFrame, orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the distinct products per user and order number, with their aisles."""
    visit_key = ["user_id", "order_number"]
    headers = materialize(
        filter_not_null(orders, *visit_key).select("order_id", *visit_key).distinct()
    )
    bought = aggregate_and_join(
        lines, basket_contents, headers, ["order_id"], within=["product_id"]
    )
    product_aisles = catalog.select("product_id", "aisle_id", lit(True).alias("listed"))
    bought = lookup_join(bought, product_aisles, ["product_id"], like=lines).filter(
        "listed"
    )
    sizes = estimate_sizes(filter_not_null(lines, "order_id"), ["order_id"])
    if (
        max(sizes.largest_group, estimate_sizes(headers, visit_key).largest_group)
        < LARGE_GROUP_ROWS
    ):
        bought = repartition_by_size(bought, visit_key, sizes.rows)
    return bought.select("product_id", *visit_key, "aisle_id").distinct()


def switches(bought: DataFrame, large_group_rows: int = LARGE_GROUP_ROWS) -> DataFrame:
    """Pair products dropped between a shopper's consecutive aisle visits with products added.

    When several products change at once, they are matched one-to-one in a deterministic hash order.
    This keeps the work linear and avoids bias towards any pair.
    """
    bought = filter_not_null(bought, *_USER_AISLE_KEY, "order_number")
    return transform_by_group_size(
        bought,
        _USER_AISLE_KEY,
        _find_switches_in_partition,
        _find_switches_chunked,
        large_group_rows,
    )


def _find_switches_in_partition(bought: DataFrame) -> DataFrame:
    """Find switches with no further shuffle when each user-aisle group is in one partition."""
    visit_window = Window.partitionBy(_USER_AISLE_KEY).orderBy("order_number")
    visits = bought.groupBy(*_USER_AISLE_KEY, "order_number").agg(
        collect_list("product_id").alias("now")
    )
    transitions = visits.withColumns(
        {
            "step": row_number().over(visit_window).cast("long"),
            "before": lag("now").over(visit_window),
        }
    )

    def build_sort_key(product: Column) -> Column:
        return struct(
            xxhash64("user_id", "step", product).alias("draw"), product.alias("id")
        )

    def get_sorted_difference(left: str, right: str) -> Column:
        return sort_array(transform(array_except(left, right), build_sort_key))["id"]

    switch_pairs = arrays_zip(
        get_sorted_difference("before", "now"), get_sorted_difference("now", "before")
    )
    matched = transitions.filter("step > 1").select(
        *_USER_AISLE_KEY, inline(switch_pairs)
    )
    pair_columns = ["product_id", "substitute_id"]
    return filter_not_null(matched.toDF(*_USER_AISLE_KEY, *pair_columns), *pair_columns)


def _find_switches_chunked(bought: DataFrame) -> DataFrame:
    """Find the same switches for histories or single visits that are too large for one task."""
    visits = bought.select(*_USER_AISLE_KEY, "order_number").distinct()
    visits = ordered_scan(visits, _USER_AISLE_KEY, ["order_number"], number="visit")
    bought = join_on(bought, visits, [*_USER_AISLE_KEY, "order_number"])
    # Step n is the transition from visit n - 1 to visit n. A product in both visits nets to zero.
    transitions = bought.select(
        *_USER_AISLE_KEY, "product_id", expr("stack(2, visit, 1, visit + 1, -1)")
    )
    transitions = transitions.toDF(*_USER_AISLE_KEY, "product_id", "step", "change")
    transitions = transitions.groupBy(*_USER_AISLE_KEY, "step", "product_id")
    changes = transitions.agg(F.sum("change").alias("change")).filter(
        "change <> 0 AND step > 1"
    )
    sort_hash = xxhash64("user_id", "step", "product_id")
    ranked_changes = ordered_scan(
        changes,
        [*_USER_AISLE_KEY, "step", "change"],
        [sort_hash, "product_id"],
        number="turn",
    )

    def get_changed_product(change: int) -> Column:
        return F.max(when(col("change") == change, col("product_id")))

    matched = ranked_changes.groupBy(*_USER_AISLE_KEY, "step", "turn").agg(
        get_changed_product(-1).alias("product_id"),
        get_changed_product(1).alias("substitute_id"),
    )
    return filter_not_null(matched, "product_id", "substitute_id").drop("step", "turn")


def _score_by_switches(switch_events: DataFrame) -> DataFrame:
    """Score significant pairs, counting each user once so one large account cannot dominate."""
    pairs = (
        switch_events.distinct()
        .groupBy("aisle_id", "product_id", "substitute_id")
        .count()
    )
    pair_stats = pairs = materialize(pairs)
    # Marginal totals, as output column -> (group-by key, join key).
    total_specs = {
        "left": ("product_id", "product_id"),
        "taken": ("substitute_id", "substitute_id"),
        "to_product": ("substitute_id", "product_id"),
        "from_substitute": ("product_id", "substitute_id"),
        "all": ("aisle_id", "aisle_id"),
    }
    for name, (group_key, join_key) in total_specs.items():
        totals = pairs.groupBy(group_key).sum("count").toDF(join_key, name)
        pair_stats = join_on(pair_stats, totals, [join_key], "left").fillna({name: 0})

    # A product cannot replace itself, so both denominators exclude the ineligible switches.
    expected_share = col("taken") / (col("all") - col("from_substitute"))
    expected_count = col("left") * expected_share / (1 - col("to_product") / col("all"))
    significant_pairs = pair_stats.filter(
        col("count") > expected_count + _DEVIATIONS * sqrt(expected_count + 1)
    )
    share = col("count") / col("left")
    return significant_pairs.withColumns({"score": share, "evidence": lit("switches")})


def _score_by_kind(catalog: DataFrame, places: int) -> DataFrame:
    """Score each kind's top sellers. Score grows with volume, so no others can rank high enough."""
    words = coalesce(distinct_words(col("name")), array())
    bigrams = expr(
        "transform(words, (word, at) -> concat(word, ' ', get(words, at + 1)))"
    )
    phrases = array_compact(concat(lit([""]), "words", bigrams))
    product_phrases = catalog.withColumn("words", words).withColumn(
        "phrase", explode(phrases)
    )
    kind_key = ["aisle_id", "phrase"]

    candidates = filter_not_null(product_phrases, "volume").select(
        *kind_key, "product_id", "volume"
    )
    candidates = candidates.withColumnRenamed("product_id", "substitute_id")
    rank = row_number().over(
        Window.partitionBy(kind_key).orderBy(desc("volume"), "substitute_id")
    )
    top_sellers = candidates.withColumn("rank", rank).filter(col("rank") <= places + 1)
    top_sellers = join_on(
        top_sellers,
        candidates.groupBy(kind_key).agg(F.sum("volume").alias("of_kind")),
        kind_key,
    )
    aisle_volumes = catalog.groupBy("aisle_id").agg(F.sum("volume").alias("of_aisle"))
    weighted_volume = F.pow("of_kind", _KIND_WEIGHT) * F.pow(
        "of_aisle", 1 - _KIND_WEIGHT
    )
    evidence = when(col("of_kind") < col("of_aisle"), "name").otherwise("aisle")
    top_sellers = join_on(top_sellers, aisle_volumes, ["aisle_id"]).withColumns(
        {"score": col("volume") / weighted_volume, "evidence": evidence}
    )
    offers = join_on(
        product_phrases.select(*kind_key, "product_id"), top_sellers, kind_key
    )
    return offers.filter(col("product_id") != col("substitute_id"))
