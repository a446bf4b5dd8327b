"""Test the mining operators against brute-force reference implementations."""

from collections import Counter
from itertools import combinations, pairwise, product
from random import Random

import numpy as np
import pytest

from cartstrata.mining.substitutes import evaluate_offers, find_substitutes, switches
from cartstrata.operators.graph import connected_components, page_rank
from cartstrata.operators.itemsets import frequent_itemsets
from cartstrata.operators.pairs import count_pairs
from cartstrata.schemas import ORDERS, PRIOR_LINES, PRODUCTS, STOCKOUTS
from cartstrata.sources.lake import Extract
from cartstrata.sources.scratch import materialize
from tests.support import assert_rows_equal, query_duckdb, create_dataframe


def create_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return create_dataframe(spark, "basket long, item long", rows)


def count_itemsets(baskets, size):
    return Counter(
        subset for basket in baskets for subset in combinations(sorted(basket), size)
    )


@pytest.mark.parametrize("min_count, chunk_size", [(3, 100), (3, 5), (1, 5), (6, 5)])
def test_pair_counts_are_exact_for_any_chunk_size(spark, min_count, chunk_size):
    rng = Random(4)
    sizes = [*rng.choices(range(1, 6), k=120), 14, 19, 25, 30]
    baskets = [rng.sample(range(30), size) for size in sizes]
    item_counts = count_itemsets(baskets, 1)
    expected = [
        (a, b, count, item_counts[a,], item_counts[b,])
        for (a, b), count in count_itemsets(baskets, 2).items()
        if count >= min_count
    ]
    assert_rows_equal(
        count_pairs(create_basket_items_df(spark, baskets), min_count, chunk_size),
        expected,
    )


def test_full_catalog_basket_is_counted_without_pair_explosion(spark):
    large_basket = spark.range(200_000).selectExpr("-1L AS basket", "id AS item")
    basket_items = create_basket_items_df(spark, [[1, 2]] * 9 + [[2, 3]] * 8).union(
        large_basket
    )
    assert_rows_equal(count_pairs(basket_items, min_count=10), [(1, 2, 10, 10, 18)])


def test_finds_frequent_itemsets_of_every_size(spark):
    rng = Random(5)
    baskets = [rng.sample(range(-1, 11), rng.randint(1, 6)) for _ in range(93)]
    baskets += [[-1, 2, 3, 5, 8, 9, 20 + i] for i in range(7)]
    expected = [
        (list(subset), count, count / 100)
        for size in range(1, 8)
        for subset, count in count_itemsets(baskets, size).items()
        if count >= 7
    ]
    actual = frequent_itemsets(
        create_basket_items_df(spark, baskets), min_share=0.07, min_count=2
    )
    assert max(len(itemset) for itemset, _, _ in expected) == 6
    assert_rows_equal(actual, expected)


def test_connected_components_handles_path_and_star_graphs(spark):
    path_nodes = Random(6).sample(range(100, 228), 128)
    star_edges = [(500, leaf) for leaf in range(300, 340)]
    edges = create_dataframe(
        spark,
        "a long, b long",
        [*pairwise(path_nodes), *star_edges, (1, 2), (2, 1), (2, 2)],
    )
    expected = [(node, 100) for node in path_nodes] + [
        (node, 300) for node in [*range(300, 340), 500]
    ]
    assert_rows_equal(connected_components(edges), [*expected, (1, 1), (2, 1)])


def test_page_rank_matches_power_iteration(spark):
    edges = [(0, 1, 5), (0, 2, 1), (0, 3, 2), (1, 2, 7), (4, 5, 3)]
    weights = np.zeros((6, 6))
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    scores = np.full(6, 1 / 6)
    for _ in range(7):
        scores = 0.15 / 6 + 0.85 * (weights / weights.sum(axis=0)) @ scores
    expected = zip(
        range(6), (weights > 0).sum(axis=0).tolist(), scores.tolist(), strict=True
    )
    assert_rows_equal(
        page_rank(create_dataframe(spark, "a long, b long, weight long", edges), 7),
        expected,
    )


def test_switches_pair_dropped_and_added_products_one_to_one(spark):
    baskets = {1: [1, 2], 4: [2, 3], 5: [2], 9: [4], 10: [4, 5], 11: [6, 7]}
    rows = [
        (1, 1, order_number, product_id)
        for order_number, basket in baskets.items()
        for product_id in basket
    ]
    purchases = create_dataframe(
        spark, "user_id long, aisle_id long, order_number int, product_id long", rows
    )
    actual = sorted(switches(purchases).select("product_id", "substitute_id").collect())
    assert actual in (
        [(1, 3), (2, 4), (4, 6), (5, 7)],
        [(1, 3), (2, 4), (4, 7), (5, 6)],
    )


def test_known_substitutes_rank_above_best_seller(spark):
    rng, orders, lines = Random(5), [], []
    for user_id, order_number in product(range(300), range(1, 9)):
        basket = rng.choices(range(5), [8, 2, 2, 2, 2])
        if user_id < 90:
            basket.append(10 + 2 * (user_id % 3) + rng.randrange(2))
        orders.append((10 * user_id + order_number, user_id, "prior", order_number))
        lines += [(10 * user_id + order_number, item) for item in basket]
    names = dict.fromkeys([*range(5), *range(10, 16)]) | {
        4: "Oat drink",
        20: "Unsold oat drink",
    }
    substitutes = find_substitutes(
        create_dataframe(spark, PRIOR_LINES, [*lines, (None, 1), (1, None)]),
        create_dataframe(spark, ORDERS, orders),
        create_dataframe(
            spark, PRODUCTS, [(item, name, 1, 1) for item, name in names.items()]
        ),
        places=1,
    )
    known_substitutes = [(item, item ^ 1, "switches") for item in range(10, 16)]
    offers = substitutes.filter("product_id > 3").select(
        "product_id", "substitute_id", "evidence"
    )
    assert_rows_equal(offers, [(4, 0, "aisle"), *known_substitutes, (20, 4, "name")])


def test_offers_beat_best_seller_baseline_on_holdout_stockouts(spark, large_data):
    accepted = query_duckdb(
        large_data,
        """SELECT DISTINCT stockout_id, product_id, replacement_id
        FROM stockouts JOIN basket_orders USING (order_id)
        WHERE product_id <> replacement_id AND user_id % 4 = 0""",
    )
    best_sellers = query_duckdb(
        large_data,
        """
        WITH sold AS (
            SELECT product_id, min(aisle_id) AS aisle_id, count(DISTINCT order_id) AS volume
            FROM products LEFT JOIN order_products_prior USING (product_id) GROUP BY 1
        )
        SELECT a.product_id, b.product_id,
            row_number() OVER (PARTITION BY a.product_id ORDER BY -b.volume, b.product_id) AS place
        FROM sold AS a JOIN sold AS b ON a.aisle_id = b.aisle_id AND a.product_id <> b.product_id
        QUALIFY place <= 5
        """,
    )
    tables = (PRIOR_LINES, ORDERS, PRODUCTS, STOCKOUTS)
    lines, orders, products, stockouts = map(Extract(spark, large_data).read, tables)
    offers = materialize(
        find_substitutes(lines, orders.filter("user_id % 4 <> 0"), products)
    )
    holdout_df = stockouts.join(orders.filter("user_id % 4 = 0"), "order_id", "semi")
    offer_metrics = evaluate_offers(offers, holdout_df).groupBy()
    offers = offers.select("product_id", "substitute_id", "place").collect()

    def count_hits_at_k(ranked, k):
        offered = {
            (product_id, substitute_id)
            for product_id, substitute_id, rank in ranked
            if rank <= k
        }
        return sum(row[1:] in offered for row in accepted)

    assert all(
        count_hits_at_k(offers, k) > count_hits_at_k(best_sellers, k) for k in (1, 5)
    )
    totals = offer_metrics.sum("replaced", "by_any_offer", "by_first_offer").first()
    assert totals == (
        len(accepted),
        count_hits_at_k(offers, 5),
        count_hits_at_k(offers, 1),
    )
