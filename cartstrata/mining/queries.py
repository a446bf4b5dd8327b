"""Query entry points for the basket mining jobs, reading from input tables or data lake layers."""

from pyspark.sql import DataFrame, SparkSession

from cartstrata.mining import copurchase
from cartstrata.mining.substitutes import evaluate_offers, find_substitutes
from cartstrata.plans.baskets import load_enriched_lines
from cartstrata.schemas import ORDERS, PRIOR_LINES, PRODUCTS, STOCKOUTS
from cartstrata.sources.lake import DataLocation, Extract, resolve_source


def product_pair_affinity(spark: SparkSession, location: DataLocation) -> DataFrame:
    """Return product pairs that share at least ten baskets, with confidence and lift."""
    return copurchase.compute_product_affinity(
        resolve_source(spark, location).read(PRIOR_LINES)
    )


def department_order_overlap(spark: SparkSession, location: DataLocation) -> DataFrame:
    """Count orders shared by each department pair. Overlap makes their counts non-additive."""
    return copurchase.compute_department_overlap(
        load_enriched_lines(resolve_source(spark, location), by_order=True)
    )


def frequent_product_sets(spark: SparkSession, location: DataLocation) -> DataFrame:
    """Return product itemsets of any size that appear in at least 0.2% of baskets."""
    return copurchase.find_frequent_product_sets(
        resolve_source(spark, location).read(PRIOR_LINES)
    )


def aisle_association_rules(spark: SparkSession, location: DataLocation) -> DataFrame:
    """Return association rules that predict which other aisle an order is likely to include."""
    source = resolve_source(spark, location)
    return copurchase.mine_aisle_rules(source.read(PRIOR_LINES), source.read(PRODUCTS))


def copurchase_product_rank(spark: SparkSession, location: DataLocation) -> DataFrame:
    """Return each product's PageRank centrality in the co-purchase graph."""
    return copurchase.compute_product_page_rank(
        resolve_source(spark, location).read(PRIOR_LINES)
    )


def copurchase_product_families(
    spark: SparkSession, location: DataLocation
) -> DataFrame:
    """Return product families connected by strong co-purchase links, as bundle candidates."""
    return copurchase.find_product_families(
        resolve_source(spark, location).read(PRIOR_LINES)
    )


def find_substitute_products(spark: SparkSession, location: DataLocation) -> DataFrame:
    """Return the five substitutes that shoppers are most likely to accept for each product."""
    source = resolve_source(spark, location)
    return find_substitutes(
        source.read(PRIOR_LINES), source.read(ORDERS), source.read(PRODUCTS)
    )


def judge_substitute_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per aisle how often the accepted stockout replacement was among the offers."""
    offers = find_substitute_products(spark, data_dir)
    return evaluate_offers(offers, Extract(spark, data_dir).read(STOCKOUTS))
