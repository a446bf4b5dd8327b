"""Predict which previously purchased products will be in a shopper's next order.

A logistic regression is trained on orders with known lines. Shoppers are split into folds, and each
fold is scored by a model trained on the others. This prevents leakage of a shopper's own labels, so
the reported metric reflects performance on unseen shoppers.
"""

from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    exp,
    greatest,
    lit,
    log,
    log1p,
    pmod,
    xxhash64,
)

from cartstrata.jobs.parallel import run_in_parallel
from cartstrata.models.evaluation import Evaluation, area_under_roc, report
from cartstrata.operators.joins import join_on, filter_not_null
from cartstrata.operators.skew import (
    repartition_unless_skewed,
    lookup_join,
    aggregate_and_join,
)
from cartstrata.plans.baskets import LINE_KEY, basket_contents
from cartstrata.schemas import (
    DOUBLE,
    INT,
    LONG,
    ORDERS,
    PRIOR_LINES,
    TRAIN_LINES,
    TableSpec,
)
from cartstrata.sources.lake import Lake
from cartstrata.sources.scratch import materialize

NEXT_ORDER_PREDICTIONS = TableSpec(
    "golden",
    "next_order_predictions",
    {
        "order_id": LONG,
        "user_id": LONG,
        "product_id": LONG,
        "label": INT,
        "probability": DOUBLE,
    },
)

_FEATURES = [
    "share_logit",
    "share_since_first_logit",
    "product_share_logit",
    "log_orders",
    "log_orders_since",
    "log_basket_size",
]


def predict_reorders(lake: Lake, num_folds: int = 2) -> Evaluation:
    """Write a reorder probability per 'train' or 'test' order and product its shopper has bought.

    The baseline ranks products by the share of the shopper's orders that contain them.
    """
    orders = lake.read(ORDERS)
    purchase_stats = _pairs(
        materialize(_get_purchase_history(orders, lake.read(PRIOR_LINES)))
    )
    examples = lookup_join(
        _build_features(purchase_stats),
        materialize(_get_target_orders(orders)),
        ["user_id"],
        like=purchase_stats,
    )
    examples = _add_labels(
        materialize(filter_not_null(examples, "order_id")), lake.read(TRAIN_LINES)
    )
    examples = materialize(
        examples.withColumn("fold", pmod(xxhash64("user_id"), lit(num_folds)))
    )

    logits = run_in_parallel(
        lake.spark, range(num_folds), lambda fold: _fit_out_of_fold(examples, fold)
    )
    logit = array(*logits)[col("fold")]
    scored = examples.withColumn("probability", 1 / (1 + exp(-logit)))
    lake.table(NEXT_ORDER_PREDICTIONS).replace(
        scored.select(*NEXT_ORDER_PREDICTIONS.columns)
    )
    auc_scores = run_in_parallel(
        lake.spark, ["probability", "share"], partial(area_under_roc, scored)
    )
    return report("next order", "area under the ROC curve", *auc_scores)


def _get_purchase_history(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return distinct (shopper, order, product) rows, with the order number where available."""
    order_shoppers = filter_not_null(orders, "order_id", "user_id").groupBy(
        "order_id", "user_id"
    )
    order_shoppers = order_shoppers.agg(F.min("order_number").alias("order_number"))
    order_shoppers = materialize(order_shoppers)
    return aggregate_and_join(
        lines, basket_contents, order_shoppers, ["order_id"], within=["product_id"]
    )


def _get_target_orders(orders: DataFrame) -> DataFrame:
    """Return the 'train' and 'test' orders, with training eligibility flagged in ``teaches``.

    Orders with multiple shoppers are ineligible because their labels would leak across folds.
    """
    valid_orders = filter_not_null(orders, "order_id", "user_id")
    has_single_shopper = (F.min("user_id") == F.max("user_id")).alias("teaches")
    targets = valid_orders.filter(col("eval_set").isin("train", "test")).select(
        "order_id", "user_id"
    )
    return join_on(
        targets.distinct(),
        valid_orders.groupBy("order_id").agg(has_single_shopper),
        ["order_id"],
    )


def _add_labels(examples: DataFrame, train_lines: DataFrame) -> DataFrame:
    positive_labels = basket_contents(train_lines).withColumn("present", lit(1))
    default_labels = (
        train_lines.select("order_id").distinct().withColumn("absent", lit(0))
    )
    labelled = lookup_join(
        lookup_join(examples, positive_labels, LINE_KEY),
        default_labels,
        ["order_id"],
        like=examples,
    )
    return labelled.withColumn("label", coalesce("present", "absent")).drop(
        "present", "absent"
    )


def _pairs(history: DataFrame) -> DataFrame:
    """Materialize purchase statistics per (shopper, product), joined with shopper totals."""
    order_number = col("order_number").cast("long")
    pair_key = ["user_id", "product_id"]
    purchase_stats = repartition_unless_skewed(history, pair_key).groupBy(pair_key)
    purchase_stats = purchase_stats.agg(
        count("*").alias("bought"),
        F.min(order_number).alias("first"),
        F.max(order_number).alias("last"),
    )
    shopper_stats = history.groupBy("user_id").agg(
        count_distinct("order_id").alias("orders"),
        count("*").alias("lines"),
        F.max(order_number).alias("latest"),
    )
    return materialize(
        lookup_join(
            purchase_stats, materialize(shopper_stats), ["user_id"], like=history
        )
    )


def _build_features(purchase_stats: DataFrame) -> DataFrame:
    purchase_count = col("bought")
    order_count = col("orders")
    product_features = purchase_stats.groupBy("product_id").agg(
        _smoothed_logit(F.sum(purchase_count), F.sum(order_count)).alias(
            "product_share_logit"
        )
    )
    orders_since_first = greatest(col("latest") - col("first") + 1, purchase_count)
    return lookup_join(
        purchase_stats, materialize(product_features), ["product_id"]
    ).select(
        "user_id",
        "product_id",
        (purchase_count / order_count).alias("share"),
        _smoothed_logit(purchase_count, order_count).alias("share_logit"),
        _smoothed_logit(purchase_count - 1, orders_since_first - 1).alias(
            "share_since_first_logit"
        ),
        "product_share_logit",
        log(order_count).alias("log_orders"),
        log1p(coalesce(col("latest") - col("last"), lit(0))).alias("log_orders_since"),
        log(col("lines") / order_count).alias("log_basket_size"),
    )


def _smoothed_logit(successes: Column, trials: Column) -> Column:
    return log((successes + 0.5) / (trials - successes + 0.5))


def _fit_out_of_fold(examples: DataFrame, fold: int) -> Column:
    """Fit a model on the other folds and return its log-odds expression.

    Falls back to ``share_logit`` if the training data does not contain both classes.
    """
    train_df = filter_not_null(examples, "label").filter(
        (col("fold") != fold) & col("teaches")
    )
    if not train_df.agg(F.min("label") < F.max("label")).first()[0]:
        return col("share_logit")
    features_df = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        train_df
    )
    model = LogisticRegression(regParam=1e-4, maxIter=50).fit(features_df)
    terms = zip(model.coefficients.toArray().tolist(), _FEATURES, strict=True)
    # Round off floating-point noise from the tasks' summation order to keep reruns reproducible.
    return round(model.intercept, 3) + sum(
        round(weight, 3) * col(name) for weight, name in terms
    )
