"""Predict a product's category from its name and brand using a decision list.

Each feature seen in training (name and brand, name, a word in the name, brand, or a catch-all) yields a rule
that predicts its most frequent category. A product is classified by its most reliable matching rule, with
full-name rules taking precedence. Reliability is the Wilson lower bound, so a rule based on one mislabelled
row does not outrank one supported by many rows. The model is a table that grows with the catalogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.text import extract_distinct_words
from tillbook.functions.wallclock import truncate_to_month
from tillbook.operators.lookups import LookupTable
from tillbook.operators.ranking import top_n_per_group

_WILSON_Z_SCORE = 1.0


def fit_rules(labelled: DataFrame) -> LookupTable:
    """Fit one rule per feature (``clue``) from labelled transactions, with its ``category`` and ``reliability``."""
    product_counts = (
        labelled.where("product_category IS NOT NULL")
        .groupBy(_product_key(), F.col("product_category").alias("category"))
        .agg(F.count("*").alias("votes"))
    )
    feature_groups = product_counts.withColumn(
        "clue", F.explode(_extract_features())
    ).groupBy("clue", "category")
    rules = (
        feature_groups.agg(F.sum("votes").alias("votes"))
        .groupBy("clue")
        .agg(
            F.min_by("category", F.struct(-F.col("votes"), "category")).alias(
                "category"
            ),
            _wilson_lower_bound(F.max("votes"), F.sum("votes")).alias("reliability"),
        )
    )
    return LookupTable(rules)


def predict_categories(transactions: DataFrame, rules: LookupTable) -> DataFrame:
    """Add ``predicted_category``, which is null only if there are no rules."""
    with_product = transactions.withColumn("product", _product_key())
    features = (
        with_product.select("product")
        .distinct()
        .withColumn("clue", F.explode(_extract_features()))
    )
    rule_order = [
        F.desc(F.col("clue.kind").startswith("name")),
        F.desc("reliability"),
        "category",
    ]
    best_rules = top_n_per_group(
        rules.join(features, ["clue"], salt="product"),
        ["product"],
        rule_order,
        1,
        "place",
    )
    predictions = LookupTable(
        best_rules.select("product", F.col("category").alias("predicted_category"))
    )
    return predictions.join(
        with_product, ["product"], "left", salt="transaction_id"
    ).drop("product")


def review_categories(transactions: DataFrame) -> DataFrame:
    """Train on all but the latest month, then predict categories for that month and for unlabelled rows."""
    last_month = transactions.agg(F.max(truncate_to_month()).cast("string")).first()[0]
    in_training_period = F.col("transaction_date") < F.lit(last_month).cast(
        "timestamp_ntz"
    )
    to_review = transactions.where(~in_training_period | F.isnull("product_category"))
    predictions = predict_categories(
        to_review, fit_rules(transactions.where(in_training_period))
    )
    return predictions.select(
        "transaction_id", "product_category", "predicted_category"
    )


def _product_key() -> Column:
    """Build a null-safe join key by combining name and brand in a struct."""
    return F.struct(
        F.col("product_name").alias("name"), F.col("product_brand").alias("brand")
    ).alias("product")


def _extract_features() -> Column:
    name = F.col("product.name")
    brand = F.col("product.brand")
    empty = F.lit("")

    def make_feature(
        kind: str, text: Column = empty, brand_name: Column = empty
    ) -> Column:
        feature = F.struct(
            F.lit(kind).alias("kind"), text.alias("text"), brand_name.alias("brand")
        )
        return F.when(text.isNotNull() & brand_name.isNotNull(), feature)

    base_features = F.array(
        make_feature("name and brand", name, brand),
        make_feature("name", name),
        make_feature("brand", brand),
        make_feature("any"),
    )
    return F.array_compact(
        F.concat(
            base_features,
            F.transform(
                extract_distinct_words(name), lambda word: make_feature("word", word)
            ),
        )
    )


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    z = _WILSON_Z_SCORE
    margin = z * F.sqrt(successes / trials * (trials - successes) + z * z / 4)
    return (successes + z * z / 2 - margin) / (trials + z * z)
