"""Product category classification from the words in product names.

Training assigns each word its most frequent category and a confidence score. Prediction is a weighted
vote, so one high-confidence word ("milk") outweighs several ambiguous ones (a brand, "fresh", "x2").
The model is a DataFrame with one row per word, so neither words nor categories have to fit on one machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    lower,
    min_by,
    regexp_extract_all,
    struct,
    upper,
    when,
)

from stockweave.functions.numeric import flag
from stockweave.functions.text import trimmed_or_null
from stockweave.operators.joins import lookup
from stockweave.operators.rows import first_per_key
from stockweave.sources.scratch import reliable_checkpoint

# Labelled products whose ID is divisible by this value are held out to measure accuracy.
HOLDOUT_MODULUS = 5

# A word's vote weight is its confidence raised to this power.
VOTE_EXPONENT = 3


def predict_categories(dim_sku: DataFrame) -> DataFrame:
    """Return each product's known category, predicted category and data split.

    Names with no words in the training vocabulary fall back to the most common category.
    """
    known_category = lower(trimmed_or_null("category"))
    data_split = (
        when(known_category.isNull(), "unlabelled")
        .when(col("id") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    # Lowercasing then uppercasing also normalises letters with two lowercase or uppercase forms.
    words = array_distinct(
        regexp_extract_all(upper(lower("name")), lit(r"([\p{L}\p{M}\p{N}]+)"))
    )
    products = reliable_checkpoint(
        dim_sku.dropna(subset="id").select(
            col("id").alias("sku_id"),
            known_category.alias("known_category"),
            data_split.alias("data_split"),
            words.alias("words"),
        )
    )
    train_df = products.filter(col("data_split") == "train").withColumnRenamed(
        "known_category", "category"
    )
    fallback_category = (
        train_df.groupBy("category")
        .count()
        .orderBy(desc("count"), "category")
        .limit(1)
        .select("category")
    )

    word_votes = lookup(
        products.select("sku_id", explode("words").alias("word")),
        fit_word_votes(train_df),
        ["word"],
        "inner",
    )
    category_scores = word_votes.groupBy("sku_id", "category").agg(
        F.sum("vote").alias("votes")
    )
    top_categories = first_per_key(
        category_scores, ["sku_id"], [desc("votes"), asc("category")]
    )
    predicted_category = coalesce("category", fallback_category.scalar()).alias(
        "predicted_category"
    )
    return products.join(top_categories, "sku_id", "left").select(
        "sku_id", "known_category", "data_split", predicted_category
    )


def fit_word_votes(train_df: DataFrame) -> DataFrame:
    """Fit on ``words`` and ``category``, returning the top ``category`` and ``vote`` weight for each ``word``."""
    # Add 1 to the denominator so that a word seen only once does not get full confidence.
    confidence = F.max("count") / (F.sum("count") + 1)
    return (
        train_df.select("category", explode("words").alias("word"))
        .groupBy("word", "category")
        .count()
        .groupBy("word")
        .agg(
            min_by("category", struct(-col("count"), "category")).alias("category"),
            # Decimal sums are order-independent, so identical names always get the same prediction.
            (confidence**VOTE_EXPONENT).cast("decimal(8,7)").alias("vote"),
        )
    )


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return a single row with the size and classification accuracy of the test split."""
    is_correct = flag(col("predicted_category") == col("known_category"))
    test_df = predictions.filter(col("data_split") == "test")
    return test_df.agg(count("*").alias("n_tested"), avg(is_correct).alias("accuracy"))
