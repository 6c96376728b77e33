"""Helpers that prepare training examples for Spark ML."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count

from stockweave.sources.scratch import reliable_checkpoint


def deduplicate_with_weights(examples: DataFrame) -> DataFrame:
    """Deduplicate examples and record each one's occurrence count as ``weight``.

    Most store-SKU pairs sell only a few units, so duplicate examples are common. A weighted fit
    produces the same model from far fewer rows.
    """
    return reliable_checkpoint(
        examples.groupBy(examples.columns).agg(count("*").alias("weight"))
    )


def feature_vector(*features: Column) -> Column:
    """Assemble columns into the ``features`` vector that Spark ML estimators expect."""
    return array_to_vector(
        array(*[feature.cast("double") for feature in features])
    ).alias("features")
