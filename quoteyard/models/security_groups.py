"""Predict a security's group from its code and names.

Securities without a group are never selected for a refresh, so predictions show what is being missed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASH_BUCKETS = 1 << 14
_SMOOTHING = 0.05


def _extract_tokens() -> Column:
    """Return the code's shape, prefix and suffix, plus the words of the names except proper nouns."""
    code = F.col("secid")
    shape = F.regexp_replace(F.regexp_replace(code, r"\p{L}", "A"), r"\d", "9")
    code_features = {
        "shape": shape,
        "outline": F.regexp_replace(shape, r"(.)\1+", "$1"),
        "head": F.left(code, F.lit(4)),
        "tail": F.right(code, F.lit(4)),
    }
    names = F.concat_ws(" ", "shortname", "full_name")
    words = F.regexp_extract_all(
        names, F.lit(r"(?<!\p{L})(\p{Ll}+|\p{Lu}{2,})(?!\p{L})")
    )
    code_tokens = [
        F.concat(F.lit(f"{name}="), value) for name, value in code_features.items()
    ]
    return F.array_union(F.array(*code_tokens), words)


def predict_groups(train_df: DataFrame, securities: DataFrame) -> DataFrame:
    """Add ``predicted_group`` and ``confidence`` to ``securities``.

    A naive Bayes model is trained in a single pass on ``train_df``, with ``known_group`` as the
    label. Both columns are null if ``train_df`` is empty.
    """
    if train_df.isEmpty():
        null_col = F.lit(None)
        return securities.withColumns(
            {
                "predicted_group": null_col.cast("string"),
                "confidence": null_col.cast("double"),
            }
        )
    model = Pipeline(
        stages=[
            HashingTF(
                inputCol="tokens", outputCol="features", numFeatures=_HASH_BUCKETS
            ),
            StringIndexer(
                inputCol="taught", outputCol="label", stringOrderType="alphabetAsc"
            ),
            NaiveBayes(smoothing=_SMOOTHING),
        ]
    ).fit(
        train_df.select(
            _extract_tokens().alias("tokens"), F.col("known_group").alias("taught")
        )
    )
    hashing_tf, indexer, classifier = model.stages
    scored = classifier.transform(
        hashing_tf.transform(securities.withColumn("tokens", _extract_tokens()))
    )
    return scored.select(
        *securities.columns,
        F.get(F.lit(indexer.labels), F.col("prediction").cast("int")).alias(
            "predicted_group"
        ),
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )
