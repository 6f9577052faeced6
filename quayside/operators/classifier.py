"""Logistic regression on hashed text features, trained and applied with Spark ML."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat_ws,
    lit,
    map_from_arrays,
    size,
    when,
)

from quayside.operators.fitting import fit_to_convergence
from quayside.sources.scratch import materialize

# L2 regularization strength, in units of examples: it dominates small training sets and has little effect on large ones.
REGULARIZATION_EXAMPLES = 2.0


def build_feature_tokens(features: Mapping[str, Column]) -> Column:
    """Build an array of ``name=value`` tokens, so that equal values of different features remain distinct."""
    return array(
        *(
            concat_ws("=", lit(name), value.cast("string"))
            for name, value in features.items()
        )
    )


def with_class_probabilities(
    df: DataFrame, training_examples: DataFrame, num_features: int
) -> DataFrame:
    """Train a classifier to predict ``label`` from the ``tokens`` array, and add ``chances`` to ``df``.

    ``df`` must also have ``tokens``. ``chances`` maps each label seen in training to its probability, and is null if
    the training set is empty. Labels must have low cardinality. Duplicate examples are merged into one weighted
    example before training.
    """
    weighted_examples = materialize(
        training_examples.groupBy("tokens", "label").count(), "examples"
    )
    class_counts = dict(weighted_examples.groupBy("label").sum("count").collect())
    labels = lit(sorted(class_counts)).cast(
        f"array<{weighted_examples.schema['label'].dataType.simpleString()}>"
    )
    if len(class_counts) < 2:
        return df.withColumn(
            "chances", when(size(labels) == 1, map_from_arrays(labels, lit([1.0])))
        )
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=num_features, binary=True
    )
    reg_param = REGULARIZATION_EXAMPLES / sum(class_counts.values())
    estimator = LogisticRegression(
        weightCol="count", regParam=reg_param, standardization=False
    )
    indexed_examples = weighted_examples.withColumn(
        "label", array_position(labels, col("label")) - 1
    )
    model = fit_to_convergence(estimator, hashing_tf.transform(indexed_examples))
    probabilities = map_from_arrays(labels, vector_to_array(col("probability")))
    return model.transform(hashing_tf.transform(df)).select(
        *df.columns, probabilities.alias("chances")
    )
