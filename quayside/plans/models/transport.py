"""Impute the transport mode of declarations where it is blank or unknown."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    element_at,
    isnull,
    lit,
    map_keys,
    map_values,
    trim,
    when,
)

from quayside.functions.codes import chapter_code, regime_type
from quayside.functions.periods import month_index
from quayside.operators.classifier import build_feature_tokens, with_class_probabilities
from quayside.operators.items import aggregate_by_key
from quayside.operators.months import latest_period
from quayside.sources.scratch import materialize

HOLDOUT_MONTHS = 12
NUM_HASH_FEATURES = 2**12


def impute_transport(history: DataFrame, transport_modes: DataFrame) -> DataFrame:
    """Predict the transport code for declarations that lack one, and for the last twelve months as a holdout set.

    The model is trained on earlier declarations, with customs office, countries, regime and tariff chapter as features.
    """
    fields = (
        "periodo",
        "adu",
        "medio_transporte",
        "pais_origen",
        "pais_procedencia",
        "pos_ncm",
    )
    modes = transport_modes.select(col("mode_code").alias("known_code"))
    declarations = materialize(
        aggregate_by_key(
            history, ["destinacion"], *(F.max(field).alias(field) for field in fields)
        )
        .join(modes, trim("medio_transporte") == col("known_code"), "left")
        .select(
            "destinacion",
            "periodo",
            "known_code",
            _build_feature_tokens().alias("tokens"),
        ),
        "declarations",
    )
    is_recent = (
        month_index(latest_period(declarations)) - month_index("periodo")
        < HOLDOUT_MONTHS
    )
    split = (
        when(isnull("known_code"), "missing")
        .when(is_recent, "holdout")
        .otherwise("train")
    )
    training = declarations.filter(split == "train").select(
        "tokens", col("known_code").alias("label")
    )
    to_predict = declarations.withColumn("split_name", split).filter(
        col("split_name") != "train"
    )
    probabilities = map_values("chances")
    argmax_position = array_position(probabilities, array_max(probabilities)).cast(
        "int"
    )
    return with_class_probabilities(to_predict, training, NUM_HASH_FEATURES).select(
        "destinacion",
        "split_name",
        "known_code",
        element_at(map_keys("chances"), argmax_position).alias("predicted_code"),
        coalesce(array_max(probabilities), lit(0.0)).alias("confidence"),
    )


def _build_feature_tokens() -> Column:
    features = {
        "office": trim("adu"),
        "origin": trim("pais_origen"),
        "shipped_from": trim("pais_procedencia"),
        "regime": regime_type(),
        "chapter": chapter_code(),
    }
    return build_feature_tokens(features)
