"""Predict an event's category from its output and duration alone.

The model is a rule table holding the most frequent category per feature combination, at several
backoff levels. Each event uses the most specific rule with enough support in the training data.
Training is a single aggregation, and the number of rules does not grow with the event count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Features used at each backoff level, from the most specific to the global fallback.
_BACKOFF_LEVELS = [
    ["machine_id", "output", "duration_band"],
    ["output", "duration_band"],
    ["output"],
    [],
]
_FEATURES = _BACKOFF_LEVELS[0]
_BANDS_PER_DOUBLING = 3
_NO_DURATION_BAND = -99


def _bucket_unit_count(col_name: str) -> Column:
    return (
        F.when(F.col(col_name) > 0, "some")
        .when(F.col(col_name) <= 0, "none")
        .otherwise("unknown")
    )


def _with_features(events: DataFrame) -> DataFrame:
    duration_band = F.floor(F.log2("cycle_time_sec") * _BANDS_PER_DOUBLING)
    return events.withColumns(
        {
            "output": F.concat_ws(
                "/",
                _bucket_unit_count("good_units"),
                _bucket_unit_count("defect_units"),
            ),
            "duration_band": F.coalesce(duration_band, F.lit(_NO_DURATION_BAND)),
        }
    )


def train_category_rules(
    enriched_events: DataFrame, min_support: int = 10
) -> DataFrame:
    """Return rules that meet ``min_support``, plus a global fallback. Unused features are null."""
    counts = _with_features(enriched_events).groupBy(*_FEATURES, "category").count()
    votes = counts.groupingSets(
        [[*features, "category"] for features in _BACKOFF_LEVELS],
        *_FEATURES,
        "category",
    ).agg(F.sum("count").alias("votes"))
    rules = votes.groupBy(*_FEATURES).agg(
        F.max_by("category", F.struct("votes", "category")).alias("likely_category"),
        F.sum("votes").alias("support"),
    )
    return rules.where((F.col("support") >= min_support) | F.col("output").isNull())


def with_predicted_category(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``predicted_category``, which is null only if there are no rules."""
    scored, predictions = _with_features(events), []
    for level, features in enumerate(_BACKOFF_LEVELS):
        matches_level = F.least(
            *(F.col(name).isNotNull() == (name in features) for name in _FEATURES)
        )
        prediction_col = f"guess_{level}"
        level_rules = rules.where(matches_level).select(
            *features, F.col("likely_category").alias(prediction_col)
        )
        if features:
            scored = scored.join(level_rules, features, "left")
        predictions.append(F.col(prediction_col) if features else level_rules.scalar())
    return scored.select(
        *events.columns, F.coalesce(*predictions).alias("predicted_category")
    )
