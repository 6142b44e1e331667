"""Uplift model that estimates the treatment's incremental effect on each user's conversion.

Implements the T-learner of Künzel et al. (2019), "Metalearners for estimating heterogeneous
treatment effects": fit one conversion model per arm and take the difference in predictions.
"""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milemarker.concurrency import map_concurrently
from milemarker.functions.columns import hash_bucket
from milemarker.models.encoding import fit_fill_values
from milemarker.models.logistic import fit_logistic
from milemarker.operators.experiments import CONVERTED, filter_compared_arms
from milemarker.operators.features import CATEGORICAL_FEATURES, PROFILE_NUMERIC_FEATURES
from milemarker.operators.frames import merge_summaries
from milemarker.sources.storage import materialize
from milemarker.vocabulary import CONTROL, TREATMENT

NUM_FOLDS = 3

# Subtracting two models doubles the variance, so each is regularised more than a standalone model.
PENALTY = 50.0

_ARMS = (CONTROL, TREATMENT)
_USER_COLUMNS = ("user_id", "variant", CONVERTED)


def uplift_scores(labelled_profile: DataFrame, num_folds: int = NUM_FOLDS) -> DataFrame:
    """Predict per-arm conversion probabilities and uplift for control and treatment users.

    Predictions are out-of-fold, so a user's label never influences their own scores. Touch counts
    are excluded from the features because the treatment affects them. All scores are null unless
    each arm contains both label classes.
    """
    users = materialize(
        filter_compared_arms(labelled_profile)
        .select(
            "user_id",
            "variant",
            CONVERTED,
            *CATEGORICAL_FEATURES,
            *PROFILE_NUMERIC_FEATURES,
        )
        .withColumn("fold", hash_bucket("user_id", "uplift", num_folds))
    )
    if users.select("variant", CONVERTED).distinct().count() == 2 * len(_ARMS):
        scores = _cross_fit_probabilities(users, num_folds)
    else:
        null_scores = {f"p_{arm}": F.lit(None).cast("double") for arm in _ARMS}
        scores = users.select(*_USER_COLUMNS).withColumns(null_scores)
    return scores.withColumn("uplift", F.col("p_treatment") - F.col("p_control"))


def _cross_fit_probabilities(users: DataFrame, num_folds: int) -> DataFrame:
    fill_values = fit_fill_values(users, PROFILE_NUMERIC_FEATURES)

    def score_fold(arm_fold: tuple[str, int]) -> DataFrame:
        arm, fold = arm_fold
        is_held_out = F.col("fold") == fold
        model, scored = fit_logistic(
            users.filter(is_held_out | (F.col("variant") == arm)),
            CONVERTED,
            PROFILE_NUMERIC_FEATURES,
            CATEGORICAL_FEATURES,
            balanced=False,
            penalty=PENALTY,
            training=~is_held_out,
            fills=fill_values,
        )
        # Fall back to the smoothed base rate when a small training set contains only one class.
        base_rate = (model.training_positives + 0.5) / (model.training_rows + 1)
        probability = F.coalesce("score", F.lit(base_rate))
        return scored.filter(is_held_out).select(
            *_USER_COLUMNS, probability.alias(f"p_{arm}")
        )

    arm_folds = product(_ARMS, range(num_folds))
    return merge_summaries(
        map_concurrently(users.sparkSession, score_fold, arm_folds), _USER_COLUMNS
    )
