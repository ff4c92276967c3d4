"""Random forest challenger models, to check that the score comparison does not depend on logistic regression."""

from functools import partial

from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreduel.functions.loans import HIGH_DTI, HIGH_LTV, PERCENT_RANGE, segment_label
from scoreduel.functions.statistics import ratio
from scoreduel.models.logistic import assemble_features
from scoreduel.operators.cohort import (
    COHORT_COLUMNS,
    count_outcomes,
    loan_count,
    count_by_score,
)
from scoreduel.operators.frames import named
from scoreduel.operators.roc import compute_continuous_auc
from scoreduel.operators.sampling import stratified_split
from scoreduel.operators.tiles import SEED
from scoreduel.schemas import COPIES, DTI, LTV, COMPARED_SCORES
from scoreduel.workspace import checkpoint, run_concurrently, scratch_table

# Known codes for the two categorical features. Any other value is one-hot encoded as all zeros.
FEATURE_CATEGORIES = {
    "loan_purpose": ("P", "R", "C"),
    "occupancy_status": ("P", "S", "I"),
}
FEATURE_COLUMNS = (LTV, DTI, *FEATURE_CATEGORIES)

FOREST_SETTINGS = {
    "numTrees": 20,
    "maxDepth": 6,
    "maxBins": 64,
    "minWeightFractionPerNode": 0.005,
    "featureSubsetStrategy": "0.8",
}

# Trees split on bin boundaries anyway. Binning up front lets similar loans be aggregated before training.
_BIN_WIDTH = 5
_PROBABILITY_RANGE_WIDTH = 2.0**-12


def predict_with_challengers(cohort: DataFrame, seed: int = SEED) -> DataFrame:
    """Return the test rows of a 70/30 split with the probability predicted by each score's random forest.

    Both forests use the same rows, loan features and hyperparameters, so they differ only in the score. They
    regress on the delinquency rate because MLlib's classifier merges leaves that predict the same class, which
    would be nearly all of them given how rare delinquency is.
    """
    loan_features = _encode_features()
    score_bins = {
        f"{prefix}_bin": _bin_index(score) for prefix, score in COMPARED_SCORES.items()
    }
    split = stratified_split(
        cohort.select(*COHORT_COLUMNS, *FEATURE_COLUMNS, COPIES), seed=seed
    )
    encoded = split.rows.select(
        *COHORT_COLUMNS, COPIES, "split_name", *named(score_bins | loan_features)
    )
    features_df = scratch_table(encoded, "challenger-features")
    train_df, test_df = (
        features_df.filter(F.col("split_name") == split_name)
        for split_name in ("train", "test")
    )

    def fit_forest(score_bin: str) -> RandomForestRegressionModel:
        counts = checkpoint(count_outcomes(train_df, score_bin, *loan_features))
        rates = counts.withColumns(
            {"rate": ratio("bad", loan_count()), "loans": loan_count()}
        )
        forest = RandomForestRegressor(
            labelCol="rate", weightCol="loans", seed=seed, **FOREST_SETTINGS
        )
        return forest.fit(assemble_features(rates, [score_bin, *loan_features]))

    forests = run_concurrently(
        cohort.sparkSession,
        [partial(fit_forest, score_bin) for score_bin in score_bins],
    )
    for prefix, forest in zip(COMPARED_SCORES, forests):
        scored = forest.transform(
            assemble_features(test_df, [f"{prefix}_bin", *loan_features])
        )
        test_df = scored.select(
            *test_df.columns, F.col("prediction").alias(f"{prefix}_probability")
        )
    return test_df.drop(COPIES, "split_name", *score_bins, *loan_features)


def compute_prediction_aucs(predictions: DataFrame) -> DataFrame:
    """Compute the exact AUC of each ``*_probability`` column, keyed by the score its model was trained on."""
    negated_probabilities = {
        score: -F.col(f"{prefix}_probability")
        for prefix, score in COMPARED_SCORES.items()
    }
    counts = count_by_score(
        predictions.withColumns(negated_probabilities | {COPIES: F.lit(1)})
    )
    return compute_continuous_auc(
        counts, ["score_name"], _PROBABILITY_RANGE_WIDTH
    ).select("score_name", "auc")


def _bin_index(column: str, edge: int = 0) -> Column:
    """Return each value's bin index, with bins aligned so that one ends at ``edge``."""
    return F.ceil((F.col(column).cast("double") - edge) / _BIN_WIDTH)


def _encode_features() -> dict[str, Column]:
    """Encode loan features as non-null numbers. Missing or out-of-range ratios get a separate bin below all others."""
    ratio_bins = {
        name: F.when(
            F.col(name).between(*PERCENT_RANGE), _bin_index(name, threshold)
        ).otherwise(-100)
        for name, threshold in {LTV: HIGH_LTV, DTI: HIGH_DTI}.items()
    }
    indicators = {
        f"{feature}_{code}": (segment_label(F.col(feature)) == code).cast("double")
        for feature, codes in FEATURE_CATEGORIES.items()
        for code in codes
    }
    return ratio_bins | indicators
