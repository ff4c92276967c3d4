"""Compare the models with row-level reference fits computed without Spark."""

import math
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
import pytest

from scoreduel.errors import ClassTooSmallError
from scoreduel.models import challenger, grading, logistic, multivariate, validation
from scoreduel.models.conversion import conversion_lines
from scoreduel.operators.cohort import COHORT_COLUMNS, to_labelled_rows
from scoreduel.operators.sampling import fold_counts
from scoreduel.plans.analysis import run_analysis
from scoreduel.queries import definition_sql, modelling, streams, with_shared_ctes
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    log_loss,
    logistic_optimum,
    pairwise_auc,
    run_sql,
    select,
    sigmoid,
    make_cohort,
)

SCORES = {"fico": "fico_score", "vs4": "vs4_trimerge"}


@pytest.fixture(scope="module")
def cohort(awkward_folder):
    columns, rows = run_sql(awkward_folder, with_shared_ctes("SELECT * FROM cohort"))
    return pd.DataFrame(rows, columns=columns)


def fit_reference_predictor(train_pdf, score_col):
    (intercept, slope), _ = logistic_optimum(
        train_pdf[score_col], train_pdf.is_delinquent
    )
    return lambda values: intercept + slope * np.asarray(values, float)


def fit_reference_coefficients(pdf, score_col):
    (intercept, slope), log_odds = logistic_optimum(pdf[score_col], pdf.is_delinquent)
    return slope, intercept, log_loss(log_odds, pdf.is_delinquent)


def test_score_models_match_reference_fit(spark, awkward_folder, cohort):
    expected = [
        (score, len(cohort), *fit_reference_coefficients(cohort, score))
        for score in SCORES.values()
    ]
    assert_same_rows(modelling.fit_logistic(spark, awkward_folder).collect(), expected)


@pytest.mark.parametrize(
    "rows",
    [
        [(700, 700, 0, 9), (700, 700, 1, 3)],
        [(850, 301, 0, 50), (300, 300, 1, 5)],
        [(0, 999, 1, 5), (700, 700, 0, 4_000), (701, 4, 1, 1), (999, 999, 0, 1)],
    ],
    ids=["constant", "separable", "outliers"],
)
def test_logistic_fit_converges_on_edge_cases(spark, rows):
    loans_pdf = pd.DataFrame(
        [row[:3] for row in rows for _ in range(row[3])], columns=COHORT_COLUMNS[1:]
    )
    expected = [
        (score, len(loans_pdf), *fit_reference_coefficients(loans_pdf, score))
        for score in SCORES.values()
    ]
    assert_same_rows(
        logistic.fit_scores(make_cohort(spark, rows)).collect(), expected, 1e-7
    )


@pytest.mark.parametrize(
    "fit", [logistic.fit_scores, multivariate.combined_score_models]
)
@pytest.mark.parametrize("rows", [[], [(700, 700, 0), (600, 600, 0)]])
def test_fit_raises_when_class_is_missing(spark, fit, rows):
    with pytest.raises(ClassTooSmallError):
        fit(make_cohort(spark, rows))


def test_per_pool_models_match_reference_fit(spark, awkward_folder, cohort):
    expected = []
    for pool_id, pdf in cohort.groupby("pool_id"):
        bad_count = int(pdf.is_delinquent.sum())
        for score in SCORES.values():
            fit = (
                fit_reference_coefficients(pdf, score)
                if min(bad_count, len(pdf) - bad_count) >= 5
                else (None,) * 3
            )
            expected.append((int(pool_id), score, len(pdf), bad_count, *fit))
    assert_same_rows(
        modelling.models_per_pool(spark, awkward_folder).collect(), expected
    )


def test_save_models_overwrites_and_round_trips(spark, sample, tmp_path):
    models = logistic.fit_score_models(sample.cohort())
    logistic.save_models(
        spark, {"old": logistic.LogisticModel(0.0, {"x": 1.0})}, str(tmp_path)
    )
    logistic.save_models(spark, models, str(tmp_path))
    assert logistic.load_models(spark, str(tmp_path)) == models


def test_loaded_models_score_batch_and_streaming_data(spark, awkward_folder, cohort):
    fico_model, vs4_model = (
        fit_reference_predictor(cohort, score) for score in SCORES.values()
    )

    def predict_proba(model, score):
        return None if score is None else float(sigmoid(model(score)))

    merged = select(
        awkward_folder, "SELECT loan_identifier, fico_score, vs4_trimerge FROM merged"
    )
    expected = [
        (*row, predict_proba(fico_model, row[1]), predict_proba(vs4_model, row[2]))
        for row in merged
    ]
    assert_same_rows(
        modelling.score_with_saved_models(spark, awkward_folder).collect(), expected
    )

    updates = select(
        awkward_folder,
        "SELECT DISTINCT update_id, loan_identifier, vs4_trimerge FROM score_updates",
    )
    expected = [(*row, predict_proba(vs4_model, row[2])) for row in updates]
    assert_same_rows(
        streams.stream_model_scoring(spark, awkward_folder).collect(), expected
    )


def test_analysis_outputs_match_holdout_predictions(spark, awkward, tmp_path):
    report_df = run_analysis(awkward.cohort(), str(tmp_path))
    pdf = modelling.holdout_predictions(spark, awkward.folder).toPandas()
    train_pdf = pdf[pdf.split_name == "train"]
    test_pdf = pdf[pdf.split_name == "test"]
    models = logistic.load_models(spark, str(tmp_path / "models"))
    curves = pd.read_parquet(tmp_path / "roc_curves").sort_values("point_no")

    metrics = report_df.first()
    assert (metrics.test_rows, metrics.test_delinquent) == (
        len(test_pdf),
        test_pdf.is_delinquent.sum(),
    )
    for prefix, score in SCORES.items():
        assert models[score].slopes[score] == pytest.approx(
            fit_reference_coefficients(train_pdf, score)[0]
        )
        assert pdf[f"{prefix}_probability"].values == pytest.approx(
            sigmoid(fit_reference_predictor(train_pdf, score)(pdf[score]))
        )
        auc = pairwise_auc(test_pdf[f"{prefix}_probability"], test_pdf.is_delinquent)
        curve = curves[curves.score_name == score]
        assert (
            metrics[f"{prefix}_auc"]
            == pytest.approx(auc)
            == np.trapezoid(curve.tpr, curve.fpr)
        )

    assert_matches_sql(
        report_df.select(report_df.columns[:6]),
        awkward.folder,
        definition_sql("score_correlation"),
    )
    for folder, query_name in {
        "score_density": "score_density",
        "fico_histogram": "score_histogram",
    }.items():
        assert_matches_sql(
            spark.read.parquet(str(tmp_path / folder)),
            awkward.folder,
            definition_sql(query_name),
        )


def test_model_handles_score_positively_correlated_with_risk(spark):
    study = validation.HoldoutStudy.fit(
        make_cohort(spark, [(600, 700, 0, 20), (800, 700, 1, 20)])
    )
    assert study.report().select("correlation", "fico_auc", "vs4_auc").first() == (
        None,
        1.0,
        0.5,
    )


def test_cross_validated_auc_uses_out_of_fold_predictions(spark, awkward):
    weighted_pdf = to_labelled_rows(fold_counts(awkward.cohort())).toPandas()
    pdf = weighted_pdf.loc[weighted_pdf.index.repeat(weighted_pdf.copies)]
    expected = []
    for fold, test_pdf in pdf.groupby("fold"):
        for score in SCORES.values():
            auc = pairwise_auc(
                fit_reference_predictor(pdf[pdf.fold != fold], score)(test_pdf[score]),
                test_pdf.is_delinquent,
            )
            expected.append(
                (score, fold, len(test_pdf), test_pdf.is_delinquent.sum(), auc)
            )
    assert_same_rows(
        modelling.cross_validated_auc(spark, awkward.folder).collect(), expected
    )


def test_out_of_time_validation_trains_on_earlier_quarters(
    spark, awkward_folder, cohort
):
    valid_pdf = cohort[
        cohort.acquisition_quarter.str.fullmatch("[0-9]{4}Q[1-4]", na=False)
    ]
    expected = []
    for score in SCORES.values():
        model = fit_reference_predictor(
            valid_pdf[valid_pdf.acquisition_quarter < "2022Q1"], score
        )
        for quarter, test_pdf in valid_pdf[
            valid_pdf.acquisition_quarter >= "2022Q1"
        ].groupby("acquisition_quarter"):
            log_odds = model(test_pdf[score])
            labels = test_pdf.is_delinquent
            auc = pairwise_auc(log_odds, labels) if labels.nunique() == 2 else None
            metrics = sigmoid(log_odds).mean(), log_loss(log_odds, labels), auc
            expected.append((score, quarter, len(test_pdf), labels.sum(), *metrics))
    assert_same_rows(
        modelling.out_of_time_validation(spark, awkward_folder).collect(), expected
    )


def test_calibration_per_band(spark, awkward_folder, cohort):
    expected = []
    for score in SCORES.values():
        model = fit_reference_predictor(cohort, score)
        for band, pdf in cohort.groupby(
            np.digitize(cohort[score], [620, 660, 700, 740, 780])
        ):
            probs = sigmoid(model(pdf[score]))
            labels = pdf.is_delinquent
            expected.append(
                (
                    score,
                    band,
                    len(pdf),
                    labels.mean(),
                    probs.mean(),
                    ((probs - labels) ** 2).mean(),
                )
            )
    assert_same_rows(
        modelling.calibration_by_band(spark, awkward_folder).collect(), expected
    )


def test_combined_model_matches_reference_fit(spark, awkward_folder, cohort):
    expected, labels = [], cohort.is_delinquent
    for name, feature_cols in {
        "fico": ["fico_score"],
        "vs4": ["vs4_trimerge"],
        "both": [*SCORES.values()],
    }.items():
        (intercept, *slopes), log_odds = logistic_optimum(cohort[feature_cols], labels)
        slopes = map(dict(zip(feature_cols, slopes)).get, SCORES.values())
        expected.append(
            (
                name,
                intercept,
                *slopes,
                log_loss(log_odds, labels),
                pairwise_auc(log_odds, labels),
            )
        )
    assert_same_rows(
        modelling.combined_score_model(spark, awkward_folder).collect(), expected, 1e-6
    )


@pytest.mark.parametrize(
    "extremes",
    [
        [(2**31 - 1, 700, 0), (700, -(2**31), 1)],
        [(2**31 - 1, 700, 1), (-(2**31), 2**31 - 1, 0)],
        [(2**31 - 1, 2**31 - 1, 0)],
    ],
)
def test_fit_converges_with_extreme_scores(spark, medium_folder, extremes):
    rows = (
        select(
            medium_folder, "SELECT fico_score, vs4_trimerge, is_delinquent FROM cohort"
        )
        + extremes
    )
    *scores, labels = np.array(rows, float).T
    design_matrix = np.column_stack([np.ones(len(rows)), *scores])

    def compute_objective(intercept, *slopes):
        mask = [True, *(slope is not None for slope in slopes)]
        weights = [intercept, *(slope or 0 for slope in slopes)]
        log_odds = design_matrix @ weights
        errors = np.where(
            labels == 1,
            -np.exp(-np.logaddexp(0, log_odds)),
            np.exp(-np.logaddexp(0, -log_odds)),
        )
        gradient = design_matrix.T @ errors + [0, *weights[1:]]
        assert (np.abs(gradient) < 1e-7 * (np.abs(design_matrix).T @ np.abs(errors)))[
            mask
        ].all()
        return (
            len(rows) * log_loss(log_odds, labels)
            + np.dot(weights[1:], weights[1:]) / 2
        )

    models = multivariate.combined_score_models(make_cohort(spark, rows)).collect()
    objectives = {model.model_name: compute_objective(*model[1:4]) for model in models}
    assert objectives["both"] <= min(objectives["fico"], objectives["vs4"])
    for name, model in logistic.fit_score_models(make_cohort(spark, rows)).items():
        assert compute_objective(
            model.intercept, *map(model.slopes.get, SCORES.values())
        ) == pytest.approx(objectives[name.partition("_")[0]])


@pytest.mark.parametrize(
    "fit", [logistic.fit_scores, multivariate.combined_score_models, conversion_lines]
)
def test_solver_raises_at_iteration_limit(sample, monkeypatch, fit):
    monkeypatch.setattr(logistic, "_MAX_STEPS", 2)
    monkeypatch.setattr("scoreduel.models.conversion._MAX_PASSES", 2)
    with pytest.raises(Exception, match="did not converge|stopped short"):
        fit(sample.cohort())


def test_risk_factor_models_match_reference_fit(spark, awkward_folder, cohort):
    pdf = cohort.filter(
        regex="^original_(ltv|dti|interest)|fico_score|vs4_trimerge|is_delinquent"
    ).astype(float)
    pdf = pdf[
        pdf.original_ltv.between(0, 100) & pdf.original_dti.between(0, 100)
    ].dropna()
    features = pdf.filter(like="original_").assign(
        ltv=pdf.original_ltv > 80, dti=pdf.original_dti > 43
    )
    expected, labels = [], pdf.is_delinquent
    for name, score in {"base": None, **SCORES}.items():
        weights, log_odds = logistic_optimum(
            features.join(pdf[score]) if score else features, labels
        )
        metrics = (
            score and weights[-1],
            log_loss(log_odds, labels),
            pairwise_auc(log_odds, labels),
        )
        expected.append((name, len(pdf), *metrics))
    assert_same_rows(
        modelling.risk_factor_models(spark, awkward_folder).collect(), expected, 1e-6
    )


@pytest.mark.parametrize("portfolio", ["medium", "awkward"])
def test_random_forests_generalise_to_holdout_set(spark, request, portfolio):
    folder = request.getfixturevalue(f"{portfolio}_folder")
    predictions_df = modelling.nonlinear_challenger(spark, folder)
    test_pdf = predictions_df.toPandas()
    aucs = dict(challenger.compute_prediction_aucs(predictions_df).collect())
    ((cohort_size,),) = select(folder, "SELECT count(*) FROM cohort")

    assert len(test_pdf) == cohort_size - 7 * cohort_size // 10
    for prefix, score in SCORES.items():
        probs = test_pdf[f"{prefix}_probability"]
        labels = test_pdf.is_delinquent
        assert probs.between(0, 1).all()
        assert aucs[score] == pytest.approx(pairwise_auc(probs, labels))
        assert aucs[score] > pairwise_auc(
            -test_pdf[score], labels
        ) - 0.01 - 1 / math.sqrt(labels.sum())


def assert_lines_are_optimal(lines, fico, vs4):
    """Assert that each line minimises its loss. Both losses are convex, so a zero gradient is sufficient."""
    assert [line.loss_name for line in lines] == ["squared", "huber"]
    for line, huber_delta in zip(lines, (math.inf, 25)):
        residual = vs4 - line.intercept - line.slope * fico
        clipped = np.clip(residual, -huber_delta, huber_delta)
        assert line.pair_count == len(fico)
        assert line.mean_loss == pytest.approx(
            np.mean(clipped * (residual - clipped / 2))
        )
        assert [
            clipped.mean(),
            (clipped * (fico - fico.mean())).mean(),
        ] == pytest.approx([0, 0], abs=1e-5)


def test_conversion_lines_minimise_their_losses(spark, awkward_folder):
    pairs = [
        row
        for row in select(awkward_folder, "SELECT fico_score, vs4_trimerge FROM merged")
        if None not in row
    ]
    assert_lines_are_optimal(
        modelling.score_conversion_line(spark, awkward_folder).collect(),
        *np.array(pairs).T,
    )


@pytest.mark.parametrize(
    "pairs",
    [
        [(600, 610), (700, 710)],
        [(600, 0), (600, 999), (700, 0), (700, 999)],
        [(0, 999), (300, 4), (650, 850), (700, 300), (999, 0)],
    ],
    ids=["exact fit", "flat optimum", "only outliers"],
)
def test_conversion_lines_are_optimal_on_edge_cases(spark, pairs):
    lines = conversion_lines(
        make_cohort(spark, [(*pair, 0) for pair in pairs])
    ).collect()
    assert_lines_are_optimal(lines, *np.array(pairs).T)


@pytest.mark.parametrize("rows", [[], [(700, 600, 0), (700, 800, 0)]])
def test_conversion_lines_are_null_without_two_distinct_fico_scores(spark, rows):
    lines = conversion_lines(make_cohort(spark, rows)).collect()
    assert lines == [
        (name, len(rows), None, None, None) for name in ("squared", "huber")
    ]


@pytest.mark.parametrize("seed", range(6))
def test_optimal_bands_match_brute_force_search(spark, seed):
    # Small counts make ties between candidate cut points common; with seed 0 all candidates tie.
    rng = np.random.default_rng(seed)
    bad = rng.integers(0, seed + 1, 13).tolist()
    good = rng.integers(1, 4, 13).tolist()
    sizes = np.add(bad, good).tolist()
    rows = [
        (score, 700, label, n)
        for label, counts in ((1, bad), (0, good))
        for score, n in enumerate(counts)
        if n
    ]

    def to_bands(cuts):
        return [
            (low, high - 1, sum(sizes[low:high]), sum(bad[low:high]))
            for low, high in pairwise((0, *cuts, 13))
        ]

    candidates = [
        bands
        for bands in map(to_bands, combinations(range(1, 13), 4))
        if all(20 * b[2] >= sum(sizes) for b in bands)
    ]
    best_bands = min(
        candidates,
        key=lambda bands: sum(Fraction(d * (n - d), n) for *_, n, d in bands),
    )
    expected = [
        ("fico_score", band_no, *band, band[3] / band[2])
        for band_no, band in enumerate(best_bands, 1)
    ]
    assert_same_rows(
        grading.find_optimal_bands(make_cohort(spark, rows)).collect(), expected
    )
