"""Training and tuning jobs for models that predict whether a visit ends in a purchase.

The `classifier` argument accepts 'logistic' or 'trees'. Models on encoded visits are fitted on a
sample of at most `max_fitted_rows` training visits (two million by default); scoring is not sampled.
The learning curve has no row limit, and the sampler comparison applies one only if requested.
"""

from collections.abc import Sequence
from dataclasses import asdict, replace
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartcast.models import boosting, learning_curves, search
from cartcast.models.base import Fit, apply_threshold, predict
from cartcast.models.boosting import BoostingSettings, fit_with_early_stopping
from cartcast.models.calibration import CalibratedModel, fit_calibrated
from cartcast.models.registry import sequence_registry
from cartcast.models.sequence import (
    CATEGORY_CLASSIFIERS,
    MAX_FITTED_ROWS,
    SEQUENCE_BOOSTING,
    SequenceModel,
    StepInputs,
    TreeInputs,
    encode_category_examples,
    fit_category_logistic,
    fit_category_trees,
    fit_product_logistic,
    fit_step_trees,
)
from cartcast.models.slot_weights import SlotWeights
from cartcast.models.validation import cross_validate, fold_metrics
from cartcast.operators import metrics
from cartcast.operators.resampling import SAMPLERS
from cartcast.operators.sequences import (
    PRODUCT_INDICATORS,
    PRODUCT_MEASURES,
    category_examples,
)
from cartcast.operators.splits import (
    ClassCounts,
    stratified_limit,
    random_split,
    assign_shuffled_folds,
)
from cartcast.operators.steps import Vocabulary, fit_step_scaler
from cartcast.plans.common import (
    FIT_FILTER,
    TEST_FILTER,
    TRAINING_FILTER,
    VALIDATION_FILTER,
    return_empty_on_single_class,
    resolve_output_dir,
    resolve_registry_dir,
    build_quality_reports,
    write_reports,
    split_sequences,
    split_short_sequences,
)
from cartcast.plans.sequences import product_sequences
from cartcast.runtime import (
    map_concurrently,
    materialise,
    run_concurrently,
    create_small_dataframe,
    union_all,
)
from cartcast.sources.files import report_table, report_values, write_table

STEP_BOOSTING = BoostingSettings(n_trees=15, max_depth=4)
TIMED_STEP_POSITIVE_WEIGHT = 32

# Disable class weighting so that only the samplers affect class balance.
SAMPLER_BOOSTING = replace(boosting.EARLY_STOPPING, positive_weight=1)

CALIBRATED_BOOSTING = replace(
    SEQUENCE_BOOSTING, n_trees=100, max_depth=6, max_leaves=64
)

_PREDICTIONS_SCHEMA = (
    "sequence_id bigint, label int, probability double, prediction int"
)
_PREFIX_PREDICTIONS_SCHEMA = (
    "sequence_id bigint, split string, label int, seq string, sequence_len bigint, nb_product bigint, "
    "duration_mean_sec double, price_median double, price_dispersion double, probability double, prediction int"
)
_PROBABILITY_COLUMNS = ("raw_probability", "calibrated_probability")
_VALIDATION_METRICS = (*metrics.CONFUSION_RATES, "average_precision")


def _save_and_evaluate(
    model: SequenceModel, examples: DataFrame, output_path: str
) -> DataFrame:
    """Save the model, score the test set, and write the predictions and quality reports."""
    spark = examples.sparkSession
    model.save(spark, f"{output_path}/model")
    scored_df = predict(model, examples.filter(TEST_FILTER)).select(
        "sequence_id", "label", "probability", "prediction"
    )
    predictions = write_table(scored_df, f"{output_path}/predictions")
    write_reports(spark, build_quality_reports(predictions), output_path)
    return predictions


def _assign_training_folds(examples: DataFrame) -> DataFrame:
    return materialise(
        assign_shuffled_folds(examples.filter(TRAINING_FILTER), "sequence_id")
    )


def _split_product_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    visits = product_sequences(spark, data_dir).select(
        "sequence_id", "label", *PRODUCT_INDICATORS, *PRODUCT_MEASURES
    )
    return random_split(materialise(visits), "sequence_id", test=Fraction(3, 10))


def _undersample(examples: DataFrame) -> DataFrame:
    return materialise(SAMPLERS["undersample"](examples, "sequence_id"))


@return_empty_on_single_class(_PREDICTIONS_SCHEMA)
def category_sequence_model(
    spark: SparkSession,
    data_dir: str,
    *,
    max_fitted_rows: int = MAX_FITTED_ROWS,
    output_dir: str | None = None,
) -> DataFrame:
    """Train logistic regression to predict whether a category visit ends in a purchase, and save it with its encoder."""
    examples = split_sequences(spark, data_dir)
    model = fit_category_logistic(examples.filter(TRAINING_FILTER), max_fitted_rows)
    return _save_and_evaluate(
        model,
        examples,
        resolve_output_dir(spark, "category_sequence_model", output_dir),
    )


@return_empty_on_single_class(_PREFIX_PREDICTIONS_SCHEMA)
def prefix_sequence_model(
    spark: SparkSession,
    data_dir: str,
    *,
    max_fitted_rows: int = MAX_FITTED_ROWS,
    output_dir: str | None = None,
) -> DataFrame:
    """Train a category model on features that exclude the target event, and score every visit.

    Only these features are available for an in-progress visit, so each run registers a new version under
    `sequence_models` in the output directory for `score_open_sequences`. That version is reloaded for scoring.
    """
    examples = split_sequences(
        spark, data_dir, build=partial(category_examples, exclude_target=True)
    )
    model = fit_category_logistic(examples.filter(TRAINING_FILTER), max_fitted_rows)
    (encoder,), lr_model = model.stages, model.classifier.fitted
    registry_dir = resolve_registry_dir(spark, "prefix_sequence_model", output_dir)
    registry = sequence_registry(spark, registry_dir)
    version = registry.save(
        SlotWeights.of(
            encoder, lr_model.intercept, lr_model.coefficients.toArray().tolist()
        )
    ).saved_as
    loaded = registry.load(version)
    scored_df = materialise(
        predict(loaded.model, examples).select(
            StructType.fromDDL(_PREFIX_PREDICTIONS_SCHEMA).names
        )
    )
    write_reports(
        spark,
        build_quality_reports(scored_df.filter(TEST_FILTER)),
        f"{registry_dir}/reports/sequence-{loaded.model_id}",
    )
    return scored_df


@return_empty_on_single_class(_PREDICTIONS_SCHEMA)
def product_sequence_model(
    spark: SparkSession,
    data_dir: str,
    *,
    max_fitted_rows: int = MAX_FITTED_ROWS,
    output_dir: str | None = None,
) -> DataFrame:
    """Train on undersampled visits to predict whether a product visit ends in a purchase."""
    examples = _split_product_sequences(spark, data_dir)
    undersampled_df = _undersample(examples.filter(TRAINING_FILTER))
    model = fit_product_logistic(undersampled_df, max_fitted_rows)
    output_path = resolve_output_dir(spark, "product_sequence_model", output_dir)
    report_values(
        spark,
        asdict(ClassCounts.of(undersampled_df)),
        output_path,
        "undersampled_counts",
    )
    return _save_and_evaluate(model, examples, output_path)


@return_empty_on_single_class(_PREDICTIONS_SCHEMA)
def sequence_boosting(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: BoostingSettings = SEQUENCE_BOOSTING,
    max_fitted_rows: int = MAX_FITTED_ROWS,
    output_dir: str | None = None,
) -> DataFrame:
    """Train boosted trees on encoded sequences to predict whether a category visit ends in a purchase."""
    examples = split_sequences(spark, data_dir)
    model = fit_category_trees(
        examples.filter(TRAINING_FILTER), settings, max_fitted_rows
    )
    return _save_and_evaluate(
        model, examples, resolve_output_dir(spark, "sequence_boosting", output_dir)
    )


@return_empty_on_single_class("round_no int, validation_auc double, is_best int")
def early_stopped_boosting(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: BoostingSettings = boosting.EARLY_STOPPING,
    patience: int = boosting.EARLY_STOPPING_ROUNDS,
    max_fitted_rows: int = MAX_FITTED_ROWS,
    output_dir: str | None = None,
) -> DataFrame:
    """Train a boosted sequence model with early stopping on validation ROC-AUC, and return the AUC per round.

    Saves the model from the best round along with its test set `predictions`.
    `max_fitted_rows` limits only the rows used to fit the trees; the full validation set is evaluated.
    """
    examples = split_sequences(spark, data_dir)
    encoder, encoded_df = encode_category_examples(
        examples.filter(TRAINING_FILTER), max_rows=None
    )
    train_df = stratified_limit(
        encoded_df.filter(FIT_FILTER), "sequence_id", max_fitted_rows
    )
    validation_df = encoded_df.filter(VALIDATION_FILTER)
    inputs = TreeInputs.fit(train_df, encoder.measure_names, settings.min_leaf_rows)
    result = fit_with_early_stopping(
        inputs.transform(train_df),
        inputs.transform(validation_df),
        "sequence_id",
        inputs.names,
        settings,
        patience,
    )
    output_path = resolve_output_dir(spark, "early_stopped_boosting", output_dir)
    _save_and_evaluate(
        SequenceModel((encoder, inputs), result.model), examples, output_path
    )
    rows = [
        (n_trees, auc, int(n_trees == result.n_trees))
        for n_trees, auc in enumerate(result.history, start=1)
    ]
    return create_small_dataframe(
        spark, rows, "round_no int, validation_auc double, is_best int"
    )


@return_empty_on_single_class(
    "variant string, sequence_id bigint, split string, label int, probability double, threshold double, prediction int"
)
def step_sequence_model(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: BoostingSettings = STEP_BOOSTING,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict whether the last event is a purchase from the preceding ordered steps, with and without timing features.

    Each variant uses the threshold that maximises F1 on its validation set.
    """
    examples = split_short_sequences(spark, data_dir)
    train_df = examples.filter(FIT_FILTER)
    ClassCounts.of(train_df).require_both()
    vocabulary = Vocabulary.fit(train_df)
    variants = {
        "events": (StepInputs(vocabulary), settings),
        "events_and_times": (
            StepInputs(vocabulary, fit_step_scaler(train_df)),
            replace(settings, positive_weight=TIMED_STEP_POSITIVE_WEIGHT),
        ),
    }
    output_path = resolve_output_dir(spark, "step_sequence_model", output_dir)

    def fit_and_score(variant: str) -> DataFrame:
        inputs, variant_settings = variants[variant]
        model = fit_step_trees(train_df, inputs, "sequence_id", variant_settings)
        model.save(spark, f"{output_path}/models/{variant}")
        select_exprs = [
            f"'{variant}' AS variant",
            "sequence_id",
            "split",
            "label",
            "probability",
        ]
        scored_df = materialise(
            predict(model, examples.filter(f"NOT {FIT_FILTER}")).selectExpr(
                *select_exprs
            )
        )
        validation_df = scored_df.filter(VALIDATION_FILTER).withColumnRenamed(
            "probability", "score"
        )
        return apply_threshold(scored_df, metrics.tuned_threshold(validation_df))

    predictions = union_all(map_concurrently(spark, fit_and_score, variants))
    write_reports(
        spark, build_quality_reports(predictions, ["variant", "split"]), output_path
    )
    return predictions


def cross_validate_sequences(
    spark: SparkSession, data_dir: str, *, classifier: str = "logistic"
) -> DataFrame:
    """Cross-validate the category sequence model on five metrics, refitting the encoder for each fold."""
    train_df = _assign_training_folds(split_sequences(spark, data_dir))
    return cross_validate(
        train_df, CATEGORY_CLASSIFIERS[classifier], _VALIDATION_METRICS
    )


def cross_validate_product_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the product sequence model, undersampling only the training folds."""
    train_df = _assign_training_folds(_split_product_sequences(spark, data_dir))
    return cross_validate(
        train_df,
        lambda train_folds: fit_product_logistic(_undersample(train_folds)),
        _VALIDATION_METRICS,
    )


def sequence_learning_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    classifier: str = "logistic",
    metric: str = "recall",
    n_sizes: int = 4,
) -> DataFrame:
    """Compute the category model's learning curve: `metric` (recall by default) at several training set sizes.

    Each point is fitted on the full `fraction` of a fold's training sequences, with no row limit.
    """
    train_df = _assign_training_folds(split_sequences(spark, data_dir))
    train_sizes = learning_curves.even_fractions(n_sizes)
    fit_fn = partial(CATEGORY_CLASSIFIERS[classifier], max_rows=None)
    curve_df = learning_curves.learning_curve(
        train_df, "sequence_id", fit_fn, train_sizes, metric
    )
    return curve_df.withColumnRenamed("size", "fraction").drop(
        *learning_curves.FOLD_DETAILS
    )


def sequence_random_search(
    spark: SparkSession,
    data_dir: str,
    *,
    budget: search.Budget = search.SEQUENCE_SEARCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Tune boosting hyperparameters for category sequences by five-fold average precision, and save the best `model`."""
    train_df = _assign_training_folds(split_sequences(spark, data_dir))
    trials = search.search_settings(
        train_df, search.encoded_sequences, search.SEQUENCE_SPACE, budget
    )
    if ClassCounts.of(train_df).has_both:
        best_model = fit_category_trees(train_df, budget.cap(trials[0].settings))
        best_model.save(
            spark,
            f"{resolve_output_dir(spark, 'sequence_random_search', output_dir)}/model",
        )
    return search.trial_table(spark, trials, budget)


@return_empty_on_single_class(
    "sequence_id bigint, label int, raw_probability double, calibrated_probability double"
)
def calibrated_sequence_model(
    spark: SparkSession,
    data_dir: str,
    *,
    classifier: str = "logistic",
    output_dir: str | None = None,
) -> DataFrame:
    """Calibrate the sequence model's scores, which class weighting inflates, to match observed purchase rates.

    Saves the calibrated `model` and reports the `calibration_curves` before and after calibration.
    """
    examples = split_sequences(spark, data_dir)
    output_path = resolve_output_dir(spark, "calibrated_sequence_model", output_dir)
    return _calibrate(
        _assign_training_folds(examples),
        examples.filter(TEST_FILTER),
        CATEGORY_CLASSIFIERS[classifier],
        output_path,
    )[1]


@return_empty_on_single_class(
    "sequence_id bigint, fold int, label int, raw_probability double, calibrated_probability double"
)
def calibrated_sequence_boosting(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: BoostingSettings = CALIBRATED_BOOSTING,
    output_dir: str | None = None,
) -> DataFrame:
    """Cross-validate boosted trees on category sequences, and calibrate their scores on the held-out folds.

    Training sequences get out-of-fold predictions. Test sequences have a null `fold`; their raw scores come
    from a model fitted on the whole training set, and their calibrated scores from the five fold models.
    Saves the calibrated `model` and reports per-fold metrics (`folds`), `fold_means` and test `calibration_curves`.
    """
    examples = split_sequences(spark, data_dir)
    train_df = _assign_training_folds(examples)
    output_path = resolve_output_dir(spark, "calibrated_sequence_boosting", output_dir)
    fit_fn = partial(fit_category_trees, settings=settings)
    model, test_predictions = _calibrate(
        train_df, examples.filter(TEST_FILTER), fit_fn, output_path, score="probability"
    )
    fold_predictions = (
        model.with_member_output(fold, train_df.filter(f"fold = {fold}"))
        for fold in range(len(model.members))
    )
    oof_predictions = materialise(
        union_all(fold_predictions).select(
            "sequence_id", "fold", "label", *_PROBABILITY_COLUMNS
        )
    )
    metrics_df = fold_metrics(
        oof_predictions.selectExpr(
            "'trees' AS candidate", "fold", "label", "raw_probability AS score"
        )
    )
    metrics_df = materialise(metrics_df.select("fold", *_VALIDATION_METRICS))
    mean_metrics_df = metrics_df.agg(
        *[F.avg(metric).alias(metric) for metric in _VALIDATION_METRICS]
    )
    write_reports(
        spark, {"folds": metrics_df, "fold_means": mean_metrics_df}, output_path
    )
    return oof_predictions.unionByName(test_predictions, allowMissingColumns=True)


def _calibrate(
    train_df: DataFrame,
    test: DataFrame,
    fit_fn: Fit,
    output_path: str,
    score: str = "margin",
) -> tuple[CalibratedModel, DataFrame]:
    """Fit and save a calibrated model, and compare its test scores with those of an uncalibrated model."""
    spark = train_df.sparkSession
    raw_model, model = run_concurrently(
        spark,
        lambda: fit_fn(train_df),
        lambda: fit_calibrated(train_df, fit_fn, score=score),
    )
    scored_df = predict(
        raw_model, model.with_probability(test, "calibrated_probability")
    )
    scored_df = scored_df.withColumnRenamed("probability", "raw_probability").select(
        "sequence_id", "label", *_PROBABILITY_COLUMNS
    )
    test_predictions, _ = run_concurrently(
        spark,
        lambda: materialise(scored_df),
        lambda: model.save(spark, f"{output_path}/model"),
    )
    scores_by_stage = test_predictions.selectExpr(
        "label",
        "stack(2, 'before', raw_probability, 'after', calibrated_probability) AS (stage, score)",
    )
    report_table(
        metrics.calibration_curve(scores_by_stage, ["stage"]),
        output_path,
        "calibration_curves",
    )
    return model, test_predictions


def compare_samplers(
    spark: SparkSession,
    data_dir: str,
    *,
    samplers: Sequence[str] = tuple(SAMPLERS),
    settings: BoostingSettings = SAMPLER_BOOSTING,
    max_fitted_rows: int | None = None,
) -> DataFrame:
    """Compare resampling methods using five-fold cross-validation of boosted trees, resampling within each fold.

    Each sampler receives the fold's full training set, and the trees are fitted on its full output. If
    `max_fitted_rows` is set, they use a stratified sample of about that size, with duplicates sampled together.
    """
    selected_samplers = {name: SAMPLERS[name] for name in samplers}
    train_df = _assign_training_folds(split_sequences(spark, data_dir))
    return search.compare_samplers(
        train_df, selected_samplers, settings, max_fitted_rows=max_fitted_rows
    )
