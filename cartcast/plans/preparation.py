"""Jobs that split, weight, scale and encode examples. Held-out rows are excluded from fitting to avoid leakage."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.operators import splits
from cartcast.operators.encoding import Indicators
from cartcast.operators.features import BASE_FEATURES
from cartcast.operators.labels import user_labels
from cartcast.operators.scaling import fit_robust_scaler, fit_standard_scaler
from cartcast.operators.sequences import (
    CATEGORY_INDICATORS,
    CATEGORY_MEASURES,
    category_sequences,
)
from cartcast.operators.steps import (
    TIMINGS,
    Vocabulary,
    fit_step_scaler,
    with_scaled_steps,
)
from cartcast.plans.common import (
    FIT_FILTER,
    TRAINING_FILTER,
    resolve_output_dir,
    read_modelled_log,
    split_sequence_labels,
    split_sequences,
    split_short_sequences,
    split_users,
)
from cartcast.runtime import materialise
from cartcast.settings import TWO_DAY_WINDOWS, Windows


def stratified_split(
    spark: SparkSession, data_dir: str, *, windows: Windows = TWO_DAY_WINDOWS
) -> DataFrame:
    """Split users 80/20 into train and test sets, stratified by label and deterministic across jobs and clusters."""
    return splits.stratified_split(
        materialise(user_labels(read_modelled_log(spark, data_dir), windows)), "user_id"
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, *, windows: Windows = TWO_DAY_WINDOWS
) -> DataFrame:
    """Assign training users to five stratified folds, both shuffled (`fold`) and in id order (`ordered_fold`)."""
    ordered_folds_df = splits.assign_ordered_folds(
        _training_labels(spark, data_dir, windows), "user_id"
    )
    return splits.assign_shuffled_folds(ordered_folds_df, "user_id").select(
        "user_id", "label", "fold", "ordered_fold"
    )


def class_weights(
    spark: SparkSession, data_dir: str, *, windows: Windows = TWO_DAY_WINDOWS
) -> DataFrame:
    """Add class weights to the training users so that buyers (the minority) and non-buyers contribute equally."""
    return splits.with_class_weights(_training_labels(spark, data_dir, windows))


def _training_labels(spark: SparkSession, data_dir: str, windows: Windows) -> DataFrame:
    return (
        stratified_split(spark, data_dir, windows=windows)
        .filter(TRAINING_FILTER)
        .drop("split")
    )


def sequence_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split category sequences 64/16/20 into fit, validation and test sets, stratified by label."""
    return split_sequence_labels(spark, data_dir)


def standard_scaled_features(
    spark: SparkSession,
    data_dir: str,
    *,
    windows: Windows = TWO_DAY_WINDOWS,
    output_dir: str | None = None,
) -> DataFrame:
    """Impute and standardise the base features using training statistics, and save the scaler for inference."""
    users_df = split_users(spark, data_dir, windows)
    scaler = fit_standard_scaler(users_df.filter(TRAINING_FILTER), BASE_FEATURES)
    scaler.save(
        spark,
        f"{resolve_output_dir(spark, 'standard_scaled_features', output_dir)}/scaler.json",
    )
    return scaler.transform(users_df).selectExpr(
        "user_id", "split", "label", *BASE_FEATURES
    )


def robust_scaled_sequences(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Scale numeric sequence features by median and IQR to limit the effect of outliers, and save the scaler."""
    sequences_df = split_sequences(spark, data_dir, CATEGORY_MEASURES)
    scaler = fit_robust_scaler(sequences_df.filter(TRAINING_FILTER), CATEGORY_MEASURES)
    scaler.save(
        spark,
        f"{resolve_output_dir(spark, 'robust_scaled_sequences', output_dir)}/scaler.json",
    )
    return scaler.transform(sequences_df).select(
        "sequence_id", "split", "label", *CATEGORY_MEASURES
    )


def one_hot_sequences(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Map each sequence's category and text to one-hot indices, and save the mapping for inference."""
    sequences_df = split_sequences(
        spark, data_dir, CATEGORY_INDICATORS, category_sequences
    )
    indexer = Indicators.fit(sequences_df.filter(TRAINING_FILTER), CATEGORY_INDICATORS)
    indexer.save(f"{resolve_output_dir(spark, 'one_hot_sequences', output_dir)}/slots")
    return indexer.transform(sequences_df).selectExpr(
        "sequence_id",
        "split",
        "category_id_slot AS category_slot",
        "seq_slot",
        f"{indexer.n_slots} AS n_slots",
    )


def padded_sequences(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Encode short sequences as fixed-length arrays of token ids, and save the vocabulary for inference."""
    sequences_df = split_short_sequences(spark, data_dir)
    vocabulary = Vocabulary.fit(sequences_df.filter(FIT_FILTER))
    vocabulary.save(
        spark, f"{resolve_output_dir(spark, 'padded_sequences', output_dir)}/vocabulary"
    )
    return vocabulary.transform(sequences_df).select(
        "sequence_id", "split", "label", "token_ids", "n_tokens"
    )


def scaled_steps(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Standardise the step timings of short sequences, and save the scaler for inference."""
    sequences_df = split_short_sequences(spark, data_dir)
    scaler = fit_step_scaler(sequences_df.filter(FIT_FILTER))
    scaler.save(
        spark, f"{resolve_output_dir(spark, 'scaled_steps', output_dir)}/scaler.json"
    )
    steps_df = with_scaled_steps(sequences_df, scaler).selectExpr(
        "sequence_id", "split", "inline_outer(scaled_steps)"
    )
    timing_cols = [f"{name}_scaled" for name in TIMINGS]
    return steps_df.filter("step_no IS NOT NULL").select(
        "sequence_id", "step_no", "split", *timing_cols
    )
