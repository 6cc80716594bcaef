"""Jobs that build and profile ordered event sequences from sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.operators import sequences, transitions
from cartcast.operators.per_user import per_session
from cartcast.operators.profiling import correlations, nonfinite_counts
from cartcast.operators.steps import TIMINGS, with_step_timing
from cartcast.plans.common import read_modelled_log
from cartcast.sources.tables import read_event_log


def category_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one labelled example per session and category, with event, timing and price dispersion features."""
    return per_session(read_modelled_log(spark, data_dir), sequences.category_sequences)


def product_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one labelled example per short product visit within a session."""
    return per_session(read_modelled_log(spark, data_dir), sequences.product_sequences)


def product_sequence_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of product visit length, duration and price for feature selection."""
    return correlations(
        product_sequences(spark, data_dir),
        ["sequence_len", "duration", *sequences.PRODUCT_MEASURES],
    )


def sequence_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences and slow sessions for each product-level event path."""
    return sequences.path_frequencies(
        per_session(read_modelled_log(spark, data_dir), sequences.product_paths)
    )


def inference_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build full category sequences, including the last event, for next-event prediction."""
    return per_session(read_modelled_log(spark, data_dir), sequences.open_sequences)


def first_steps_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the first eight event types and timestamps of each session into columns."""
    return per_session(read_modelled_log(spark, data_dir), sequences.first_steps)


def session_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event transition counts and probabilities per session, across all categories."""
    return per_session(read_event_log(spark, data_dir), transitions.transition_matrix)


def session_cart_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cart abandonment, hesitation and event entropy features per session, across all categories."""
    return per_session(read_event_log(spark, data_dir), transitions.cart_features)


def step_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute timing features for each step before the last event of a short sequence."""
    sequences_df = with_step_timing(
        per_session(read_modelled_log(spark, data_dir), sequences.step_sequences)
    )
    steps_df = sequences_df.selectExpr(
        "sequence_id", "target_time", "inline_outer(steps)"
    ).filter("step_no IS NOT NULL")
    timing_columns = [f"{name}_norm" for name in TIMINGS]
    return steps_df.select(
        "sequence_id",
        "step_no",
        "event_type",
        "event_time",
        "target_time",
        *timing_columns,
    )


def nonfinite_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the infinite and missing values that sequence features would have without the division-by-zero guard."""
    unguarded_dispersion = F.expr(
        "if(price_median = 0, price_iqr * double('inf'), price_dispersion)"
    )
    features_df = category_sequences(spark, data_dir).withColumn(
        "price_dispersion", unguarded_dispersion
    )
    return nonfinite_counts(features_df, sequences.CATEGORY_MEASURES)
