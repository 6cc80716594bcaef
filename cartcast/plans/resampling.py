"""Jobs that resample the training sequences, where positives (purchases) are rare. The test set is excluded."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.operators import resampling
from cartcast.operators.encoding import ENCODED_COLUMNS, Encoder
from cartcast.operators.neighbours import nearest_neighbours
from cartcast.operators.sequences import CATEGORY_INDICATORS, CATEGORY_MEASURES
from cartcast.plans.common import (
    TRAINING_FILTER,
    resolve_output_dir,
    split_sequence_labels,
    split_sequences,
)
from cartcast.runtime import materialise
from cartcast.sources.files import write_table


def _encode_training_sequences(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Encode the training sequences. Jobs that write them out pass `folder` to save the encoder alongside."""
    train_df = split_sequences(spark, data_dir).filter(TRAINING_FILTER)
    encoder = Encoder.fit(train_df, CATEGORY_INDICATORS, CATEGORY_MEASURES)
    if folder is not None:
        encoder.save(spark, f"{folder}/encoder")
    return materialise(
        encoder.transform(train_df).select("sequence_id", "label", *ENCODED_COLUMNS)
    )


def undersample_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the sequences to keep when randomly undersampling negatives to a 1:2 positive-to-negative ratio."""
    train_df = (
        split_sequence_labels(spark, data_dir).filter(TRAINING_FILTER).drop("split")
    )
    return resampling.mark_undersampled(train_df, "sequence_id")


def oversample_minority(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Oversample positive sequences to a 1:10 positive-to-negative ratio, and write the `resampled` table."""
    train_df = split_sequences(spark, data_dir).filter(TRAINING_FILTER).drop("split")
    marked_df = resampling.mark_oversampled(train_df, "sequence_id")
    resampling.repeat_copies(marked_df).write.parquet(
        f"{resolve_output_dir(spark, 'oversample_minority', output_dir)}/resampled"
    )
    return marked_df.select("sequence_id", "label", "n_copies")


def tomek_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag negatives in Tomek links (opposite-class mutual nearest neighbours) to clean the class boundary."""
    return resampling.mark_tomek_links(
        _encode_training_sequences(spark, data_dir), "sequence_id"
    ).drop(*ENCODED_COLUMNS)


def edited_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sequences as noisy if any of their three nearest neighbours has a different label (ENN)."""
    return resampling.mark_edited(
        _encode_training_sequences(spark, data_dir), "sequence_id"
    ).drop(*ENCODED_COLUMNS)


def approx_neighbours(
    spark: SparkSession, data_dir: str, *, k: int = resampling.SMOTE_NEIGHBOURS
) -> DataFrame:
    """Find each sequence's approximate nearest neighbours in one pass; a few across cell boundaries may be missed."""
    neighbours_df = nearest_neighbours(
        _encode_training_sequences(spark, data_dir), "sequence_id", k, exact=False
    )
    return neighbours_df.selectExpr(
        "sequence_id", "posexplode(neighbours) AS (place, neighbour)"
    ).selectExpr(
        "sequence_id",
        "place + 1 AS neighbour_rank",
        "neighbour.id AS neighbour_id",
        "neighbour.distance",
    )


def smote_examples(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Generate synthetic positive sequences with SMOTE to reach a 1:5 positive-to-negative ratio.

    The full rows, including their interpolated one-hot features, are written to the `synthetic` table.
    """
    output_path = resolve_output_dir(spark, "smote_examples", output_dir)
    encoded_df = _encode_training_sequences(spark, data_dir, output_path)
    synthetic_df = write_table(
        resampling.synthetic_positives(encoded_df, "sequence_id"),
        f"{output_path}/synthetic",
    )
    measure_exprs = [
        f"measures[{i}] AS {name}" for i, name in enumerate(CATEGORY_MEASURES)
    ]
    return synthetic_df.selectExpr("*", *measure_exprs).drop(*ENCODED_COLUMNS)


def smote_enn(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Balance the classes with SMOTE, then clean both classes with edited nearest neighbours (ENN).

    The retained rows and their encoded features are written to the `kept` table, ready for training.
    """
    output_path = resolve_output_dir(spark, "smote_enn", output_dir)
    marked_df = materialise(
        resampling.mark_smote_enn(
            _encode_training_sequences(spark, data_dir, output_path), "sequence_id"
        ).selectExpr(
            "if(example_no IS NULL, 'real', 'synthetic') AS origin",
            "coalesce(example_no, sequence_id) AS example_id",
            *("label", "source_id", "neighbour_id", "gap", "kept", *ENCODED_COLUMNS),
        )
    )
    marked_df.filter("kept = 1").drop("kept").write.parquet(f"{output_path}/kept")
    return marked_df.drop(*ENCODED_COLUMNS)
