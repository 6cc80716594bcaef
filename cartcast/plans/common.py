"""The data sets, reports and failure handling that several jobs share."""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import wraps
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cartcast.models.registry import PRODUCTION_FEATURES
from cartcast.operators import metrics, sequences
from cartcast.operators.cleaning import filter_categories
from cartcast.operators.features import BASE_FEATURES, COUNT_FEATURES, FULL_FEATURES
from cartcast.operators.labels import (
    base_training_set,
    counts_training_set,
    full_training_set,
)
from cartcast.operators.per_user import Build, per_session
from cartcast.operators.sequences import CATEGORY_INDICATORS, CATEGORY_MEASURES
from cartcast.operators.splits import (
    OneClassError,
    random_split,
    stratified_split,
    three_way_split,
)
from cartcast.operators.steps import with_step_timing
from cartcast.runtime import (
    map_concurrently,
    materialise,
    new_scratch_path,
    get_shared_dir,
    create_small_dataframe,
)
from cartcast.settings import Windows
from cartcast.sources.files import report_table
from cartcast.sources.tables import read_event_log

TRAINING_FILTER = "split != 'test'"
TEST_FILTER = "split = 'test'"
FIT_FILTER = "split = 'fit'"
VALIDATION_FILTER = "split = 'validation'"

logger = logging.getLogger(__name__)


class FeatureSet(NamedTuple):
    """What a user model reads, how its training set is built, and how users are held out from it."""

    features: Sequence[str]
    build: Callable[[DataFrame, Windows], DataFrame]
    split: Callable[[DataFrame, str], DataFrame]


# By the name that is saved with a model. Counts cover all categories, though the base set has columns of their names.
FEATURE_SETS = {
    PRODUCTION_FEATURES: FeatureSet(BASE_FEATURES, base_training_set, stratified_split),
    "counts": FeatureSet(COUNT_FEATURES, counts_training_set, random_split),
    "full": FeatureSet(FULL_FEATURES, full_training_set, stratified_split),
}


def resolve_output_dir(spark: SparkSession, job: str, output_dir: str | None) -> str:
    """Where a job keeps what it writes."""
    folder = output_dir.rstrip("/") if output_dir else new_scratch_path(spark, job)
    logger.info("%s writes to %s", job, folder)
    return folder


def resolve_registry_dir(spark: SparkSession, job: str, output_dir: str | None) -> str:
    """Where a job adds a version to a registry. The default is the same for all runs, so versions accumulate."""
    return resolve_output_dir(
        spark, job, output_dir or f"{get_shared_dir(spark).rstrip('/')}/cartcast/models"
    )


def read_modelled_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log rows of the modelled categories."""
    return filter_categories(read_event_log(spark, data_dir))


def split_users(
    spark: SparkSession,
    data_dir: str,
    windows: Windows,
    feature_set: str = PRODUCTION_FEATURES,
) -> DataFrame:
    """The training set of one of `FEATURE_SETS`, checkpointed, with the `split` that its models are trained on."""
    _, build, split = FEATURE_SETS[feature_set]
    return split(
        materialise(build(read_event_log(spark, data_dir), windows)), "user_id"
    )


def split_sequence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The id, label and `split` of every category sequence."""
    labels = per_session(
        read_modelled_log(spark, data_dir),
        lambda events, _: sequences.sequence_labels(events),
    )
    return three_way_split(materialise(labels), "sequence_id")


def split_sequences(
    spark: SparkSession,
    data_dir: str,
    inputs: Sequence[str] = CATEGORY_INDICATORS + CATEGORY_MEASURES,
    build: Build = sequences.category_examples,
) -> DataFrame:
    """Category sequences with their label, `inputs` and `split`, checkpointed."""
    examples = per_session(read_modelled_log(spark, data_dir), build)
    return three_way_split(
        materialise(examples.select("sequence_id", "label", *inputs)), "sequence_id"
    )


def split_short_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short category sequences with timed steps, checkpointed. Their `split` is drawn among all sequences."""
    examples = materialise(
        per_session(read_modelled_log(spark, data_dir), sequences.step_sequences)
    )
    return with_step_timing(three_way_split(examples, "sequence_id").filter("is_short"))


def write_reports(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> None:
    """Write several reports side by side."""
    map_concurrently(
        spark, lambda name: report_table(tables[name], folder, name), tables
    )


def build_quality_reports(
    predictions: DataFrame, by: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """The usual reports on rows of `label` and `probability`, at their own `threshold` if they have one."""
    scores = predictions.withColumnRenamed("probability", "score")
    at = {"threshold": "threshold"} if "threshold" in scores.columns else {}
    points = metrics.operating_points(scores.drop("threshold"), by)
    return {
        "ranking": metrics.curve_areas(points, by),
        "half_recall": metrics.point_at_recall(points, by),
        "classes": metrics.classification_report(scores, by, **at),
        "confusion": metrics.confusion_metrics(scores, by, **at),
    }


def return_empty_on_single_class(
    schema: str,
) -> Callable[[Callable[..., DataFrame]], Callable[..., DataFrame]]:
    """Make a training job log why it cannot learn from its data and return no rows, instead of failing."""

    def decorate(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(job)
        def run(spark: SparkSession, *args: object, **options: object) -> DataFrame:
            try:
                return job(spark, *args, **options)
            except OneClassError as reason:
                logger.warning("%s fitted nothing: %s", job.__name__, reason)
                return create_small_dataframe(spark, [], schema)

        return run

    return decorate
