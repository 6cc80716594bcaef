"""Input features for sequence models over short sequences: token ids and per-step timing."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.functions import named_columns
from cartcast.functions.arrays import pad
from cartcast.functions.times import DAY, HOUR, elapsed
from cartcast.operators.ranking import add_row_numbers
from cartcast.operators.scaling import Scaler, FeatureScaling
from cartcast.operators.skew import join_lookup_table
from cartcast.sources.files import read_json, write_json

TIMINGS = ("gap", "elapsed", "position")

# Vocabularies up to this size are inlined as an array literal; larger ones use a join.
MAX_INLINE_TOKENS = 64

_TOKENS = "array_remove(split(seq, ' '), '')"


def with_step_timing(sequences: DataFrame) -> DataFrame:
    """Add normalised timing features to each element of the `steps` array from `step_sequences`.

    The gap since the previous step is log-scaled so that one hour is 1, and the time since the first
    step so that one day is 1. Position ranges from 0 to 1. No feature depends on the last event.
    """
    gap_expr = elapsed("steps[greatest(i - 1, 0)].event_time", "step.event_time")
    elapsed_expr = elapsed("steps[0].event_time", "step.event_time")
    timed_steps_expr = f"""transform(steps, (step, i) -> named_struct(
        'step_no', i,
        'event_type', step.event_type,
        'event_time', step.event_time,
        'gap_norm', log1p({gap_expr}) / log1p({HOUR}),
        'elapsed_norm', log1p({elapsed_expr}) / log1p({DAY}),
        'position_norm', i / greatest(size(steps) - 1, 1)))"""
    return sequences.withColumn("steps", F.expr(timed_steps_expr))


def _is_blank(step: str) -> str:
    return f"({' + '.join(f'{step}.{name}_norm' for name in TIMINGS)} = 0)"


def fit_step_scaler(timed_sequences: DataFrame) -> Scaler:
    """Fit a scaler on the mean and population standard deviation of each timing feature.

    Steps whose timing features are all zero, such as the first of every sequence, are excluded.
    """
    steps = (
        timed_sequences.selectExpr("explode_outer(steps) AS step")
        .filter(f"NOT {_is_blank('step')}")
        .select("step.*")
    )
    feature_names = [f"{name}_norm" for name in TIMINGS]
    moments = steps.selectExpr(
        *[
            f"array(coalesce(avg({name}), 0D), if(min({name}) < max({name}), stddev_pop({name}), 1D))"
            for name in feature_names
        ]
    ).first()
    return Scaler(
        tuple(
            FeatureScaling(name, 0.0, *mean_stddev)
            for name, mean_stddev in zip(feature_names, moments, strict=True)
        )
    )


def with_scaled_steps(timed_sequences: DataFrame, scaler: Scaler) -> DataFrame:
    """Add `scaled_steps`, the standardised timing features of each step. All-zero steps stay 0, like padding."""
    fields = ", ".join(
        f"'{name}_scaled', if({_is_blank('step')}, 0D, {scaling.scaled(f'step.{scaling.feature}')})"
        for name, scaling in zip(TIMINGS, scaler.scalings, strict=True)
    )
    return timed_sequences.selectExpr(
        "*",
        f"transform(steps, step -> named_struct('step_no', step.step_no, {fields})) AS scaled_steps",
    )


@dataclass(frozen=True)
class Vocabulary:
    """A lookup `table` of `size` tokens, with ids assigned from 1 by descending frequency.

    Encoded sequences are zero-padded to `length`.
    """

    table: DataFrame
    size: int
    length: int

    @classmethod
    def fit(cls, train_df: DataFrame) -> Self:
        """Learn the vocabulary and maximum sequence length from the `seq` column of the training data."""
        token_counts = (
            train_df.selectExpr(f"posexplode({_TOKENS}) AS (token_no, token)")
            .groupBy("token")
            .agg(*named_columns(n="count(*)", reach="max(token_no) + 1"))
        )
        indexed_tokens = add_row_numbers(
            token_counts, [F.desc("n"), "token"], "token_id"
        )
        vocab_size, max_length = indexed_tokens.selectExpr(
            "count(*)", "coalesce(max(reach), 0)"
        ).first()
        return cls(
            indexed_tokens.selectExpr("token", "int(token_id) AS token_id"),
            vocab_size,
            max_length,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a vocabulary written by `save`."""
        return cls(
            spark.read.parquet(f"{folder}/tokens"),
            **read_json(spark, f"{folder}/shape.json"),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the token table, vocabulary size and sequence length to `folder`."""
        self.table.write.parquet(f"{folder}/tokens")
        write_json(
            spark, {"size": self.size, "length": self.length}, f"{folder}/shape.json"
        )

    def transform(self, sequences: DataFrame) -> DataFrame:
        """Add `token_ids` of the fitted length and their unpadded count `n_tokens`, dropping unknown tokens."""
        look_up_ids = (
            self._look_up_inline
            if self.size <= MAX_INLINE_TOKENS
            else self._look_up_by_join
        )
        output_columns = named_columns(
            token_ids=pad("known_ids", self.length, "0"),
            n_tokens=f"least(size(known_ids), {self.length})",
        )
        return look_up_ids(sequences).select("*", *output_columns).drop("known_ids")

    def _look_up_inline(self, sequences: DataFrame) -> DataFrame:
        tokens = [
            row.token for row in self.table.orderBy("token_id").take(MAX_INLINE_TOKENS)
        ]
        vocab_array = F.lit(tokens).cast("array<string>")
        token_ids = F.transform(
            F.expr(_TOKENS),
            lambda token: F.array_position(vocab_array, token).cast("int"),
        )
        return sequences.withColumn("known_ids", F.array_remove(token_ids, 0))

    def _look_up_by_join(self, sequences: DataFrame) -> DataFrame:
        encoded_df = (
            sequences.select("seq")
            .distinct()
            .selectExpr("seq", f"posexplode({_TOKENS}) AS (token_no, token)")
            .join(self.table, "token")
            .groupBy("seq")
            .agg(
                *named_columns(
                    known_ids="sort_array(collect_list(struct(token_no, token_id))).token_id"
                )
            )
        )
        joined_df = join_lookup_table(sequences, encoded_df, "seq", "left")
        return joined_df.withColumn("known_ids", F.expr("coalesce(known_ids, array())"))
