"""Exact-size holdout splits, cross-validation folds and class weights.

Rows are sampled by a hash of their id, so splits are deterministic across jobs and clusters.
Each function scans its input more than once; checkpoint the input first if it is expensive to compute.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions import literals, named_columns
from cartcast.operators.ranking import (
    add_random_ranks,
    build_sample_predicates,
    running_totals,
)
from cartcast.settings import SEED

DEFAULT_NUM_FOLDS = 5
DEFAULT_HOLDOUT_FRACTION = Fraction(1, 5)


class OneClassError(ValueError):
    """Raised when the training data has too few examples, or none, of one of the two classes."""


@dataclass(frozen=True)
class ClassCounts:
    """Counts of positive (label 1) and negative (label 0) examples."""

    positives: int
    negatives: int

    @classmethod
    def of(cls, examples: DataFrame, weight: str = "1") -> Self:
        """Count the examples in each class, weighting each row by the SQL expression `weight`."""
        count_exprs = [
            f"coalesce(sum(if(label = {label}, {weight}, 0)), 0)" for label in (1, 0)
        ]
        return cls(*examples.selectExpr(*count_exprs).first())

    @property
    def total(self) -> int:
        """The total number of examples."""
        return self.positives + self.negatives

    @property
    def has_both(self) -> bool:
        """Whether both classes are present."""
        return self.positives > 0 and self.negatives > 0

    @property
    def balanced_weight(self) -> str:
        """SQL expression for a sample weight that gives each class half of the total weight."""
        return f"try_divide({self.total}, 2 * if(label = 1, {self.positives}L, {self.negatives}L))"

    def require_both(self, at_least: int = 1) -> Self:
        """Raise `OneClassError` if either class has fewer than `at_least` examples."""
        if min(self.positives, self.negatives) < at_least:
            raise OneClassError(
                f"training needs at least {at_least} of each label, "
                f"got {self.positives} positive and {self.negatives} negative examples"
            )
        return self


def with_class_weights(examples: DataFrame) -> DataFrame:
    """Add two class-balancing weight columns and the prior log-odds of the positive class."""
    counts = ClassCounts.of(examples)
    log_odds = (
        literals.double(math.log(counts.positives / counts.negatives))
        if counts.has_both
        else "double(NULL)"
    )
    weight_columns = named_columns(
        ratio_weight=f"if(label = 1, try_divide({counts.negatives}, {counts.positives}), 1D)",
        balanced_weight=counts.balanced_weight,
        prior_log_odds=log_odds,
    )
    return examples.select("*", *weight_columns)


def stratified_split(
    examples: DataFrame,
    row_id: str,
    test: Fraction = DEFAULT_HOLDOUT_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add `split`: 'test' for the `test` fraction of each class, rounded to the nearest row, else 'train'."""
    (is_test,) = build_sample_predicates(
        examples, row_id, [lambda n: _round_half_up(n * test)], "label", seed
    )
    return examples.withColumn("split", F.expr(f"if({is_test}, 'test', 'train')"))


def three_way_split(
    examples: DataFrame,
    row_id: str,
    test: Fraction = DEFAULT_HOLDOUT_FRACTION,
    validation: Fraction = DEFAULT_HOLDOUT_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add a stratified `split` column with the values 'test', 'validation' and 'fit'.

    The `validation` fraction applies to the rows left after the `test` fraction is held out.
    """

    def get_test_size(n: int) -> int:
        return _round_half_up(n * test)

    def get_holdout_size(n: int) -> int:
        return get_test_size(n) + _round_half_up((n - get_test_size(n)) * validation)

    is_test, is_holdout = build_sample_predicates(
        examples, row_id, [get_test_size, get_holdout_size], "label", seed
    )
    return examples.withColumn(
        "split", F.expr(f"if({is_test}, 'test', if({is_holdout}, 'validation', 'fit'))")
    )


def random_split(
    examples: DataFrame,
    row_id: str,
    test: Fraction = DEFAULT_HOLDOUT_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add an unstratified `split`: 'test' for the `test` fraction of all rows, rounded up, else 'train'."""
    (is_test,) = build_sample_predicates(
        examples, row_id, [lambda n: math.ceil(n * test)], seed=seed
    )
    return examples.withColumn("split", F.expr(f"if({is_test}, 'test', 'train')"))


def stratified_limit(
    examples: DataFrame, row_id: str, max_rows: int | None, seed: int = SEED
) -> DataFrame:
    """Downsample to about `max_rows` rows, taking the same fraction of each class, rounded up.

    The input is returned unchanged if it is within the limit or `max_rows` is None.
    """
    sample_fraction = (
        1 if max_rows is None else Fraction(max_rows, max(examples.count(), 1))
    )
    if sample_fraction >= 1:
        return examples
    (is_sampled,) = build_sample_predicates(
        examples,
        row_id,
        [lambda n: math.ceil(n * sample_fraction)],
        "label",
        seed,
        stream="'fitted'",
    )
    return examples.filter(is_sampled)


def assign_shuffled_folds(
    examples: DataFrame, row_id: str, n_folds: int = DEFAULT_NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a zero-based `fold`, assigned round-robin within each class in seeded random order."""
    return _assign_by_rank(
        add_random_ranks(examples, row_id, ["label"], seed),
        "fold",
        f"int((draw - 1) % {n_folds})",
    )


def assign_ordered_folds(
    examples: DataFrame, row_id: str, n_folds: int = DEFAULT_NUM_FOLDS
) -> DataFrame:
    """Add a zero-based `ordered_fold` by splitting each class into `n_folds` contiguous ranges of ascending id."""
    ranked_df = running_totals(examples, [row_id], {"draw": "1"}, by=["label"])
    return _assign_by_rank(
        ranked_df, "ordered_fold", f"int({n_folds} * (draw - 1) DIV draw_total)"
    )


def _round_half_up(value: Fraction) -> int:
    return math.floor(value + Fraction(1, 2))


def _assign_by_rank(
    ranked_df: DataFrame, column_name: str, fold_expr: str
) -> DataFrame:
    return ranked_df.withColumn(column_name, F.expr(fold_expr)).drop(
        "draw", "draw_total"
    )
