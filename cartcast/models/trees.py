"""Tree ensemble representation used for persistence, scoring and explanation."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Any, ClassVar, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cartcast.kernels import trees as kernel
from cartcast.models.base import INPUTS
from cartcast.sources.schema import require_columns

# The model is sent to every task, so cap its size at 4,000 full trees of depth 7.
MAX_NODES = 1_020_000


class Node(NamedTuple):
    """A tree node: either a split that routes values <= `threshold` to `left_no`, or a leaf with a `leaf_value`."""

    tree_no: int
    node_no: int
    feature: str | None
    threshold: float | None
    null_left: bool | None
    left_no: int | None
    right_no: int | None
    leaf_value: float | None
    n_rows: int


@dataclass(frozen=True)
class TreeEnsemble:
    """An ensemble whose margin is `intercept` plus each tree's predicted leaf value. Trees are rooted at node 0."""

    intercept: float
    nodes: tuple[Node, ...]
    features: tuple[str, ...]

    SCHEMA: ClassVar[str] = (
        "intercept double, nodes array<struct<tree_no int, node_no int, feature string, threshold double, "
        "null_left boolean, left_no int, right_no int, leaf_value double, n_rows bigint>>, features array<string>"
    )

    def __post_init__(self) -> None:
        if len(self.nodes) > MAX_NODES:
            raise ValueError(
                f"a model of {len(self.nodes)} nodes is over the limit of {MAX_NODES}"
            )

    @classmethod
    def from_row(cls, row: Row) -> Self:
        """Deserialise a model from a saved row. If no feature order was stored, order features by first use."""
        nodes = tuple(Node(**node.asDict()) for node in row.nodes)
        stored_features = (row.features if "features" in row else None) or []
        split_features = [node.feature for node in nodes if node.feature is not None]
        return cls(
            row.intercept,
            nodes,
            tuple(dict.fromkeys([*stored_features, *split_features])),
        )

    def to_row(self) -> tuple[Any, ...]:
        """Serialise the model to a tuple matching `SCHEMA`."""
        return (
            self.intercept,
            [node._asdict() for node in self.nodes],
            list(self.features),
        )

    def first_trees(self, n_trees: int) -> Self:
        """Return the ensemble truncated to its first `n_trees` trees."""
        return replace(
            self, nodes=tuple(node for node in self.nodes if node.tree_no < n_trees)
        )

    def expected_margin(self) -> float:
        """Return the mean margin over the training rows."""
        return self.intercept + sum(map(kernel.expected_value, self._nested()))

    def with_margin(self, df: DataFrame) -> DataFrame:
        """Add the `margin` column. Null feature values are routed by each split's `null_left`."""
        trees, intercept = self._nested(), self.intercept
        margin = self._apply(
            df,
            lambda x: pa.array(kernel.predict_margins(trees, intercept, x)),
            "double",
        )
        return df.withColumn("margin", margin)

    def with_staged_margins(
        self, df: DataFrame, tree_counts: Sequence[int]
    ) -> DataFrame:
        """Add `margins`, the margin at each ensemble size in `tree_counts`, which must be in ascending order."""
        trees, intercept = self._nested(), self.intercept
        margins = self._apply(
            df,
            lambda x: kernel.to_arrow_lists(
                kernel.predict_staged_margins(trees, intercept, x, tree_counts)
            ),
        )
        return df.withColumn("margins", margins)

    def with_shapley_values(
        self, df: DataFrame, feature_groups: Sequence[Sequence[str]] | None = None
    ) -> DataFrame:
        """Add `attributions`, one Shapley value per feature. Their sum plus `expected_margin` equals the margin.

        If `feature_groups` is given, values are summed per group. Features not used in any split contribute 0.
        """
        trees = self._nested()
        index_by_feature = self._tested_lines()
        feature_groups = (
            [[name] for name in self.features]
            if feature_groups is None
            else feature_groups
        )
        group_indices = [
            [index_by_feature[name] for name in group if name in index_by_feature]
            for group in feature_groups
        ]
        attributions = self._apply(
            df,
            lambda x: kernel.to_arrow_lists(
                kernel.sum_feature_groups(
                    kernel.shapley_values(trees, x), group_indices
                )
            ),
        )
        return df.withColumn("attributions", attributions)

    def _apply(
        self,
        df: DataFrame,
        batch_fn: Callable[[np.ndarray], pa.Array],
        return_type: str = "array<double>",
    ) -> Column:
        """Apply the NumPy `batch_fn` as an Arrow UDF, since SQL for thousands of nodes is too large to compile.

        `batch_fn` receives only the features used in splits, and vectors stay sparse during transfer to the UDF.
        """
        n_features = len(self.features)
        split_indices = self._tested_places()

        def evaluate_dense_batch(rows: pa.Array) -> pa.Array:
            return batch_fn(kernel.to_feature_matrix(rows, n_features)[split_indices])

        def evaluate_sparse_batch(indices: pa.Array, values: pa.Array) -> pa.Array:
            return batch_fn(
                kernel.sparse_to_feature_matrix(indices, values, split_indices)
            )

        if INPUTS in df.columns:
            vector = F.unwrap_udt(F.col(INPUTS))
            indices = F.coalesce(
                vector["indices"], F.transform(vector["values"], lambda _, i: i)
            )
            return F.arrow_udf(evaluate_sparse_batch, return_type)(
                indices, vector["values"]
            )
        require_columns(df.columns, self.features, "the table to be scored")
        features_sql = ", ".join(f"double(`{name}`)" for name in self.features)
        return F.arrow_udf(evaluate_dense_batch, return_type)(
            F.expr(f"CAST(array({features_sql}) AS array<double>)")
        )

    def _tested_places(self) -> list[int]:
        split_features = {node.feature for node in self.nodes}
        return [i for i, name in enumerate(self.features) if name in split_features]

    def _tested_lines(self) -> dict[str, int]:
        return {
            self.features[feature_index]: matrix_row
            for matrix_row, feature_index in enumerate(self._tested_places())
        }

    def _nested(self) -> list[kernel.Split | float]:
        nodes_by_id = {(node.tree_no, node.node_no): node for node in self.nodes}
        index_by_feature = self._tested_lines()

        def build_subtree(node: Node) -> kernel.Split | float:
            if node.feature is None:
                return float(node.leaf_value)
            left = nodes_by_id[node.tree_no, node.left_no]
            right = nodes_by_id[node.tree_no, node.right_no]
            left_fraction = left.n_rows / (left.n_rows + right.n_rows)
            return kernel.Split(
                index_by_feature[node.feature],
                node.threshold,
                node.null_left,
                left_fraction,
                build_subtree(left),
                build_subtree(right),
            )

        return [
            build_subtree(node)
            for (_, node_no), node in sorted(nodes_by_id.items())
            if node_no == 0
        ]
