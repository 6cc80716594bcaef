"""Document quality rules with cutoffs calibrated to bound the false rejection rate.

Labelled documents are split in two. The design split builds a schedule of cutoff levels from lenient to
strict. On the test split, each stratum advances through the levels while the exact binomial upper bound on
its false rejection rate stays within the limit. Stopping at the first failure (fixed-sequence testing)
corrects for testing multiple levels, and a Bonferroni correction accounts for multiple strata. See
Angelopoulos et al., "Learn then Test" (2021).
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from string import ascii_uppercase
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.functions import literals
from cartcast.functions.draws import uniform
from cartcast.llm.binomial import clopper_pearson_upper_bound
from cartcast.llm.rows import TEXT, null_safe_key, with_lookup_value, with_struct_fields
from cartcast.operators.skew import BROADCAST_BYTES, measure
from cartcast.runtime import materialise
from cartcast.settings import SEED
from cartcast.sources.files import read_json, write_json

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)

# Short or highly repetitive documents are rejected regardless of labels and are excluded from the guarantee.
BASE_FAILED = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

_SYMBOLS = b"#*$%&|<>"
_CAPITALS = ascii_uppercase.encode()


class Rule(NamedTuple):
    """Rejects documents whose `signal`, a SQL expression over `COUNT_COLUMNS`, exceeds a cutoff.

    `cutoffs` must be in descending order.
    """

    name: str
    signal: str
    cutoffs: tuple[float, ...]


RULES = (
    Rule(
        "symbols",
        "n_symbols / greatest(word_chars, 1)",
        (0.3, 0.2, 0.12, 0.08, 0.05, 0.03, 0.02, 0.01),
    ),
    Rule(
        "capitals",
        "n_capitals / greatest(word_chars, 1)",
        (0.8, 0.6, 0.5, 0.4, 0.3, 0.2, 0.15, 0.1),
    ),
    Rule(
        "repeated_words",
        "n_repeat_words / greatest(n_words, 1)",
        (0.45, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15, 0.1),
    ),
    Rule(
        "repeated_lines",
        "n_dup_lines / greatest(n_lines, 1)",
        (0.8, 0.6, 0.5, 0.4, 0.3, 0.2, 0.15, 0.1),
    ),
)


@dataclass(frozen=True)
class RiskSettings:
    """With probability `1 - error`, the cutoffs reject at most `false_rejection` of every stratum's good documents.

    `design_share` is the fraction of good labelled documents used to build the cutoff schedule. `good_worth` is
    the cost of rejecting a good document relative to keeping a bad one. Neither affects the guarantee.
    """

    false_rejection: float = 0.05
    error: float = 0.05
    design_share: float = 0.25
    good_worth: float = 2.0


@dataclass(frozen=True)
class Thresholds:
    """Calibrated rules and the strictness level selected for each stratum.

    `ladder` is the cutoff schedule: each level holds the number of cutoffs applied per rule; level 0 rejects nothing.
    `strata` has, per labelled stratum, its level (`rung`), the number of good test documents (`n_good`), how many
    that level rejects (`n_rejected`), the upper `bound` on its false rejection rate, and its `cutoffs` by rule.
    """

    stratum: str
    rules: Sequence[Rule]
    ladder: Sequence[tuple[int, ...]]
    strata: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load thresholds written by `save`. Rules are executed as SQL, so only load from a trusted folder."""
        payload = read_json(spark, f"{folder}/rules.json")
        rules = tuple(
            Rule(name, signal, tuple(cutoffs))
            for name, signal, cutoffs in payload["rules"]
        )
        return cls(
            payload["stratum"],
            rules,
            list(map(tuple, payload["ladder"])),
            spark.read.parquet(f"{folder}/strata"),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the rules and cutoffs to a new folder for later use on unlabelled documents."""
        self.strata.write.parquet(f"{folder}/strata")
        write_json(
            spark,
            {"stratum": self.stratum, "rules": self.rules, "ladder": self.ladder},
            f"{folder}/rules.json",
        )


def with_counts(docs: DataFrame) -> DataFrame:
    """Add `COUNT_COLUMNS`, computed over the full text, and `base_failed`. Null text is treated as empty and fails.

    Words are split on ASCII whitespace. `word_chars` counts their code points, `n_symbols` and
    `n_capitals` the characters in #*$%&|<> and A to Z, `n_lines` the non-blank lines, `n_dup_lines`
    those that duplicate an earlier line, and `n_repeat_words` the words in any repeated trigram.
    """

    def count_batch(texts: pa.Array) -> pa.Array:
        count_matrix = np.array(
            [_compute_text_counts(text.as_py()) for text in texts], np.int64
        ).reshape(-1, len(COUNT_COLUMNS))
        return pa.StructArray.from_arrays(list(count_matrix.T), COUNT_COLUMNS)

    counts = F.arrow_udf(
        count_batch, ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    )(F.expr(TEXT))
    return with_struct_fields(docs, counts).withColumn(
        "base_failed", F.expr(BASE_FAILED)
    )


def calibrate(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: RiskSettings = RiskSettings(),
    rules: Sequence[Rule] = RULES,
) -> Thresholds:
    """Calibrate cutoffs for each value of the `stratum` column, including null, using all labelled documents.

    `labels` has `doc_id` and `quality` (1 for good, 0 for bad). Other labels and null ids are ignored.
    Duplicate texts count as one example, which is good if any copy is labelled good. The guarantee assumes
    that labelled texts are a random sample of their stratum. A stratum with too few labels stays at level 0.
    """
    examples = materialise(
        _build_calibration_examples(docs, labels, stratum, rules, risk.design_share)
    )
    schedule = _build_cutoff_schedule(examples.filter("NOT is_test"), rules, risk)
    test_counts = (
        examples.filter("is_test")
        .groupBy(
            "stratum", _first_rejecting_level(F.col("notches"), schedule).alias("rung")
        )
        .count()
    )
    alpha = risk.error / max(examples.select("stratum").distinct().count(), 1)
    n_levels = len(schedule)
    limit = risk.false_rejection

    def select_level(counts: pa.Table) -> pa.Table:
        rejected = (
            np.bincount(counts["rung"], counts["count"], n_levels + 1)
            .cumsum()
            .astype(np.int64)
        )
        level, bound = 0, 0.0
        while (
            level + 1 < n_levels
            and (
                next_bound := clopper_pearson_upper_bound(
                    rejected[level + 1], rejected[-1], alpha
                )
            )
            <= limit
        ):
            level, bound = level + 1, next_bound
        result = {
            "rung": [level],
            "n_good": [rejected[-1]],
            "n_rejected": [rejected[level]],
            "bound": [bound],
        }
        return pa.table({"stratum": counts["stratum"][:1], **result})

    schema = "stratum string, rung long, n_good long, n_rejected long, bound double"
    strata = (
        test_counts.groupBy("stratum")
        .applyInArrow(select_level, schema)
        .withColumn("cutoffs", _cutoffs(rules, schedule))
    )
    return Thresholds(stratum, rules, schedule, materialise(strata))


def with_verdict(docs: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Add the `with_counts` columns, the stratum's level (`rung`), and the `kept` flag.

    A signal equal to its cutoff passes. In a stratum without labels, only `base_failed` applies.
    Rows are evaluated independently, so duplicates get the same result and empty input gives empty output.
    Input columns pass through, except that any with the same name as an added column are replaced.
    """
    levels = thresholds.strata.filter("rung > 0").select(
        null_safe_key("stratum"), "rung"
    )
    docs_with_level = with_lookup_value(
        docs, null_safe_key(thresholds.stratum), levels, "rung"
    )
    docs_with_counts = with_counts(
        docs_with_level.withColumn("rung", F.expr("coalesce(rung, 0)"))
    )
    passes_rules = _first_rejecting_level(
        _count_passed_cutoffs(thresholds.rules), thresholds.ladder
    ) > F.col("rung")
    return docs_with_counts.withColumn("kept", ~F.col("base_failed") & passes_rules)


def keep_good(docs: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Return the rows that pass `with_verdict`, unchanged and without a shuffle."""
    packed = docs.select(F.struct("*").alias("original"), "text", thresholds.stratum)
    return with_verdict(packed, thresholds).filter("kept").select("original.*")


def _compute_text_counts(text: str) -> tuple[int, ...]:
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    n_spaces = len(data) - sum(map(len, words))
    n_symbols, n_capitals = (
        len(data) - len(data.translate(None, chars)) for chars in (_SYMBOLS, _CAPITALS)
    )
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len(text) - n_spaces,
        n_symbols,
        n_dup_lines,
        _count_repeated_words(words),
        len(lines),
        n_capitals,
    )


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    occurrences = Counter(trigrams)
    if len(occurrences) == len(trigrams):
        return 0
    starts = [
        start for start, trigram in enumerate(trigrams) if occurrences[trigram] > 1
    ]
    return 3 + sum(min(later - earlier, 3) for earlier, later in pairwise(starts))


def _build_calibration_examples(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str,
    rules: Sequence[Rule],
    design_fraction: float,
) -> DataFrame:
    """Return one row per labelled text and stratum that passes the base rules. All bad texts go to the design split."""
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
    valid_labels = materialise(
        valid_labels.groupBy("doc_id").agg(F.expr("max(quality) = 1 AS is_good"))
    )
    texts = docs.select(
        "doc_id", "text", F.col(stratum).cast("string").alias("stratum")
    )
    if measure(valid_labels)[1] <= BROADCAST_BYTES:
        labelled_counts = with_counts(
            texts.join(F.broadcast(valid_labels), "doc_id")
        ).withColumn("text", F.xxhash64("text"))
    else:
        labelled_counts = (
            with_counts(texts)
            .withColumn("text", F.xxhash64("text"))
            .join(valid_labels, "doc_id")
        )
    examples = labelled_counts.groupBy("stratum", "text").agg(
        F.max("is_good").alias("is_good"),
        F.max("base_failed").alias("base_failed"),
        F.max(_count_passed_cutoffs(rules)).alias("notches"),
    )
    is_test = f"is_good AND {uniform('text', SEED, literals.text('holdout'))} >= {literals.double(design_fraction)}"
    return examples.filter("NOT base_failed").selectExpr(
        "stratum", "is_good", "notches", f"{is_test} AS is_test"
    )


def _count_passed_cutoffs(rules: Sequence[Rule]) -> Column:
    """Count the cutoffs a document passes for each rule. A level that applies more cutoffs rejects it."""
    return F.array(
        *[
            sum((F.expr(rule.signal) <= cutoff).cast("int") for cutoff in rule.cutoffs)
            for rule in rules
        ]
    )


def _build_cutoff_schedule(
    design_examples: DataFrame, rules: Sequence[Rule], risk: RiskSettings
) -> list[tuple[int, ...]]:
    """Greedily tighten the rule with the largest utility gain, one cutoff per level.

    Collects one aggregate per cell of the cutoff grid to the driver.
    """
    utility = F.expr(
        f"sum(if(is_good, {literals.double(risk.good_worth / risk.design_share)}, -1D))"
    )
    cells = design_examples.groupBy("notches").agg(utility).collect()
    passed_cutoffs = np.array([cell for cell, _ in cells]).reshape(-1, len(rules))
    utilities = np.array([value for _, value in cells])

    def compute_utility(level: tuple[int, ...]) -> float:
        return utilities[(passed_cutoffs >= level).all(axis=1)].sum()

    schedule = [(0,) * len(rules)]
    while True:
        current = schedule[-1]
        candidate_paths = [
            [
                (*current[:i], n_cutoffs, *current[i + 1 :])
                for n_cutoffs in range(current[i] + 1, target + 1)
            ]
            for i, rule in enumerate(rules)
            for target in range(current[i] + 1, len(rule.cutoffs) + 1)
        ]
        best_path = max(
            candidate_paths,
            key=lambda levels: compute_utility(levels[-1]),
            default=[current],
        )
        if compute_utility(best_path[-1]) <= compute_utility(current):
            return schedule
        schedule += best_path


def _first_rejecting_level(
    passed_cutoffs: Column, ladder: Sequence[tuple[int, ...]]
) -> Column:
    """Return the lowest level that rejects a document, or the number of levels if none does."""
    first_level = F.when(F.lit(False), 0)
    for level_index, (previous, level) in enumerate(pairwise(ladder), start=1):
        rule_index = int(np.argmax(np.subtract(level, previous)))
        first_level = first_level.when(
            passed_cutoffs[rule_index] < level[rule_index], level_index
        )
    return first_level.otherwise(len(ladder))


def _cutoffs(rules: Sequence[Rule], ladder: Sequence[tuple[int, ...]]) -> Column:
    """Return a struct of each rule's cutoff at the level in the `rung` column, with null for disabled rules."""
    cutoffs_by_rule = {
        rule.name: [(None, *rule.cutoffs)[level[i]] for level in ladder]
        for i, rule in enumerate(rules)
    }
    level = F.col("rung").cast("int")
    return F.struct(
        *[
            F.lit(values).cast("array<double>")[level].alias(name)
            for name, values in cutoffs_by_rule.items()
        ]
    )
