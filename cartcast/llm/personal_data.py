"""Detect and redact personal data (PII) with regex patterns and gradient-boosted trees.

Valid strict matches are always accepted. Loose patterns generate additional, overlapping candidates.
The trees score each candidate on format and context, against a per-kind threshold calibrated on holdout
examples. The trees are compiled to SQL, so a scan is a single pass with no shuffle or Python UDF.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import accumulate
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.functions import literals
from cartcast.llm import spans
from cartcast.llm.rows import (
    TEXT,
    restore_original_columns,
    sample_texts,
    pack_original_columns,
)
from cartcast.models.boosting import BoostingSettings, fit_boosted_trees
from cartcast.models.trees import Node, TreeEnsemble
from cartcast.runtime import materialise
from cartcast.sources.files import read_json, write_json

KINDS = ("email", "ip", "card", "phone", "ssn", "iban")

BOOSTING = BoostingSettings(
    n_trees=20,
    learning_rate=0.3,
    max_depth=6,
    max_leaves=64,
    min_leaf_rows=5,
    positive_weight=1,
)
MAX_TRAINING_TEXTS = 20_000

# One in every N annotated texts is held out for threshold calibration.
_HOLD_OUT_EVERY = 4
_MARGIN_STEP = 0.01

# Cheap preconditions for a match, which let most texts skip most patterns.
_PREFILTERS = {
    "has_digit": "text RLIKE '[0-9]'",
    "has_at": "contains(text, '@')",
    "has_colon": "contains(text, ':')",
    "has_bracket": "contains(text, '[') OR contains(text, '(')",
}


class Pattern(NamedTuple):
    """A Java regex for one PII kind, with its prefilter (`clue`) and a SQL predicate that validates a match `hit`."""

    kind: str
    regex: str
    clue: str = "has_digit"
    is_valid: str = "true"


def luhn_remainder(digits: str) -> str:
    """Return SQL for the Luhn sum of a digit string modulo 10, which is 0 for a valid card number."""
    weighted_digit = (
        "if(place % 2 = 0, int(digit), array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(digit)])"
    )
    terms = (
        f"transform(split(reverse({digits}), ''), (digit, place) -> {weighted_digit})"
    )
    return f"aggregate({terms}, 0, (total, term) -> total + term) % 10"


def _hit_rlike(part: str, regex: str) -> str:
    return f"hit.{part} RLIKE {literals.text(regex)}"


def _hit_regexp_count(regex: str) -> str:
    return f"regexp_count(hit.value, {literals.text(regex)})"


def _has_digits(min_digits: int, max_digits: int) -> str:
    return _hit_rlike("value", rf"^(?:[^0-9]*+[0-9]){{{min_digits},{max_digits}}}$")


_IS_CARD = f"if({_has_digits(13, 19)}, {luhn_remainder("translate(hit.value, ' -', '')")} = 0, false)"
_IS_IPV4 = _hit_rlike(
    "value",
    r"^(?:(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]?)|0++)(?:\.|$)){4}$",
)

# Possessive quantifiers and anchors avoid backtracking and deep recursion on long runs.
STRICT_PATTERNS = (
    Pattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "has_at",
    ),
    Pattern("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", is_valid=_IS_IPV4),
    Pattern("card", r"[0-9](?:[\x20-]?[0-9])++", is_valid=_IS_CARD),
    Pattern("phone", r"\+[0-9][\x20().0-9-]+[0-9]", is_valid=_has_digits(9, 15)),
)

LOOSE_PATTERNS = (
    Pattern(
        "email",
        r"(?<![\p{L}\d._%+-])[\p{L}\d._%+-]++@[\p{L}\d-]++(?:\.[\p{L}\d-]++)*+",
        "has_at",
        _hit_rlike("value", r"\.\p{L}{2,}+$"),
    ),
    Pattern(
        "email",
        r"(?i)(?<![\w.])[\w.]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        "has_bracket",
    ),
    Pattern("ip", r"\d(?<!\d\d)\d*+(?:\.\d++){2,}+", is_valid=_IS_IPV4),
    Pattern(
        "ip",
        r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}\p{XDigit}{1,4}+(?![\w:])",
        "has_colon",
        _hit_rlike("value", r"\d.*::|::.*\d|^(?:\w+:){7}"),
    ),
    Pattern(
        "card",
        r"\d(?<!\d\d)(?:\d{11,18}|\d{3}(?:[ -]\d{4,6}){2,3})(?!\d)",
        is_valid=_IS_CARD,
    ),
    Pattern(
        "phone",
        r"(?=[\d+(])(?<![\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{1,4}\)[ .-]?)?\d{1,4}(?:[ ./-]?\d{2,4}){1,5}(?!\d)",
        is_valid=_has_digits(9, 15),
    ),
    Pattern(
        "ssn",
        r"\d(?<!\d\d)\d\d[ -]?\d\d[ -]?\d{4}(?!\d)",
        is_valid=_hit_rlike("value", r"^(?!000|666|9)"),
    ),
    Pattern("iban", r"[A-Z](?<!\w\w)[A-Z]\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?\b"),
)

# Context keywords: words that precede PII, words that precede other numbers, and units that follow amounts.
_PERSONAL_CUES = (
    "account|address|amex|bank|call|card|carte|cell|client|contact|fax|host|iban|ip|karte|login|mail|mastercard|"
    "mobile|phone|reach|security|ssn|tarjeta|tel|telefon|teléfono|téléphone|visa"
)
_OTHER_CUES = (
    "build|chapter|code|date|dated|id|invoice|isbn|item|model|order|page|pages|part|price|ref|release|section|"
    "serial|sku|ticket|time|timestamp|total|tracking|version"
)
_UNITS = "bytes|eur|items|kg|km|ms|people|usd|views"

FEATURES = {
    "n_chars": "length(hit.value)",
    "n_digits": _hit_regexp_count(r"\d"),
    "n_letters": _hit_regexp_count(r"\p{L}"),
    "n_dots": _hit_regexp_count(r"\."),
    "n_hyphens": _hit_regexp_count("-"),
    "n_spaces": _hit_regexp_count(" "),
    "n_colons": _hit_regexp_count(":"),
    "n_years": _hit_regexp_count(r"(?<!\d)(?:19|20)\d\d(?!\d)"),
    "first_group": r"length(regexp_extract(hit.value, '[0-9]+', 0))",
    "last_group": r"length(regexp_extract(reverse(hit.value), '[0-9]+', 0))",
    "dials_out": _hit_rlike("value", "^[+(0]"),
    "glued_before": _hit_rlike("before", r"(?:[\w#$€£]|\w[./:@-])\z"),
    "glued_after": _hit_rlike("after", r"^(?:[\w@%]|[./:-]\w)"),
    "number_before": _hit_rlike("before", r"\d\)? \z|^ \z"),
    "number_after": _hit_rlike("after", r"^ \d|^ \z"),
    "personal_cue": _hit_rlike(
        "before", rf"(?iu)\b(?:{_PERSONAL_CUES})\b\W*(?:\w+\W+){{0,2}}\z"
    ),
    "other_cue": _hit_rlike("before", rf"(?i)\b(?:{_OTHER_CUES})\b\W*(?:\w+\W+)?\z"),
    "unit_after": _hit_rlike("after", rf"(?i)^ ?(?:{_UNITS})\b"),
}
_INPUTS = ("is_valid", *(f"is_{kind}" for kind in KINDS), *FEATURES)


@dataclass(frozen=True)
class SpanModel:
    """A tree ensemble and per-kind margin thresholds. Candidates of a kind with no threshold are never accepted."""

    trees: TreeEnsemble
    thresholds: Mapping[str, float]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Read a model kept by `save`. Refuses one that was fitted on other features than scans now compute."""
        payload = read_json(spark, path)
        if tuple(payload["features"]) != _INPUTS:
            raise ValueError(
                f"the model in {path} was fitted on other features; fit it again"
            )
        nodes = tuple(Node(*node) for node in payload["nodes"])
        return cls(
            TreeEnsemble(payload["intercept"], nodes, _INPUTS), payload["thresholds"]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the trees and thresholds to a new JSON file. No training text is stored."""
        write_json(
            spark, asdict(self.trees) | {"thresholds": dict(self.thresholds)}, path
        )


def fit_span_model(
    annotated: DataFrame,
    min_probability: float = 0.5,
    max_texts: int = MAX_TRAINING_TEXTS,
    settings: BoostingSettings = BOOSTING,
) -> SpanModel:
    """Fit a model on texts whose `personal_data` lists the `kind`, `start` and `end` of every ground-truth span.

    A quarter of the texts is held out, and the trees are fitted on at most `max_texts` of the rest. Each
    kind's threshold is the margin at which the isotonic regression of all its holdout candidates
    reaches `min_probability`, so a lower value redacts more. Raises if the labels are all positive or all negative.
    """
    spark = annotated.sparkSession
    texts = annotated.selectExpr(
        f"xxhash64({TEXT}) AS text_key", f"{TEXT} AS text", "personal_data AS truth"
    )
    texts = materialise(texts.distinct())
    is_holdout = F.expr(f"pmod(text_key, {_HOLD_OUT_EVERY}) = 0")
    train_texts = (
        sample_texts(texts.filter(~is_holdout), max_texts, settings.seed)
        .orderBy("draw")
        .limit(max_texts)
    )
    selected_texts = texts.filter(is_holdout).union(train_texts.drop("draw"))
    candidates = materialise(
        _labelled_candidates(
            selected_texts.repartition(spark.sparkContext.defaultParallelism)
        )
    )
    fitted = fit_boosted_trees(
        candidates.filter(~is_holdout), "candidate_key", _INPUTS, settings
    )

    scored_holdout = fitted.with_margin(candidates.filter(is_holdout))
    margin_buckets = scored_holdout.groupBy(
        "kind", F.floor(F.col("margin") / _MARGIN_STEP).alias("step")
    )
    residuals = defaultdict(dict)
    for kind, bucket, residual in margin_buckets.agg(
        F.sum("label") - min_probability * F.count("*")
    ).collect():
        residuals[kind][bucket * _MARGIN_STEP] = residual
    thresholds = {
        kind: isotonic_threshold(by_margin)
        for kind, by_margin in sorted(residuals.items())
    }
    thresholds = {
        kind: margin for kind, margin in thresholds.items() if margin is not None
    }
    return SpanModel(fitted.to_ensemble(spark), thresholds)


def isotonic_threshold(residuals: Mapping[float, float]) -> float | None:
    """Return the margin at which isotonic regression reaches a target probability, or None if it never exceeds it.

    `residuals` maps each margin to its sum of (label - target probability). The threshold lies halfway between
    the margin where their cumulative sum, in descending margin order, peaks and the next lower margin.
    """
    margins = sorted(residuals, reverse=True)
    max_total, index = max(
        (total, index)
        for index, total in enumerate(accumulate(map(residuals.get, margins)))
    )
    if max_total <= 0:
        return None
    next_lower = (
        margins[index + 1] + _MARGIN_STEP
        if index + 1 < len(margins)
        else min(margins[index], 0.0)
    )
    return (margins[index] + next_lower) / 2


def with_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add `personal_data`: spans with `kind`, `start`, `end` and `is_strict`, sorted by `KINDS` order, then start.

    All valid matches of `STRICT_PATTERNS` are included. A candidate that reaches its threshold is added unless
    another span contains it; for identical spans the earlier kind is kept. Null or empty text has no spans.
    Each row is scanned in full and independently, so duplicates are preserved and empty input gives empty output.
    Input columns pass through, except that an existing `personal_data` column is replaced.
    """
    margin = _trees_to_sql(model.trees)

    def build_span_sql(pattern: Pattern, is_strict: bool) -> str:
        sort_prefix = f"struct(hit.start AS start, -hit.end AS longest_first, {not is_strict} AS is_added"
        return f"{sort_prefix}, {KINDS.index(pattern.kind)} AS kind_no, hit.end AS end)"

    strict_spans = [
        f"transform(filter({_matches_sql(pattern)}, hit -> {pattern.is_valid}), hit -> {build_span_sql(pattern, True)})"
        for pattern in STRICT_PATTERNS
    ]
    candidates = [
        f"transform({_matches_sql(pattern)}, hit -> struct({build_span_sql(pattern, False)} AS span, {_inputs_sql(pattern)} AS inputs, "
        f"{literals.double(model.thresholds[pattern.kind])} AS threshold))"
        for pattern in LOOSE_PATTERNS
        if pattern.kind in model.thresholds
    ]
    accepted_spans = (
        [
            f"filter(concat({', '.join(candidates)}), one -> {margin} >= one.threshold).span"
        ]
        if candidates
        else []
    )
    containment_filter = (
        "filter(by_start, (one, i) -> NOT one.is_added OR one.end > covered[i])"
    )
    by_start = f"sort_array(concat({', '.join(strict_spans + accepted_spans)}))"
    deduped_spans = spans.let(
        "by_start",
        by_start,
        spans.let("covered", spans.running_max_end("by_start"), containment_filter),
    )
    kind = f"array({', '.join(map(literals.text, KINDS))})[it.kind_no]"
    output_struct = f"struct({kind} AS kind, it.one.start AS start, it.one.end AS end, NOT it.one.is_added AS is_strict)"
    by_kind = f"sort_array(transform({deduped_spans}, one -> struct(one.kind_no AS kind_no, one AS one)))"
    texts = _with_prefilter_flags(pack_original_columns(docs, text=F.expr(TEXT)))
    return restore_original_columns(
        texts.withColumn(
            "personal_data", F.expr(f"transform({by_kind}, it -> {output_struct})")
        ),
        "personal_data",
    )


def redact_personal_data(scanned: DataFrame) -> DataFrame:
    """Replace each `personal_data` span in `text` with its kind."""
    return scanned.withColumn(
        "text", F.expr(spans.redact_spans("text", "personal_data"))
    )


def _with_prefilter_flags(texts: DataFrame) -> DataFrame:
    return texts.withColumns({name: F.expr(sql) for name, sql in _PREFILTERS.items()})


def _matches_sql(pattern: Pattern) -> str:
    return f"if({pattern.clue}, {spans.matches('text', pattern.regex)}, array())"


def _inputs_sql(pattern: Pattern) -> str:
    values = [
        pattern.is_valid,
        *(str(kind == pattern.kind) for kind in KINDS),
        *FEATURES.values(),
    ]
    return f"array({', '.join(f'double({value})' for value in values)})"


def _labelled_candidates(texts: DataFrame) -> DataFrame:
    def build_candidates_sql(pattern: Pattern) -> str:
        kind = literals.text(pattern.kind)
        is_positive = f"exists(truth, span -> span.kind = {kind} AND span.start = hit.start AND span.end = hit.end)"
        candidate = (
            f"struct(xxhash64(text_key, {kind}, hit.start, hit.end) AS candidate_key, {kind} AS kind, "
            f"int({is_positive} <=> true) AS label, {_inputs_sql(pattern)} AS inputs)"
        )
        return f"transform({_matches_sql(pattern)}, hit -> {candidate})"

    candidates = _with_prefilter_flags(texts).selectExpr(
        "text_key",
        f"inline(concat({', '.join(map(build_candidates_sql, LOOSE_PATTERNS))}))",
    )
    return candidates.withColumns(
        {name: F.col("inputs")[i] for i, name in enumerate(_INPUTS)}
    ).drop("inputs")


def _trees_to_sql(trees: TreeEnsemble) -> str:
    """Compile the ensemble to a SQL expression for the margin of the candidate bound to `one`."""
    nodes: Mapping[tuple[int, int], Node] = {
        (node.tree_no, node.node_no): node for node in trees.nodes
    }
    features: Sequence[str] = trees.features

    def compile_node(node: Node) -> str:
        if node.feature is None:
            return literals.double(node.leaf_value)
        left, right = (
            compile_node(nodes[node.tree_no, child_no])
            for child_no in (node.left_no, node.right_no)
        )
        return f"if(one.inputs[{features.index(node.feature)}] <= {literals.double(node.threshold)}, {left}, {right})"

    tree_exprs = [compile_node(node) for node in trees.nodes if node.node_no == 0]
    return " + ".join([literals.double(trees.intercept), *tree_exprs])
