"""Incremental secret scanning across all versions of all files.

Each text is identified by its SHA-256, and each rule by a hash of its definition. The ledger, an append-only
Parquet table, records which rule versions have scanned which blobs, along with their findings. A scan processes
only the missing (blob, rule version) pairs, so new history scans only new blobs and editing a rule reruns only
that rule. The ledger stores offsets, never secret values. Implemented entirely in Spark SQL.
"""

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.functions import literals
from cartcast.llm import spans
from cartcast.llm.rows import TEXT, with_lookup_value
from cartcast.operators.skew import BROADCAST_BYTES, measure
from cartcast.runtime import materialise
from cartcast.sources.files import exists

LEDGER_SCHEMA = "blob_id binary, rule_versions array<string>, findings array<struct<rule_version string, start int, end int>>"

_BLOB_ID = f"unhex(sha2({TEXT}, 256))"


class SecretRule(NamedTuple):
    """A detection rule: a Java regex, and a SQL `condition` that each match (bound to `hit`) must satisfy."""

    kind: str
    pattern: str
    condition: str = "true"

    @property
    def version(self) -> str:
        """A hash of the rule definition, which changes whenever the rule is edited."""
        return hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:16]


# Assignments of eight or more characters to a credential-like name, access key ids, and long hex strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?[A-Za-z0-9+/_.=-]+""",
        "hit.value RLIKE " + literals.text(r"""^[^:=]++[:=]\x20*+["']?+.{8}"""),
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# The base rules plus the published formats of other common credentials.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]++-----)?",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+"),
    SecretRule("url_password", r"://[^\s:/@]{1,128}+:[^\s/@]{3,128}+@"),
    SecretRule(
        "bearer", r"Bearer [A-Za-z0-9._~+/-]{20,}+=*+", "hit.value RLIKE '[0-9]'"
    ),
    SecretRule(
        "service_token",
        r"(?=[Agsx])(?:AIza|gh[oprsu]_|glpat-|sk_live_|xox[abprs]-)[\w-]{20,}+",
    ),
)


def scan_for_secrets(
    file_versions: DataFrame, ledger: str, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Update the ledger in the directory `ledger`, and add `blob_id` and `secrets` to every row.

    `file_versions` requires only `text`; paths, commits and other columns pass through. `secrets` holds the
    `kind`, `start` and `end` of all findings, which may overlap, sorted by start and then in the order of `rules`.
    Null text is treated as the empty blob and has no findings. All rows with the same text get the same findings.
    Existing `blob_id` and `secrets` columns are overwritten. Empty input returns an empty DataFrame.
    """
    update_ledger(file_versions, ledger, rules)
    keyed_df = file_versions.withColumn("blob_id", F.expr(_BLOB_ID))
    joined_df = with_lookup_value(
        keyed_df,
        F.col("blob_id"),
        _read_current_findings(file_versions.sparkSession, ledger, rules),
        "secrets",
    )
    return joined_df.withColumn("secrets", F.expr("coalesce(secrets, array())"))


def redact_secrets(scanned_df: DataFrame) -> DataFrame:
    """Replace each `secrets` span in `text` with a placeholder for its kind."""
    return scanned_df.withColumn("text", F.expr(spans.redact_spans("text", "secrets")))


def update_ledger(
    file_versions: DataFrame, ledger: str, rules: Sequence[SecretRule] = RULES
) -> None:
    """Scan each distinct blob with the rules not yet applied to it, and append the results to the ledger.

    Each entry is self-contained, so an interrupted or concurrent update at worst repeats work.
    """
    spark = file_versions.sparkSession
    rule_versions = f"array({', '.join(literals.text(rule.version) for rule in rules)})"
    blobs = file_versions.selectExpr(f"{_BLOB_ID} AS blob_id", f"{TEXT} AS text")
    if exists(spark, ledger):
        applied_rules = (
            read_ledger(spark, ledger)
            .groupBy("blob_id")
            .agg(F.expr("flatten(collect_set(rule_versions)) AS seen"))
        )
        scan_status = (
            blobs.select("blob_id").distinct().join(applied_rules, "blob_id", "left")
        )
        pending_rules = scan_status.selectExpr(
            "blob_id",
            f"array_except({rule_versions}, coalesce(seen, array())) AS rule_versions",
        )
        pending_blobs = _deduplicate_unscanned_blobs(
            blobs, materialise(pending_rules.filter("size(rule_versions) > 0"))
        )
    else:
        pending_blobs = blobs.dropDuplicates(["blob_id"]).withColumn(
            "rule_versions", F.expr(rule_versions)
        )
    findings_expr = f"concat({', '.join(map(_scan_if_pending, rules))}) AS findings"
    pending_blobs.selectExpr("blob_id", "rule_versions", findings_expr).write.parquet(
        ledger, mode="append"
    )


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """Read the ledger, which has one row per scan of a blob."""
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger)


def _deduplicate_unscanned_blobs(
    blobs: DataFrame, pending_rules: DataFrame
) -> DataFrame:
    """Return one row per blob that has pending rules.

    If `pending_rules` is small enough to broadcast, only the matching texts are shuffled.
    In both cases, duplicates are combined map-side before the shuffle.
    """
    if measure(pending_rules)[1] <= BROADCAST_BYTES:
        return blobs.join(F.broadcast(pending_rules), "blob_id").dropDuplicates(
            ["blob_id"]
        )
    return blobs.dropDuplicates(["blob_id"]).join(pending_rules, "blob_id")


def _scan_if_pending(rule: SecretRule) -> str:
    version = literals.text(rule.version)
    matches_expr = (
        f"filter({spans.matches('text', rule.pattern)}, hit -> {rule.condition})"
    )
    findings_expr = f"transform({matches_expr}, hit -> struct({version} AS rule_version, hit.start AS start, hit.end AS end))"
    return f"if(array_contains(rule_versions, {version}), {findings_expr}, array())"


def _read_current_findings(
    spark: SparkSession, ledger: str, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return each blob's findings for the current versions of `rules`, omitting blobs with none."""
    rule_versions = ", ".join(literals.text(rule.version) for rule in rules)
    kinds = ", ".join(literals.text(rule.kind) for rule in rules)
    rule_index = f"int(array_position(array({rule_versions}), one.rule_version))"
    indexed_findings = f"transform(findings, one -> struct(one.start AS start, {rule_index} AS rule_no, one.end AS end))"
    secret_struct = f"struct(element_at(array({kinds}), one.rule_no) AS kind, one.start AS start, one.end AS end)"
    findings = read_ledger(spark, ledger).selectExpr(
        "blob_id", f"explode({indexed_findings}) AS finding"
    )
    by_blob = findings.filter("finding.rule_no > 0").groupBy("blob_id")
    return by_blob.agg(
        F.expr(
            f"transform(sort_array(collect_set(finding)), one -> {secret_struct}) AS secrets"
        )
    )
