"""Helpers for building small synthetic corpora."""

import random
import re
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.runtime import create_small_dataframe

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "original",
    "fields",
    "lookup_key",
    "count",
    "draw",
    "block",
    "stretch",
    "label",
    "weight",
    "a.b c",
)

_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sé",
    "vo",
    "an",
    "ich",
    "ña",
    "por",
    "qui",
    "dex",
    "ul",
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate seeded random text with twelve synthetic words per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, n_words, 12)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_doc(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> tuple[Any, ...]:
    return doc_id, text, lang, source, None if text is None else len(text)


def make_edge_case_docs(long_doc_words: int = 30_000) -> list[tuple[Any, ...]]:
    """Build rows covering nulls in every column, empty and long texts, unusual characters, and duplicate rows and ids."""
    return [
        make_doc(900, None),
        make_doc(901, ""),
        make_doc(902, " \t\r\n\x0b\x0c "),
        make_doc(903, "One"),
        make_doc(904, "Two\u00a0words \u2003 🙂 İß\x00 <|endoftext|>  it's \n\n end "),
        make_doc(905, generate_text(905, long_doc_words), lang=None),
        make_doc(906, generate_text(906, 70), source=None),
        make_doc(907, generate_text(907, 70)),
        make_doc(907, generate_text(907, 70)),
        make_doc(908, generate_text(908, 70)),
        make_doc(908, generate_text(909, 80)),
        make_doc(None, generate_text(910, 70)),
        make_doc(None, None, None, None),
        make_doc(-5, generate_text(911, 70)),
    ]


def create_docs_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], clashing: bool = False
) -> DataFrame:
    docs_df = create_small_dataframe(spark, rows, SCHEMA).coalesce(3)
    return (
        docs_df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})
        if clashing
        else docs_df
    )


def preserves_conflicting_columns(rows: Iterable[Any]) -> bool:
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_workers(df: DataFrame) -> bool:
    return re.search("Python|Pandas|Arrow", get_physical_plan(df)) is not None
