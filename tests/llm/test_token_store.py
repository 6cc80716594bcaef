"""Token ids round-trip through ORC, and the file indexes enable data skipping."""

import os
import struct
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer

from cartcast.llm import token_store
from cartcast.runtime import session_settings
from tests.llm.corpus import (
    make_doc,
    create_docs_df,
    make_edge_case_docs,
    generate_text,
)


def tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def encoder():
    return token_store._Encoder(
        Path(tokenizer_path()).read_text(encoding="utf-8"), end_id=0
    )


TEXT_FRAGMENTS = [" ", " ", " ", "\n", "\t", "\u00a0", "\u2003", "\x85"]
TEXT_FRAGMENTS += ["a", "é", "ß", "中", "🙂", "'s", "'", "7", "!", "<|endoftext|>"]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_encoding_distinct_words_matches_full_text_encoding(encoder, texts):
    expected = [
        [*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for text in texts
    ]
    assert encoder.token_bytes is not None
    assert encoder.encode(pa.array(["skipped", *texts])[1:]).to_pylist() == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_store_contains_all_documents_sorted_by_id(
    spark, tmp_path, many_partitions, name
):
    rows = [
        *make_edge_case_docs(),
        *(make_doc(600 - i, generate_text(i, i % 30)) for i in range(600)),
    ]
    path = str(tmp_path / "ids")
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    token_store.write_token_store(
        create_docs_df(spark, rows, clashing=True), path, tokenizer_path(name), end_id=0
    )

    stored_rows = [
        row
        for file in sorted(Path(path).glob("*.orc"))
        for row in orc.read_table(file).to_pylist()
    ]
    expected = [
        (row[0], (*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 0))
        for row in rows
    ]
    assert Counter(
        (row["doc_id"], tuple(row["token_ids"])) for row in stored_rows
    ) == Counter(expected)
    assert [row["doc_id"] for row in stored_rows] == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]

    report_df = token_store.with_token_offsets(
        token_store.compute_checksums(token_store.read_token_store(spark, path))
    )
    offsets = accumulate((len(row["token_ids"]) for row in stored_rows), initial=0)
    assert sorted(
        map(
            tuple,
            report_df.select("start", "doc_id", "n_tokens", "ids_crc32").collect(),
        )
    ) == [
        (
            offset,
            row["doc_id"],
            len(ids),
            zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
        )
        for offset, row in zip(offsets, stored_rows, strict=False)
        for ids in [row["token_ids"]]
    ]


def test_stripes_are_read_in_parallel_and_lookups_skip_row_groups(spark, tmp_path):
    path = str(tmp_path / "ids")
    layout = token_store.OrcLayout(stripe_bytes=64 * 1024)
    docs_df = create_docs_df(
        spark, [make_doc(2 * i, generate_text(i, 20)) for i in range(8000)]
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        token_store.write_token_store(docs_df, path, tokenizer_path(), 0, layout)
    (file,) = Path(path).glob("*.orc")
    assert orc.ORCFile(file).nstripes > 2
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "32k"}):
        stored_df = token_store.read_token_store(spark, path)
        rows_with_partition_id = stored_df.selectExpr(
            "spark_partition_id() AS task", "doc_id"
        ).collect()
    assert (
        len(rows_with_partition_id) == 8000
        and len({row.task for row in rows_with_partition_id}) > 2
    )

    def count_scanned_rows(doc_id):
        lookup_df = token_store.read_token_store(spark, path, [doc_id])
        assert [row.doc_id for row in lookup_df.collect()] == (
            [] if doc_id % 2 else [doc_id]
        )
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(5000) <= layout.rows_per_index_entry
    # This odd id is absent but within a row group's min/max range, so only the Bloom filter can rule it out.
    assert count_scanned_rows(5001) == 0


def test_empty_input_writes_empty_store(spark, tmp_path):
    token_store.write_token_store(
        create_docs_df(spark, []), str(tmp_path / "ids"), tokenizer_path(), 0
    )
    stored_df = token_store.read_token_store(spark, str(tmp_path / "ids"))
    assert (
        token_store.with_token_offsets(
            token_store.compute_checksums(stored_df)
        ).collect()
        == []
    )
