"""Tests for byte- and word-level substring deduplication against brute-force references."""

import hashlib
import random
import re
from itertools import compress, groupby
from os.path import commonprefix

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from pagepulse.llm import queries
from pagepulse.llm.arrays import hash_pairs
from pagepulse.llm.induced_sort import permuted_lcp_array, suffix_array
from pagepulse.llm.substring_dedup import dedup_word_windows, window_anchors
from pagepulse.llm.suffix_dedup import dedup_byte_strings
from tests.llm.corpora import (
    assert_passed_through,
    collect_multiset,
    make_dataframe,
    distinct_sorted_by_id,
    make_document_rows,
    edge_case_documents,
    generate_text,
    tokenize,
)
from tests.support import get_query_plan, session_settings


def kept_bytes(rows, width):
    """Return ``(doc_id, bytes, keep_mask)`` for each row."""
    seen, masks = set(), {}
    for doc_id, text in distinct_sorted_by_id(rows):
        data = text.encode()
        keep_mask = masks[doc_id, text] = [True] * len(data)
        for i in range(len(data) - width + 1):
            if data[i : i + width] in seen:
                keep_mask[i : i + width] = [False] * width
            seen.add(data[i : i + width])
    return [
        (doc_id, (text or "").encode(), masks[doc_id, text or ""])
        for doc_id, text, _ in rows
    ]


def compute_word_keep_masks(rows, width):
    """Return ``(doc_id, words, keep_mask)`` for each row."""
    first_doc_ids, masks = {}, {}
    for doc_id, text in distinct_sorted_by_id(rows):
        words = tokenize(text)
        keep_mask = masks[doc_id, text] = [True] * len(words)
        for i in range(len(words) - width + 1):
            if first_doc_ids.setdefault(tuple(words[i : i + width]), doc_id) != doc_id:
                keep_mask[i : i + width] = [False] * width
    return [
        (doc_id, tokenize(text), masks[doc_id, text or ""]) for doc_id, text, _ in rows
    ]


def generate_repetitive_texts(seed, alphabet, glue):
    """Generate shuffled documents of random, periodic and copied spans over a small alphabet."""
    rng, texts = random.Random(seed), [[]]
    for _ in range(60):
        text = []
        for _ in range(rng.randrange(6)):
            source = rng.choice([*texts, text])
            start = rng.randint(0, len(source))
            text += rng.choices(alphabet, k=rng.randrange(25))
            text += source[start : start + rng.randrange(60)]
            text += rng.choices(alphabet, k=rng.randrange(5)) * rng.randrange(12)
        texts.append(text)
    rng.shuffle(texts)
    return make_document_rows(map(glue.join, texts))


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize(
    "alphabet", [b"a", b"ab", b"\x00\x01\xff", bytes(range(256))], ids=len
)
def test_suffix_and_lcp_arrays_match_naive_sort(alphabet):
    rng = random.Random(alphabet)
    for size in [*range(12), *range(12, 400, 7)]:
        text = bytes(rng.choices(alphabet, k=size)) * rng.choice([1, 1, 3])
        data = np.frombuffer(text, np.uint8)
        suffixes = suffix_array(data)
        assert suffixes.tolist() == sorted(
            range(len(text)), key=lambda start: text[start:]
        )
        sorted_suffixes = [b"", *(text[start:] for start in suffixes)]
        expected = [
            len(commonprefix(sorted_suffixes[i : i + 2])) for i in range(len(text))
        ]
        assert permuted_lcp_array(data, suffixes)[suffixes].tolist() == expected


@pytest.mark.parametrize("width", [1, 2, 3, 6, 13, 50])
@pytest.mark.parametrize("vocabulary", [2, 5, 1000])
def test_identical_windows_share_anchor_regardless_of_context(width, vocabulary):
    rng = np.random.default_rng(width)
    source = rng.integers(vocabulary, size=300, dtype=np.uint64)
    text = np.concatenate([source[i : i + 70] for i in rng.integers(300, size=150)])
    anchors = {}
    for i, anchor in enumerate(window_anchors(hash_pairs(text, 1), width)):
        assert anchors.setdefault(text[i : i + width].tobytes(), anchor) == anchor


def test_most_adjacent_windows_share_anchor():
    hashes = np.random.default_rng(0).integers(2**64, size=20_000, dtype=np.uint64)
    assert len(set(window_anchors(hashes, 13))) < len(hashes) / 3


def test_repeated_bytes_matches_reference(spark, corpus):
    data_dir, rows = corpus
    expected = [
        (
            doc_id,
            len(data),
            mask.count(False),
            sum(not is_kept for is_kept, _ in groupby(mask)),
            sha256(bytes(compress(data, mask))),
        )
        for doc_id, data, mask in kept_bytes(rows, 100)
    ]
    assert collect_multiset(
        queries.repeated_bytes(spark, data_dir)
    ) == collect_multiset(expected)


def test_repeated_words_matches_reference(spark, corpus):
    data_dir, rows = corpus
    expected = [
        (
            doc_id,
            len(words),
            mask.count(False),
            sha256(" ".join(compress(words, mask)).encode()),
        )
        for doc_id, words, mask in compute_word_keep_masks(rows, 13)
    ]
    assert collect_multiset(
        queries.repeated_words(spark, data_dir)
    ) == collect_multiset(expected)


@pytest.mark.parametrize(
    ("width", "shard_bytes"), [(1, 9999), (12, 9999), (30, 9999), (20, 150)]
)
def test_byte_dedup_handles_overlapping_and_periodic_spans(
    spark, as_if_large, width, shard_bytes
):
    rows = generate_repetitive_texts(width, "abcé語", "")
    result = dedup_byte_strings(make_dataframe(spark, rows), width, shard_bytes)
    expected = (
        (doc_id, bytes(compress(data, mask)))
        for doc_id, data, mask in kept_bytes(rows, width)
    )
    assert collect_multiset(result, "doc_id", "kept_bytes") == collect_multiset(
        expected
    )


@pytest.mark.parametrize("width", [1, 6, 13])
def test_word_dedup_handles_overlapping_and_periodic_spans(spark, as_if_large, width):
    # The last two words differ only in the middle, so their hashes collide.
    rows = generate_repetitive_texts(
        width, ["a", "A", "é", "internationXalisation", "internationYalisation"], " "
    )
    result = dedup_word_windows(make_dataframe(spark, rows), width).collect()
    expected = {
        doc_id: list(compress(words, mask))
        for doc_id, words, mask in compute_word_keep_masks(rows, width)
    }
    assert {row.doc_id: tokenize(row.kept_text) for row in result} == expected


def test_word_dedup_handles_frequent_passage_with_null_and_duplicate_rows(spark):
    def make_text(seed):
        return f"{generate_text(seed, 15)} {generate_text('notice', 20)} {generate_text(seed % 50 + 1000, 30)}"

    rows = make_document_rows(map(make_text, range(200)))
    rows += [
        *rows[:60],
        (0, make_text(200), None),
        (None, make_text(7), None),
        (None, make_text(201), None),
    ]
    rows += [(None, None, None), (300, None, None), (301, "", None)]
    result = dedup_word_windows(make_dataframe(spark, rows)).collect()
    expected = (
        (doc_id, *compress(words, mask))
        for doc_id, words, mask in compute_word_keep_masks(rows, 13)
    )
    assert collect_multiset(
        (row.doc_id, *tokenize(row.kept_text)) for row in result
    ) == collect_multiset(expected)


def test_shuffles_fewer_rows_than_words_when_every_document_is_duplicated(
    spark, monkeypatch
):
    shuffle_row_counts = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        writer._df.collect()
        shuffle_row_counts.extend(
            re.findall(
                r"ShuffleQueryStage .*rowCount=([^)]+)", get_query_plan(writer._df)
            )
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    docs = make_dataframe(
        spark, make_document_rows(generate_text(i // 2, 500) for i in range(80))
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        dedup_word_windows(docs)
    assert 0 < sum(map(float, shuffle_row_counts)) < 80 * 500


def test_word_dedup_applies_only_across_doc_ids_and_preserves_whitespace(spark):
    passage = generate_text("passage", 13)
    rows = [
        (1, f"{passage} and {passage}", None),
        (1, f"again {passage}", None),
        (2, "Title\n\n" + passage.replace(" ", "\n ") + "\tend  here", None),
        (3, passage.partition(" ")[2], None),
    ]
    expected = [
        (1, rows[0][1]),
        (1, rows[1][1]),
        (2, "Title\tend  here"),
        (3, rows[3][1]),
    ]
    assert collect_multiset(
        dedup_word_windows(make_dataframe(spark, rows)), "doc_id", "kept_text"
    ) == collect_multiset(expected)


@pytest.mark.parametrize("operator", [dedup_byte_strings, dedup_word_windows])
def test_extra_columns_pass_through(spark, operator):
    docs = make_dataframe(spark, edge_case_documents())
    assert_passed_through(operator(docs), docs)


@pytest.mark.parametrize("operator", [dedup_byte_strings, dedup_word_windows])
def test_partitions_without_a_full_window_return_no_spans(spark, operator):
    docs = make_dataframe(
        spark, make_document_rows([None, "", " ", "a"])
    ).repartitionByRange(4, "doc_id")
    assert [row.spans for row in operator(docs).collect()] == [[]] * 4
