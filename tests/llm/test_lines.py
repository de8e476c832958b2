"""Test line deduplication against a brute-force pairwise comparison."""

import random
from contextlib import suppress
from pathlib import Path
from string import ascii_lowercase

import pytest
import regex
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, raise_error, when

from pagepulse.llm import queries
from pagepulse.llm.lines import (
    _letter_counts,
    _passes_letter_count_filter,
    _similar,
    dedup_lines,
)
from tests.llm.corpora import (
    assert_passed_through,
    collect_multiset,
    make_dataframe,
    distinct_sorted_by_id,
    make_document_rows,
    edge_case_documents,
    generate_text,
    make_arrow_table,
)
from tests.llm.graphs import find_component_roots
from tests.support import session_settings


def normalise_line(line):
    return " ".join(regex.findall(r"[\p{L}\p{N}\p{M}]+", line.lower()))


def edit_distance(left, right):
    """Compute Levenshtein distance with Myers' algorithm, storing column deltas as bit vectors."""
    char_masks, mask = {}, (1 << len(left)) - 1
    for i, char in enumerate(left):
        char_masks[char] = char_masks.get(char, 0) | 1 << i
    v_pos, v_neg = mask, 0
    for char in right:
        matches = char_masks.get(char, 0) | v_neg
        diag_zero = ((matches & v_pos) + v_pos ^ v_pos) | matches
        h_pos = (v_neg | ~(diag_zero | v_pos)) << 1 | 1
        h_neg = (v_pos & diag_zero) << 1
        v_pos = (h_neg | ~(diag_zero | h_pos)) & mask
        v_neg = h_pos & diag_zero & mask
    return len(right) + v_pos.bit_count() - v_neg.bit_count()


def expected_deduplicated_texts(rows):
    """Return the (doc_id, text) pairs left after deduplicating lines by edit similarity alone."""
    documents = distinct_sorted_by_id(rows)
    lines = filter(
        None,
        (normalise_line(line) for _, text in documents for line in text.split("\n")),
    )
    trigrams = {line: {line[i : i + 3] for i in range(len(line) - 2)} for line in lines}

    def is_similar(a, b):
        max_edits = max(len(a), len(b)) // 5
        # Each edit changes the length by at most one and affects at most three trigrams.
        is_candidate = (
            abs(len(a) - len(b)) <= max_edits
            and len(trigrams[a] - trigrams[b]) <= 3 * max_edits
        )
        return is_candidate and edit_distance(a, b) <= max_edits

    groups = find_component_roots(trigrams, is_similar)
    seen = set()
    remaining = {}
    for document in documents:
        remaining[document] = []
        for line in document[1].split("\n"):
            group = groups.get(normalise_line(line))
            if group is None or group not in seen:
                remaining[document].append(line)
            seen.add(group)
    return collect_multiset(
        (n, text and "\n".join(remaining[n, text])) for n, text, _ in rows
    )


def test_corpus_line_dedup_matches_brute_force(spark, corpus):
    data_dir, rows = corpus
    assert collect_multiset(
        queries.deduplicated_lines(spark, data_dir), "doc_id", "text"
    ) == expected_deduplicated_texts(rows)


def test_keeps_first_variant_and_preserves_lines_without_words(spark):
    notice = generate_text("notice", 400)
    texts = [
        f"Share this page!\n\n---\n{notice}\nshare THIS  page",
        f"---\n\n(Share) this, page\r\nNew line\n{notice} too\n",
        " ".join(reversed(notice.split())),
    ]
    result = (
        dedup_lines(make_dataframe(spark, make_document_rows(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.removed_lines for row in result] == [[4], [2, 4], []]
    assert (result[1].text, result[1].n_lines) == ("---\n\nNew line\n", 6)


@pytest.mark.parametrize("bucket_rows", [4096, 5])
def test_near_duplicate_clusters_match_brute_force(spark, as_if_large, bucket_rows):
    rng, lines = random.Random(7), []
    for cluster_id in range(3):
        for _ in range(70):
            words = generate_text(cluster_id, 16).split()
            for _ in range(rng.randrange(4)):
                words[rng.randrange(16)] = generate_text(rng.random(), 1)
            lines.append(" ".join(words if rng.random() < 0.8 else sorted(words)))
    rng.shuffle(lines)
    rows = make_document_rows(
        "\n".join(lines[i : i + 3]) for i in range(0, len(lines), 3)
    )
    result = dedup_lines(make_dataframe(spark, rows), bucket_rows=bucket_rows)
    assert collect_multiset(result, "doc_id", "text") == expected_deduplicated_texts(
        rows
    )
    assert sum(len(row.removed_lines) for row in result.collect()) > len(lines) - len(
        set(lines)
    )


def test_defaults_remove_near_duplicates_of_short_and_long_lines(spark):
    # The typos and word substitutions are synthetic.
    pairs = [
        ("login", "logon"),
        ("contact us", "cantact as"),
        ("read more", "reed mor e"),
    ]
    for length in (8, 12, 20, 35, 56, 104, 300):
        words = generate_text(length, length).split()
        words[length // 2] = "other"
        pairs.append((generate_text(length, length), " ".join(words)))
    rows = make_document_rows(map("\n".join, zip(*pairs)))
    actual = collect_multiset(
        dedup_lines(make_dataframe(spark, rows)), "doc_id", "text"
    )
    assert (
        actual
        == expected_deduplicated_texts(rows)
        == collect_multiset([rows[0][:2], (1, "")])
    )


def test_peak_shuffle_size_stays_close_to_pass_bytes(spark, monkeypatch):
    # The lines and their near-duplicates are synthetic.
    texts = [generate_text(seed, 30) for seed in range(4000)]
    rows = make_document_rows([*texts, *(f"{text} too" for text in texts[:100])])
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir.getPath()) for local_dir in disk_manager.localDirs()]
    no_cleanup_settings = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "false"
    }
    shuffle_sizes = []
    original_write = DataFrameWriter.parquet

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    def write_and_measure_shuffle(writer, path):
        before = list_shuffle_files()
        with session_settings(spark, no_cleanup_settings):
            original_write(writer, path)
        with suppress(FileNotFoundError):
            shuffle_sizes.append(
                sum(file.stat().st_size for file in list_shuffle_files() - before)
            )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_measure_shuffle)
    result = dedup_lines(
        spark.createDataFrame(make_arrow_table(rows)), pass_bytes=1_000_000
    )
    assert 500_000 < max(shuffle_sizes) < 1_500_000
    assert collect_multiset(result, "doc_id", "text") == collect_multiset(
        enumerate(texts + [""] * 100)
    )


def test_short_lines_with_permuted_words_avoid_quadratic_shuffle(spark, monkeypatch):
    # The lines are synthetic permutations of the same words.
    rng = random.Random(3)
    words = generate_text("jumble", 10).split()
    rows = make_document_rows(
        " ".join(rng.sample(words, len(words))) for _ in range(300)
    )
    candidate_counts = []

    def similar_spy(pairs, *args):
        candidate_counts.append(pairs.count())
        return _similar(pairs, *args)

    monkeypatch.setattr("pagepulse.llm.lines._similar", similar_spy)
    assert collect_multiset(
        dedup_lines(make_dataframe(spark, rows)), "doc_id", "text"
    ) == expected_deduplicated_texts(rows)
    assert 0 < sum(candidate_counts) < 20 * len(rows)


@pytest.mark.parametrize("bucket_rows", [4096, 16])
def test_lines_sharing_a_passage_avoid_quadratic_candidate_pairs(
    spark, monkeypatch, bucket_rows
):
    # The passage and its random prefixes are synthetic. Some lines match by chance.
    rng = random.Random(11)
    passage = generate_text("passage", 30)
    prefixes = ("".join(rng.choices(ascii_lowercase, k=55 + i % 4)) for i in range(160))
    rows = make_document_rows(f"{prefix} {passage}" for prefix in prefixes)
    candidate_counts = []

    def similar_spy(pairs, *args):
        candidate_counts.append(pairs.count())
        return _similar(pairs, *args)

    monkeypatch.setattr("pagepulse.llm.lines._similar", similar_spy)
    actual = collect_multiset(
        dedup_lines(make_dataframe(spark, rows), bucket_rows=bucket_rows),
        "doc_id",
        "text",
    )
    assert actual == expected_deduplicated_texts(rows)
    assert 20 < sum(text == "" for _, text in actual) < 140
    assert 0 < sum(candidate_counts) < 20 * len(rows)


def find_similar_pair_ids(spark, pairs):
    """Return the indices of the normalised line pairs that pass similarity verification."""
    line_rows = list(enumerate(line for pair in pairs for line in pair))
    candidates = spark.range(len(pairs)).selectExpr(
        "2 * id AS line", "2 * id + 1 AS other_line"
    )
    edges = _similar(
        candidates, spark.createDataFrame(line_rows, "line long, content string"), 0.8
    )
    return {row.line // 2 for row in edges.collect()}


def test_edit_distance_optimizations_do_not_change_results(spark):
    # The lines and their edited copies are synthetic.
    rng = random.Random(5)
    pairs = [("a" * 200, "a" * size) for size in (1, 159, 160, 250, 251)]
    for seed in range(600):
        line = generate_text(seed, rng.choice((1, 2, 10, 60, 120)))
        start, size = rng.randrange(len(line)), rng.randrange(len(line) // 3 + 1)
        replacement = "".join(rng.choices("wé語𝔞xa", k=rng.randrange(size + 2)))
        pairs.append(
            (
                line,
                " ".join((line[:start] + replacement + line[start + size :]).split()),
            )
        )
    similar_ids = {
        n
        for n, (a, b) in enumerate(pairs)
        if edit_distance(a, b) <= max(len(a), len(b)) // 5
    }
    assert find_similar_pair_ids(spark, pairs) == similar_ids

    rows = [(pair_id, *pair, *map(len, pair)) for pair_id, pair in enumerate(pairs)]
    df = spark.createDataFrame(
        rows, "n int, a string, b string, length int, other_length int"
    )
    counts = {
        "letters": _letter_counts(col("a")),
        "other_letters": _letter_counts(col("b")),
    }
    candidate_ids = {
        row.n
        for row in df.withColumns(counts)
        .filter(_passes_letter_count_filter(0.8))
        .collect()
    }
    assert (
        similar_ids <= candidate_ids
        and 100 < len(similar_ids) <= len(candidate_ids) < len(pairs) - 50
    )


def test_edit_distance_skips_common_prefix_and_suffix(spark, monkeypatch):
    # The line without spaces and its typos are synthetic.
    line = generate_text("unbroken", 400).replace(" ", "")
    original_call = call_function
    rows = make_document_rows([line, f"{line[:500]}x{line[501:1000]}x{line[1001:]}"])

    def call_with_length_check(name, column, *args):
        if name == "levenshtein":
            column = when(F.length(column) > 501, raise_error("too long")).otherwise(
                column
            )
        return original_call(name, column, *args)

    monkeypatch.setattr(F, "call_function", call_with_length_check)
    assert collect_multiset(
        dedup_lines(make_dataframe(spark, rows)), "doc_id", "text"
    ) == collect_multiset([(0, line), (1, "")])


def test_extra_columns_pass_through(spark):
    docs = make_dataframe(spark, edge_case_documents())
    assert_passed_through(dedup_lines(docs), docs)
