"""Test quality metrics against a pure-Python reference, and host-level filtering."""

import re
from collections import Counter

import pytest

from pagepulse.llm import queries
from pagepulse.llm.quality import METRIC_COLUMNS, evaluate_quality
from tests.llm.corpora import (
    assert_passed_through,
    collect_multiset,
    make_dataframe,
    make_document_rows,
    edge_case_documents,
    generate_text,
    tokenize,
)


def compute_quality_metrics(text):
    words = tokenize(text)
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def test_metrics_match_python_reference(spark, corpus):
    data_dir, rows = corpus
    result = queries.quality_verdicts(spark, data_dir)
    expected = collect_multiset(
        (doc_id, *compute_quality_metrics(text)) for doc_id, text, _ in rows
    )
    assert (
        collect_multiset(result, "doc_id", *METRIC_COLUMNS, "base_failed") == expected
    )
    assert result.filter("base_failed AND kept OR kept IS NULL").isEmpty()


def test_value_at_threshold_passes(spark):
    repeated_phrase = generate_text("refrain", 5)
    texts = [
        generate_text(0, 10),
        generate_text(1, 9),
        f"{repeated_phrase} {generate_text(2, 40)} {repeated_phrase}",
        f"{repeated_phrase} {generate_text(3, 39)} {repeated_phrase}",
        "a b c d e f g h i #",
        "a b c d e f g h * #",
    ]
    result = evaluate_quality(
        make_dataframe(spark, make_document_rows(texts, source=None))
    )
    assert collect_multiset(result.filter("kept"), "doc_id") == collect_multiset(
        [[0], [2], [4]]
    )


def test_blocks_large_host_but_not_small_host_with_same_failure_rate(spark):
    fail_pass_counts = {"spam": (60, 30), "unlucky": (2, 1), None: (60, 30)}
    fail_pass_counts |= {f"site{n}": (n % 3, 20) for n in range(30)}
    rows = []
    for host, (num_failing, num_passing) in fail_pass_counts.items():
        for length in [3] * num_failing + [30] * num_passing:
            rows.append((len(rows), generate_text(len(rows), length), host))
    result = evaluate_quality(make_dataframe(spark, rows))
    kept_counts = collect_multiset(result.filter("kept"), "host")
    assert [kept_counts[host,] for host in ("spam", "unlucky", None, "site2")] == [
        0,
        1,
        30,
        20,
    ]
    rates = dict(result.select("host", "host_failure_rate").collect())
    assert (
        0
        < rates["site0"]
        < rates["site2"]
        < rates["unlucky"]
        < 0.5
        < rates["spam"]
        < 2 / 3
    )


def test_host_rates_shrink_to_global_rate_when_differences_are_noise(spark):
    rows = [
        (n, generate_text(n, 3 if n % 7 == 0 else 30), f"site{n // 20}")
        for n in range(140)
    ]
    rates = (
        evaluate_quality(make_dataframe(spark, rows))
        .select("host_failure_rate")
        .distinct()
        .collect()
    )
    assert all(rate == pytest.approx(1 / 7, abs=0.002) for (rate,) in rates)


def test_extra_columns_pass_through(spark):
    docs = make_dataframe(spark, edge_case_documents())
    assert_passed_through(evaluate_quality(docs), docs)
