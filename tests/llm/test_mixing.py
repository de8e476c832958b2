"""Test source mixing: target sizes, epochs and weighted sampling."""

from collections import defaultdict
from itertools import cycle

import pytest
from pyspark.sql.functions import col, lit

from pagepulse.llm import queries
from pagepulse.llm.mixing import (
    assign_round_robin_weights,
    mix_sources,
    expand_sampled_documents,
)
from tests.llm.corpora import (
    assert_passed_through,
    collect_multiset,
    make_dataframe,
    make_document_rows,
    edge_case_documents,
    generate_text,
    tokenize,
)
from tests.support import session_settings, make_df_from_tuples


def compute_redistributed_targets(sizes):
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([1, 2, 3]))
    )
    capped = {}
    while True:
        budget = sum(sizes.values()) - sum(capped.values())
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        targets = {
            name: budget * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        over_cap = {
            name: 3 * sizes[name]
            for name in uncapped
            if targets[name] > 3 * sizes[name]
        }
        if not over_cap:
            return capped | targets
        capped |= over_cap


def make_weights_df(spark, **weights):
    return make_df_from_tuples(spark, "source string, weight double", weights.items())


def test_each_source_is_within_half_a_document_of_its_target(spark, corpus):
    data_dir, rows = corpus
    mix = queries.source_mix(spark, data_dir)
    assert collect_multiset(mix, "doc_id", "size") == collect_multiset(
        (row[0], len(tokenize(row[1]))) for row in rows
    )
    by_source = defaultdict(list)
    for row in mix.collect():
        by_source[row.source].append(row)
    sizes = {
        name: sum(row.size for row in source_rows)
        for name, source_rows in by_source.items()
    }
    for name, target in compute_redistributed_targets(sizes).items():
        source_rows, epochs = by_source[name], target // max(sizes[name], 1)
        assert all(
            (r.source_size, r.target) == (sizes[name], pytest.approx(target))
            for r in source_rows
        )
        assert all(epochs <= row.copies <= min(epochs + 1, 3) for row in source_rows)
        max_size = max(row.size * source_rows.count(row) for row in source_rows)
        assert abs(sum(row.taken for row in source_rows) - target) <= max_size / 2


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs = make_dataframe(
        spark, make_document_rows(generate_text(n, 5 + n % 40) for n in range(300))
    )

    def collect_sample(df, seed):
        mix = mix_sources(df, make_weights_df(spark, web=1.0), 1.5, seed=seed)
        return collect_multiset(mix, "doc_id", "copies")

    baseline = collect_sample(docs, seed=0)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "17"}):
        assert (
            collect_sample(docs.coalesce(1), seed=0)
            == baseline
            != collect_sample(docs, seed=1)
        )


def test_documents_are_sampled_in_proportion_to_quality(spark):
    docs = make_dataframe(spark, make_document_rows(["three short words"] * 30_000))

    def score_quality(document):
        return lit([4.0, 1.0, float("nan")])[document["doc_id"] % 3]

    mix = mix_sources(
        docs, make_weights_df(spark, web=1.0), share=0.05, quality=score_quality
    )
    sample_counts = collect_multiset(
        expand_sampled_documents(mix).select(col("doc_id") % 3)
    )
    assert sample_counts.total() == 1500 and sample_counts[2,] == 0
    assert sample_counts[0,] / sample_counts[1,] == pytest.approx(3.8, rel=0.15)


def test_source_without_weight_is_excluded_even_if_budget_is_unmet(spark):
    docs = make_dataframe(
        spark,
        [(1, "a b", "small"), (2, generate_text(2, 98), "large"), (3, "c", "nil")],
    )
    mix = mix_sources(docs, make_weights_df(spark, small=1.0, nil=0.0, absent=5.0))
    assert collect_multiset(mix, "doc_id", "target", "copies") == collect_multiset(
        [(1, 6, 3), (2, 0, 0), (3, 0, 0)]
    )
    assert collect_multiset(expand_sampled_documents(mix), "doc_id") == {(1,): 3}


def test_extra_columns_pass_through(spark):
    docs = make_dataframe(spark, edge_case_documents())
    assert_passed_through(mix_sources(docs, assign_round_robin_weights(docs)), docs)
