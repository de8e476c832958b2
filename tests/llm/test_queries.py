"""Tests for behaviour shared by all predefined corpus queries."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from pagepulse.llm import queries
from pagepulse.llm.__main__ import main
from tests.llm.corpora import collect_multiset, write_dataset, edge_case_documents
from tests.support import get_query_plan


@pytest.fixture
def folder(tmp_path):
    return write_dataset(tmp_path, edge_case_documents())


def test_cli_writes_query_output(spark, folder):
    main(["quality_verdicts", "--source", folder, "--output", f"{folder}/verdicts"])
    assert spark.read.parquet(f"{folder}/verdicts").count() == len(
        edge_case_documents()
    )


@pytest.mark.parametrize(
    "query",
    [queries.quality_verdicts, queries.secret_spans, queries.deduplicated_lines],
)
def test_native_query_plans_have_no_python_udfs_or_cross_joins(
    spark, folder, monkeypatch, query
):
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        plans.append(get_query_plan(writer._df, "simple"))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    plans.append(get_query_plan(query(spark, folder), "simple"))
    assert len(plans) > 1
    assert not re.search(
        "Python|Pandas|Arrow|CartesianProduct|NestedLoopJoin", "".join(plans)
    )


def test_result_is_unchanged_after_shuffle_output_loss(spark, folder, as_if_large):
    result = queries.repeated_words(spark, folder)
    expected = collect_multiset(result)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_multiset(result) == expected
