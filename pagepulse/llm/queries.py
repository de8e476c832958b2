"""Queries that run each corpus operator on a table in a data directory and return a summary."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from pagepulse.llm.archive import Archive, extract_page_metadata
from pagepulse.llm.documents import split_words
from pagepulse.llm.embedding_dedup import group_similar_vectors
from pagepulse.llm.lines import dedup_lines
from pagepulse.llm.mixing import assign_round_robin_weights, mix_sources
from pagepulse.llm.packing import chunk_documents, pack_pieces
from pagepulse.llm.quality import METRIC_COLUMNS, evaluate_quality
from pagepulse.llm.repeats import total_length
from pagepulse.llm.secrets import BASE_DETECTORS, scan_secrets
from pagepulse.llm.simhash import group_near_duplicates
from pagepulse.llm.substring_dedup import dedup_word_windows
from pagepulse.llm.suffix_dedup import dedup_byte_strings
from pagepulse.llm.warc import read_warc, write_warc
from pagepulse.runtime import create_scratch_folder


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 1024-token sequences."""
    return pack_pieces(chunk_documents(read_table(spark, data_dir)).drop("ids"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sampled word counts per document, using round-robin source weights of 1, 2 and 3."""
    docs = read_table(spark, data_dir)
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mix_sources(docs, assign_round_robin_weights(docs)).select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's WARC metadata after a round trip through the archive and WARC files."""
    scratch_dir = create_scratch_folder(spark)
    Archive.of_pages(read_table(spark, data_dir, "pages")).save(
        f"{scratch_dir}/archive"
    )
    write_warc(
        Archive.load(spark, f"{scratch_dir}/archive").records(), f"{scratch_dir}/warc"
    )
    return extract_page_metadata(read_warc(spark, f"{scratch_dir}/warc"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts of live and example secrets."""

    def filter_spans(field: str, *values: str) -> Column:
        return F.filter("spans", lambda span: span[field].isin(*values))

    def count_spans(field: str, value: str) -> Column:
        return size(filter_spans(field, value)).cast("long").alias(f"n_{value}")

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    base_names = [detector.name for detector in BASE_DETECTORS]
    return scan_secrets(read_table(spark, data_dir)).select(
        "doc_id",
        *(count_spans("kind", name) for name in base_names),
        sha2(format_spans(filter_spans("kind", *base_names)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans("verdict", "live"),
        count_spans("verdict", "example"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count, component and keep flag at a cosine threshold of 0.93."""
    groups = group_similar_vectors(read_table(spark, data_dir, "embeddings"))
    is_representative = col("vec_id").eqNullSafe(col("component_id")).alias("kept")
    return groups.select("vec_id", "n_links", "component_id", is_representative)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it and its host pass the rules."""
    base_failed = (col("too_short") | col("repetitive")).alias("base_failed")
    reason_columns = "symbol_heavy", "host_failure_rate", "host_blocked"
    quality_results = evaluate_quality(read_table(spark, data_dir))
    return quality_results.select(
        "doc_id", *METRIC_COLUMNS, base_failed, "kept", *reason_columns
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 4-word shingles and its group at Hamming distance 4."""
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    groups = group_near_duplicates(read_table(spark, data_dir))
    return groups.select("doc_id", fingerprint_hex, "component_id")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing later occurrences of 100-byte substrings."""
    return dedup_byte_strings(read_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        total_length(col("spans")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing 13-word passages seen in earlier documents."""
    return dedup_word_windows(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        total_length(col("spans")).alias("n_removed"),
        sha2(array_join(split_words(col("kept_text")), " "), 256).alias("kept_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    n_removed = size("removed_lines").cast("long").alias("n_removed")
    return dedup_lines(read_table(spark, data_dir)).select(
        "doc_id", "n_lines", n_removed, "text"
    )
