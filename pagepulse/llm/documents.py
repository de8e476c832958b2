"""Document keys and word tokenization."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnull,
    lit,
    regexp_extract_all,
    size,
    struct,
    transform,
    xxhash64,
)

from pagepulse.functions.frames import require_columns

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Non-null composite key that identifies documents and sorts them from earliest to latest.
DOC_KEY = ["rank", "variant"]

_MAX_RANK = 2**63 - 1


def with_doc_key(docs: DataFrame, **key_columns: Column) -> DataFrame:
    """Select ``DOC_KEY``, ``doc_id``, a non-null ``text`` and the input row as ``document``.

    Results are computed on narrow rows and joined back on ``DOC_KEY``, which depends only on the
    row's content and is therefore deterministic across task retries.

    Args:
        docs: A DataFrame with ``doc_id`` and ``text`` columns.
        key_columns: Extra columns to select and hash into the key. Rows that differ in any of them
            are distinct documents.
    """
    require_columns(docs, "doc_id", "text", what="documents")
    doc_id = col("doc_id").cast("long")
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(
        coalesce(doc_id, lit(_MAX_RANK)).alias("rank"),
        xxhash64(text, *key_columns.values(), *map(isnull, key_columns.values())).alias(
            "variant"
        ),
        doc_id.alias("doc_id"),
        text.alias("text"),
        *(value.alias(name) for name, value in key_columns.items()),
        struct("*").alias("document"),
    )


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the words in a text, as tokenized by ``split_words``."""
    return size(split_words(text)).cast("long")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it per element."""
    return transform(array(value), lambda x: func(x))[0]
