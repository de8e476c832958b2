"""A content-addressed archive of WARC records.

Payloads are deduplicated by SHA-256 and stored separately from the verbatim record headers. Joining
the two reconstructs the records byte for byte. Payloads are bucketed by content address, so the
join shuffles only the headers.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    lower,
    md5,
    nullif,
    raise_error,
    regexp_replace,
    sequence,
    sha1,
    sha2,
    struct,
    substring_index,
    to_json,
    unhex,
    when,
)

from pagepulse.functions.frames import require_columns, union_all
from pagepulse.llm.skew import get_shuffle_partitions
from pagepulse.llm.warc import (
    RECORD_COLUMNS,
    base32,
    build_header_block,
    get_header_field,
)
from pagepulse.operators.joins import join_lookup
from pagepulse.runtime import materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_FIELD = "WARC-Page-ID"
_REFERS_TO_PAGE_FIELD = "WARC-Refers-To-Page-ID"


@dataclass(frozen=True)
class Archive:
    """The header and payload tables of an archive.

    Attributes:
        headers: One row per record, with a ``record`` struct of all non-payload columns, the
            payload's ``address`` and an independent ``sha1``. Empty payloads have a null address.
        payloads: One ``payload`` per ``address``.
    """

    headers: DataFrame
    payloads: DataFrame

    @classmethod
    def of_records(cls, records: DataFrame) -> "Archive":
        """Archive records, preserving extra columns and duplicates. Null payloads become empty."""
        require_columns(records, *RECORD_COLUMNS, what="records")
        payload = col("payload")
        headers = records.select(
            struct("*").dropFields("payload").alias("record"),
            _content_address(payload).alias("address"),
            sha1(payload).alias("sha1"),
        )
        return cls(headers, _deduplicate_payloads(records.select(payload)))

    @classmethod
    def of_pages(
        cls,
        pages: DataFrame,
        min_revisit_bytes: int = 0,
        date: str = "1970-01-01T00:00:00Z",
    ) -> "Archive":
        """Build an archive with one record per row of ``page_id``, ``url`` and ``html``.

        Among pages with identical payloads, the one with the smallest id becomes the response
        record and the rest become revisit records. Null ids sort last and ties are broken by URL;
        among duplicate rows, one is the response. Null HTML becomes an empty payload, a null URL
        becomes ``about:blank``, and spaces and control characters in a URL become ``%20``. Extra
        columns are ignored, and empty input gives an empty archive.

        Args:
            pages: The pages to archive. Their HTML is stored in full as UTF-8.
            min_revisit_bytes: Payloads below this size are always written as response records.
            date: The capture timestamp written to every record.
        """
        require_columns(pages, "page_id", "url", "html", what="pages")
        payload = col("payload")
        url = regexp_replace(nullif(col("url"), lit("")), r"[\x00-\x20\x7F]", "%20")
        captures = pages.select(
            col("page_id").cast("long"),
            coalesce(url, lit("about:blank")).alias("url"),
            coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
        )
        metadata = materialize(
            captures.groupBy(
                "page_id",
                "url",
                _content_address(payload).alias("address"),
                sha1(payload).alias("sha1"),
                length(payload).alias("bytes"),
            ).count()
        )
        headers = _build_page_headers(metadata, min_revisit_bytes, date)
        return cls(headers, _deduplicate_payloads(captures.select(payload)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Archive":
        """Load an archive written by ``save``."""
        (num_buckets,) = spark.read.parquet(f"{path}/layout").first()
        location = f"{path}/payloads".replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_table_name(spark) as table:
            spark.sql(
                f"CREATE TABLE {table} (address binary, payload binary) USING parquet "
                f"CLUSTERED BY (address) INTO {num_buckets} BUCKETS LOCATION '{location}'"
            )
            return cls(spark.read.parquet(f"{path}/headers"), spark.table(table))

    def save(self, path: str) -> None:
        """Write the archive to a new directory at the absolute ``path``.

        Uses one bucket per shuffle partition. The layout is written last, so a partially written
        archive cannot be loaded.
        """
        spark = self.headers.sparkSession
        num_buckets = get_shuffle_partitions(self.payloads)
        self.headers.write.parquet(f"{path}/headers", compression="zstd")
        with _temporary_table_name(spark) as table:
            self.payloads.write.bucketBy(num_buckets, "address").saveAsTable(
                table, "parquet", path=f"{path}/payloads", compression="zstd"
            )
        layout = spark.range(1, numPartitions=1).select(
            lit(num_buckets).alias("buckets")
        )
        layout.write.parquet(f"{path}/layout")

    def records(self, hot_key_threshold: int = 1000) -> DataFrame:
        """Reconstruct the records. A missing payload or a mismatch in either digest fails the job.

        To mitigate skew, payloads referenced by at least ``hot_key_threshold`` records bypass the
        bucketed join, so that the records of one payload can be spread across several tasks.
        """
        address = col("address")
        payload = col("payload")
        payload_refs = self.headers.filter(address.isNotNull())
        ref_counts = payload_refs.groupBy(address).count()
        hot_keys = materialize(
            ref_counts.filter(col("count") >= hot_key_threshold).select(address)
        )
        regular_records = payload_refs.join(hot_keys, "address", "anti").join(
            self.payloads.hint("merge"), "address", "left"
        )
        hot_payloads = materialize(self.payloads.join(hot_keys, "address", "semi"))
        hot_records = payload_refs.join(hot_keys, "address", "semi")
        hot_records = join_lookup(hot_records, hot_payloads, ["address"], "left")

        is_valid = (_content_address(payload) == address) & (
            sha1(payload) == col("sha1")
        )
        error_message = concat(
            lit("missing or damaged payload "), lower(F.hex(address))
        )
        verified = when(address.isNull(), b"").when(is_valid, payload)
        return union_all(
            [regular_records, hot_records, self.headers.filter(address.isNull())]
        ).select(
            "record.*", verified.otherwise(raise_error(error_message)).alias("payload")
        )


def extract_page_metadata(records: DataFrame) -> DataFrame:
    """Extract page metadata from records created by ``Archive.of_pages``.

    ``payload_bytes`` and ``payload_digest`` are computed from the payload for responses and read
    from the headers for revisits. ``refers_to`` is the ``page_id`` of a revisit's response.
    """
    header = col("warc_header")
    payload = col("payload")
    is_revisit = col("record_type") == "revisit"
    declared_bytes = get_header_field(col("http_header"), "Content-Length").cast("long")
    declared_digest = substring_index(
        get_header_field(header, "WARC-Payload-Digest"), ":", -1
    )
    annotated = records.withColumns(
        {"record_type": get_header_field(header, "WARC-Type"), "sha1": sha1(payload)}
    )
    return annotated.select(
        get_header_field(header, _PAGE_FIELD).cast("long").alias("page_id"),
        when(is_revisit, declared_bytes)
        .otherwise(length(payload))
        .alias("payload_bytes"),
        when(is_revisit, declared_digest)
        .otherwise(base32(col("sha1")))
        .alias("payload_digest"),
        "record_type",
        get_header_field(header, _REFERS_TO_PAGE_FIELD).cast("long").alias("refers_to"),
        get_header_field(header, "WARC-Target-URI").alias("url"),
    )


def _content_address(payload: Column) -> Column:
    return when(length(payload) > 0, unhex(sha2(payload, 256)))


def _deduplicate_payloads(payloads: DataFrame) -> DataFrame:
    """Return one row per address. Each task deduplicates its payloads before the shuffle."""
    addressed = payloads.filter(length("payload") > 0).select(
        _content_address(col("payload")).alias("address"), "payload"
    )
    row_number = F.row_number().over(Window.partitionBy("address").orderBy("address"))
    return (
        addressed.withColumn("number", row_number).filter("number = 1").drop("number")
    )


def _build_page_headers(
    metadata: DataFrame, min_revisit_bytes: int, date: str
) -> DataFrame:
    page_id = col("page_id")
    first_key = col("first")
    capture_key = col("own")

    def build_key(copy_number: Column) -> Column:
        return struct(
            page_id.isNull().alias("last"), page_id, "url", copy_number.alias("copy")
        )

    first_keys = metadata.groupBy("address").agg(
        F.min(build_key(lit(1).cast("long"))).alias("first")
    )
    captures = (
        join_lookup(metadata, first_keys, ["address"])
        .withColumn("copy", explode(sequence(lit(1), "count")))
        .withColumn("own", build_key(col("copy")))
    )
    is_revisit = (capture_key != first_key) & (col("bytes") >= min_revisit_bytes)
    http_header = build_header_block(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": col("bytes"),
        },
    )
    warc_header = build_header_block(
        "WARC/1.1",
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": _record_id(capture_key, date),
            "WARC-Date": lit(date),
            "WARC-Target-URI": col("url"),
            _PAGE_FIELD: page_id,
            "WARC-Payload-Digest": concat(lit("sha1:"), base32(col("sha1"))),
            "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To": when(is_revisit, _record_id(first_key, date)),
            "WARC-Refers-To-Target-URI": when(is_revisit, first_key["url"]),
            "WARC-Refers-To-Date": when(is_revisit, date),
            _REFERS_TO_PAGE_FIELD: when(is_revisit, first_key["page_id"]),
            "Content-Type": lit("application/http; msgtype=response"),
            "Content-Length": length(http_header)
            + when(is_revisit, 0).otherwise(col("bytes")),
        },
    )
    record = struct(warc_header.alias("warc_header"), http_header.alias("http_header"))
    return captures.select(
        record.alias("record"),
        when(~is_revisit, col("address")).alias("address"),
        "sha1",
    )


def _record_id(capture_key: Column, date: str) -> Column:
    """Return a name-based UUID that is deterministic across task retries."""
    digest = md5(concat(to_json(capture_key), "sha1", lit(date)))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only through its catalog. Dropping an external table keeps its files.
    """
    name = f"pagepulse_payloads_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
