"""Read and write WARC 1.1 files through Spark, on any file system that Spark supports.

A *record* is a row of three binary columns that concatenate to its exact bytes: ``warc_header``,
``http_header`` (empty if absent) and ``payload``. Both headers include their terminating blank line.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    lit,
    lpad,
    nullif,
    regexp_extract,
    substring,
    translate,
)

from pagepulse.sources.filesystem import FileSystem

RECORD_COLUMNS = ["warc_header", "http_header", "payload"]

_RECORD_START = b"WARC/1."
_RECORD_END = b"\r\n\r\n"
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"^content-type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)
_EMPTY_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
_BYTES_PER_BATCH = 8 << 20
_READ_COLUMNS = {"file": "string", "record_no": "long"} | dict.fromkeys(
    RECORD_COLUMNS, "binary"
)


def write_warc(
    records: DataFrame,
    output_dir: str,
    records_per_file: int = 5000,
    compression_level: int = 4,
) -> None:
    """Write records to a new directory of ``.warc.gz`` files, with one gzip member per record."""

    @arrow_udf("binary")
    def gzip_udf(raw_records: pa.Array) -> pa.Array:
        return pa.array(
            (_gzip_line(record.as_py(), compression_level) for record in raw_records),
            pa.binary(),
        )

    parts = (coalesce(name, lit(b"")) for name in RECORD_COLUMNS)
    lines = records.select(gzip_udf(concat(*parts, lit(_RECORD_END))).cast("string"))
    lines.write.options(maxRecordsPerFile=records_per_file).text(
        output_dir, "none", lineSep="\0"
    )
    fs = FileSystem(records.sparkSession, output_dir)
    for name in fs.names_in(output_dir):
        fs.rename(
            f"{output_dir}/{name}", f"{output_dir}/{name.removesuffix('.txt')}.warc.gz"
        )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of the WARC files at ``path``, adding ``file`` and ``record_no`` columns.

    Files named ``*.gz`` are streamed and can be any size. Other files must fit in a task's memory
    at their stored size. A truncated or invalid file fails the job with an error naming the file.
    """
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _READ_COLUMNS.items()
    )
    file_path = col("_metadata.file_path").alias("file")
    is_gzipped = col("_metadata.file_name").endswith(".gz")
    whole_files = (
        spark.read.format("binaryFile")
        .load(path)
        .filter(~is_gzipped)
        .select(file_path, "content")
    )
    # Gzip files are not splittable, so a single task reads all of a file's chunks in order.
    chunks = spark.read.text(path, lineSep=_RECORD_START.decode()).filter(is_gzipped)
    binary_chunks = chunks.select(file_path, col("value").cast("binary"))
    return whole_files.union(binary_chunks).mapInArrow(_parse_files, schema)


def get_header_field(header: Column, name: str) -> Column:
    """Return the value of a WARC or HTTP header field, or null if it is missing or empty."""
    pattern = rf"(?i)\n\Q{name}\E:[ \t]*([^\r\n]*)"
    return nullif(regexp_extract(header.cast("string"), pattern, 1), lit(""))


def build_header_block(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a header block with its terminating blank line, omitting fields with null values."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n")).cast("binary")


def base32(sha1_hex: Column) -> Column:
    """Convert a hex SHA-1 to an uppercase Base32 WARC digest (8 characters per 10 hex digits)."""
    parts = (conv(substring(sha1_hex, start, 10), 16, 32) for start in range(1, 41, 10))
    digits = concat(*(lpad(part, 8, "0") for part in parts))
    return translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32_ALPHABET)


def _gzip_line(record: bytes, level: int) -> bytes:
    """Gzip a record and drop the final zero byte, which the text writer's line separator restores.

    A gzip member ends with the most significant byte of its uncompressed size. For records of
    16 MiB or more that byte is nonzero, so an empty member is appended.
    """
    member = zlib.compress(record, level, wbits=31)
    if member[-1]:
        member += zlib.compress(b"", level, wbits=31)
    return member[:-1]


class _ReassembledStream(io.RawIOBase):
    """Reassembles a file from chunks split on ``_RECORD_START``, which may also occur in payloads."""

    def __init__(self, chunks: Iterator[bytes]) -> None:
        self._pieces = chunks
        self._current = io.BytesIO(next(chunks))

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        bytes_read = self._current.readinto(buffer)
        if bytes_read or (chunk := next(self._pieces, None)) is None:
            return bytes_read
        self._current = io.BytesIO(_RECORD_START + chunk)
        return self._current.readinto(buffer)


def _open_files(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, BinaryIO]]:
    chunks = (
        (file_path, content.as_py())
        for batch in batches
        for file_path, content in zip(
            batch["file"].to_pylist(), batch["content"], strict=True
        )
    )
    for file_path, file_chunks in groupby(chunks, itemgetter(0)):
        stream = io.BufferedReader(_ReassembledStream(map(itemgetter(1), file_chunks)))
        yield file_path, (
            gzip.open(stream) if stream.peek().startswith(_GZIP_MAGIC) else stream
        )


def _parse_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for file_path, stream in _open_files(batches):
        try:
            for record_no, record in enumerate(_parse_records(stream)):
                rows.append((file_path, record_no, *record))
                batch_bytes += sum(map(len, record))
                if batch_bytes >= _BYTES_PER_BATCH:
                    yield pa.record_batch(
                        list(zip(*rows, strict=True)), list(_READ_COLUMNS)
                    )
                    rows, batch_bytes = [], 0
        except (ValueError, EOFError, OSError, zlib.error) as error:
            raise ValueError(
                f"{file_path} is no complete WARC file: {error}"
            ) from error
    if rows:
        yield pa.record_batch(list(zip(*rows, strict=True)), list(_READ_COLUMNS))


def _parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes, bytes]]:
    while first_line := stream.readline():
        if not first_line.strip():
            continue
        lines = [first_line]
        while lines[-1].strip(b"\r\n"):
            lines.append(stream.readline())
        header = b"".join(lines)
        length_match = _CONTENT_LENGTH_PATTERN.search(header)
        if not header.startswith(b"WARC/") or not length_match:
            raise ValueError("a record lacks its version or its length")
        block = stream.read(int(length_match[1]))
        if len(block) < int(length_match[1]):
            raise ValueError("a record is cut short")
        http_end = 0
        if _HTTP_CONTENT_TYPE_PATTERN.search(header):
            http_end = (
                match.end()
                if (match := _EMPTY_LINE_PATTERN.search(block))
                else len(block)
            )
        yield header, block[:http_end], block[http_end:]
