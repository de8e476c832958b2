"""Parquet table storage on a shared file system.

Spark's built-in reader and writer handle the I/O; this module only defines the folder layout. Each
write adds a numbered folder to the current generation of its table or day partition::

    <root>/<table>/[day=2025-03-30/]generation=0000000009-1/write=0000000012/

An overwrite or compaction starts a new generation, whose first folder supersedes all earlier
writes. The generation name encodes the number of those writes and the overwrite count (edition).
Reads never open older generations.

Spark stages a write and commits each folder by renaming it once all tasks have succeeded. As a
result, a failed write leaves the table unchanged, a job can overwrite the table it reads, and
concurrent readers are unaffected. The file system must support atomic renames, as it must for
streaming checkpoints, and each table supports only one writer at a time.
"""

import json
import logging
import re
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    from_json,
    lit,
    raise_error,
    regexp_extract,
    try_element_at,
    when,
)

from pagepulse.functions.clock import utc_day
from pagepulse.runtime import cached
from pagepulse.settings import ALL_TIME, Period
from pagepulse.sources.extent import ScanBounds, compute_scan_bounds
from pagepulse.sources.file_stream import file_stream_reader
from pagepulse.sources.filesystem import FileSystem, to_exact_glob
from pagepulse.tables import WRITE_ORDER, Table

_GENERATION_PATTERN = r"(?:day=([^/]+)/)?generation=(\d+)-(\d+)"
_WRITE_FOLDER_PATTERN = rf"{_GENERATION_PATTERN}/write=(\d+)"

_log = logging.getLogger(__name__)


class _Generation(NamedTuple):
    """A version of a day partition or unpartitioned table, created after ``start`` writes."""

    day: str = ""
    start: int = 0
    edition: int = 0

    @property
    def label(self) -> str:
        return f"{self.start:010d}-{self.edition}"

    @property
    def path(self) -> str:
        return (f"day={self.day}/" if self.day else "") + f"generation={self.label}"


class _WriteFolder(NamedTuple):
    """The output folder of a single write within a generation."""

    generation: _Generation
    number: int

    @property
    def label(self) -> str:
        return f"{self.number:010d}"

    @property
    def path(self) -> str:
        return f"{self.generation.path}/write={self.label}"


class FileStore:
    """A store of Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = FileSystem(spark, self.root)

    def exists(self, table: Table) -> bool:
        """Return whether anything has been written to the table."""
        return bool(self._files.names_in(self._path(table)))

    def days(self, table: Table) -> list[date]:
        """List the table's UTC day partitions in ascending order."""
        names = self._files.names_in(self._path(table))
        return [date.fromisoformat(name.removeprefix("day=")) for name in names]

    def editions(self, table: Table) -> dict[date, int]:
        """Return the number of times each day partition has been overwritten."""
        return {date.fromisoformat(g.day): g.edition for g in self._generations(table)}

    def read(self, table: Table, period: Period = ALL_TIME) -> DataFrame:
        """Read the table's rows in ``period``, pruning other partitions before listing files."""
        if period == ALL_TIME:
            return self.read_days(table, None)
        days = [day for day in self.days(table) if period.touches(day)]
        return self.read_days(table, days).filter(period.contains(table.time_column))

    def read_days(
        self,
        table: Table,
        days: Collection[date] | None,
        before: int | None = None,
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the given day partitions (all if ``None``) as of just before write ``before``.

        ``key_filter`` drops unwanted keys ahead of the shuffle that merges each key's writes.
        """
        folders = self._folders(table, self._generations(table, days, before))
        folders = [
            folder for folder in folders if before is None or folder.number < before
        ]
        rows = self._scan(table, folders, key_filter)
        return rows.filter(table.standing) if table.standing else rows

    def stream(
        self, table: Table, progress: str | None = None, **options: str
    ) -> DataFrame:
        """Stream the table's existing and newly appended rows, emitting each exactly once.

        Compaction does not affect the stream. An overwrite after the stream has started causes it
        to fail, because emitted rows cannot be retracted.

        Args:
            table: The table to stream.
            progress: The consumer's progress folder, which records its initial generations.
                Required if the table has ever been overwritten or compacted.
            options: Options for Spark's file source.
        """
        initial_generations = self._stream_start(table, progress)
        day, start, edition, write_id = _source_folder_columns()
        initial_start = _lookup_by_day(
            day, {g.day: g.start for g in initial_generations}, 0
        ).cast("long")
        initial_edition = _lookup_by_day(
            day, {g.day: g.edition for g in initial_generations}, 0
        ).cast("long")
        overwrite_error = raise_error(
            f"{table.name} was replaced after this stream began; start afresh"
        )
        should_emit = when(edition > initial_edition, overwrite_error).otherwise(
            (start == initial_start) | ((start > initial_start) & (write_id >= start))
        )
        reader = file_stream_reader(self.spark, options).schema(table.schema)
        rows = reader.parquet(f"{self._parents(table, None)}/generation=*/write=*")
        return rows.filter(should_emit).select(*table.columns)

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append rows to the table and return a DataFrame that reads back only those rows."""
        write_id = self._add(table, rows, self._generations(table))
        folders = self._folders(table, self._generations(table))
        return self._scan(
            table, [folder for folder in folders if folder.number == write_id]
        )

    def append_batch(self, table: Table, rows: DataFrame, write_id: int) -> None:
        """Append a micro-batch under the given ``write_id``."""
        self._write(
            table,
            rows,
            [_WriteFolder(g, write_id) for g in self._generations(table)],
            write_id,
        )

    def complete_batch(self, table: Table, rows: DataFrame, write_id: int) -> None:
        """Like ``append_batch``, but skip partitions already committed by a failed attempt."""
        folders = self._folders(table, self._generations(table))
        committed_days = [
            folder.generation.day for folder in folders if folder.number == write_id
        ]
        if table.time_column or not committed_days:
            self.append_batch(
                table,
                rows.filter(~_day_partition_value(table).isin(committed_days)),
                write_id,
            )

    def insert_missing(
        self, table: Table, rows: DataFrame, bounds: ScanBounds | None = None
    ) -> None:
        """Idempotently insert rows whose (partition, offset) key is not already in the table.

        Duplicates of a message share its timestamp, so only the days and offsets of ``rows`` are
        scanned. Pass ``bounds`` that cover them to avoid an extra pass over the rows.
        """
        generations = []
        prepartitioned = bounds is not None and bounds.gathered
        if self.exists(table):
            bounds = bounds or compute_scan_bounds(rows, table)
            generations = self._generations(table, bounds.days)
        if not generations:
            self._add(table, rows, generations, prepartitioned)
            return
        key_cols = list(table.key)
        existing_df = self._scan(table, self._folders(table, generations)).filter(
            bounds.offsets
        )
        # Counting materializes the cache and gives Spark its size, so it can broadcast the
        # duplicate keys instead of shuffling the rows.
        with cached(
            existing_df.select(key_cols).join(rows, key_cols, "left_semi")
        ) as duplicates_df:
            duplicate_count = duplicates_df.distinct().count()
            if duplicate_count == bounds.most_rows:
                # Replayed batch: the anti join would shuffle all the rows again only to drop them.
                return
            missing_df = (
                rows.join(duplicates_df, key_cols, "left_anti")
                if duplicate_count
                else rows
            )
            self._add(table, missing_df, generations, prepartitioned)

    def upsert(self, table: Table, rows: DataFrame) -> None:
        """Upsert one row per key using merge-on-read, so only ``rows`` is written."""
        if table.combine is None:
            raise ValueError(
                f"{table.name} does not say how to combine the rows of one key"
            )
        self._add(table, rows, self._generations(table))

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        self._replace(table, rows, self._generations(table))

    def replace_days(
        self, table: Table, rows: DataFrame, days: Collection[date]
    ) -> None:
        """Overwrite the given day partitions with ``rows``, leaving other partitions unchanged."""
        rows = rows.filter(utc_day(table.time_column).isin(list(days)))
        self._replace(table, rows, self._generations(table, days))

    def compact(self, table: Table) -> None:
        """Compact each partition that has multiple write folders into a single folder."""
        folders = self._folders(table, self._generations(table))
        write_counts = Counter(folder.generation for folder in folders)
        if fragments := sorted(
            folder for folder in folders if write_counts[folder.generation] > 1
        ):
            last_write_ids = dict(fragments)
            targets = [
                _WriteFolder(g._replace(start=write_id + 1), write_id)
                for g, write_id in last_write_ids.items()
            ]
            self._write(
                table,
                self._scan(table, fragments),
                targets,
                max(last_write_ids.values()),
            )

    def superseded(self) -> list[str]:
        """List generation paths, across all tables, that reads and new streams no longer need."""
        paths = []
        for name in self._files.names_in(self.root):
            table_glob = to_exact_glob(f"{self.root}/{name}")
            generations = [
                *self._generations_in(table_glob),
                *self._generations_in(f"{table_glob}/day=*"),
            ]
            current = {g.day: g for g in generations}
            paths += [
                f"{self.root}/{name}/{g.path}"
                for g in generations
                if g != current[g.day]
            ]
        return paths

    def _path(self, table: Table) -> str:
        return f"{self.root}/{table.name}"

    def _parents(self, table: Table, days: Collection[date] | None) -> str:
        """Build a glob for the folders containing the generations of ``days`` (all if ``None``)."""
        pattern = to_exact_glob(self._path(table))
        if not table.time_column:
            return pattern
        alternatives = "*" if days is None else ",".join(map(str, days))
        return f"{pattern}/day={{{alternatives}}}"

    def _generations_in(self, parent_glob: str) -> list[_Generation]:
        generations = []
        for path in self._files.matching(f"{parent_glob}/{{generation,write}}=*"):
            if not (match := re.search(f"{_GENERATION_PATTERN}$", path)):
                raise ValueError(
                    f"{path} lies in no generation; load its table into a new store"
                )
            generations.append(_parse_generation(match))
        return sorted(generations)

    def _generations(
        self,
        table: Table,
        days: Collection[date] | None = None,
        before: int | None = None,
    ) -> list[_Generation]:
        """Return each day's latest generation, optionally as of just before write ``before``."""
        generations = self._generations_in(self._parents(table, days))
        current = {g.day: g for g in generations if before is None or g.start <= before}
        if any(g.day not in current for g in generations):
            raise FileNotFoundError(
                f"{table.name} as it was before write {before} is gone"
            )
        return list(current.values())

    def _folders(
        self, table: Table, generations: Collection[_Generation]
    ) -> list[_WriteFolder]:
        if not generations:
            return []
        alternatives = ",".join(generation.path for generation in generations)
        paths = self._files.matching(
            f"{to_exact_glob(self._path(table))}/{{{alternatives}}}/write=*"
        )
        matches = filter(
            None, (re.search(f"{_WRITE_FOLDER_PATTERN}$", path) for path in paths)
        )
        return [
            _WriteFolder(_parse_generation(match), int(match[4])) for match in matches
        ]

    def _stream_start(self, table: Table, progress: str | None) -> list[_Generation]:
        rewritten = [
            generation for generation in self._generations(table) if generation.start
        ]
        if progress is None:
            if rewritten:
                raise ValueError(
                    f"{table.name} was rewritten; its stream needs a progress folder"
                )
            return []
        fs = FileSystem(self.spark, progress)
        state_file = f"start_of_{table.name}.json"
        if state_file not in fs.names_in(progress):
            fs.write_text(f"{progress}/{state_file}", json.dumps(rewritten))
        return [
            _Generation(*fields)
            for fields in json.loads(fs.read_text(f"{progress}/{state_file}"))
        ]

    def _scan(
        self,
        table: Table,
        folders: list[_WriteFolder],
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        if not folders:
            return table.empty(self.spark)
        paths = (f"{self._path(table)}/{folder.path}" for folder in folders)
        rows = self.spark.read.schema(table.schema).parquet(*paths)
        needs_merge = table.combine and len(
            {folder.generation for folder in folders}
        ) < len(folders)
        if needs_merge:
            rows = rows.withColumn(WRITE_ORDER, _source_folder_columns()[-1])
        if key_filter:
            rows = key_filter(rows)
        return table.conform(table.combine(rows, table.key)) if needs_merge else rows

    def _add(
        self,
        table: Table,
        rows: DataFrame,
        generations: list[_Generation],
        prepartitioned: bool = False,
    ) -> int:
        write_id = _next_write_number(self._folders(table, generations))
        self._write(
            table,
            rows,
            [_WriteFolder(g, write_id) for g in generations],
            write_id,
            prepartitioned,
        )
        return write_id

    def _replace(
        self, table: Table, rows: DataFrame, generations: list[_Generation]
    ) -> None:
        write_id = _next_write_number(self._folders(table, generations))
        targets = [
            _WriteFolder(_Generation(day, write_id + 1, edition + 1), write_id)
            for day, _, edition in generations
        ]
        if not targets and not table.time_column:
            targets = [_WriteFolder(_Generation(), write_id)]
        self._write(table, rows, targets, write_id)
        # Spark creates no folder for an empty partition, but the overwrite must still be recorded.
        for folder in targets:
            self._files.make_folder(f"{self._path(table)}/{folder.path}")

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        targets: list[_WriteFolder],
        write_id: int,
        prepartitioned: bool = False,
    ) -> None:
        """Write each day's rows to its target folder. Days without one start at ``write_id``."""
        day = _day_partition_value(table)
        default_target = _WriteFolder(_Generation(), write_id)
        generation_labels = {
            folder.generation.day: folder.generation.label for folder in targets
        }
        write_labels = {folder.generation.day: folder.label for folder in targets}
        partition_cols = ({"day": day} if table.time_column else {}) | {
            "generation": _lookup_by_day(
                day, generation_labels, default_target.generation.label
            ),
            "write": _lookup_by_day(day, write_labels, default_target.label),
        }
        rows = table.conform(rows).withColumns(partition_cols)
        if table.time_column and not prepartitioned:
            # Rebalancing coalesces a small day partition into one file and splits a large one.
            rows = rows.hint("rebalance", "day")
        if table.sort_column:
            rows = rows.sortWithinPartitions(*partition_cols, table.sort_column)
        # The folders are always new; dynamic overwrite is used so Spark commits each atomically.
        writer = rows.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(*partition_cols).parquet(self._path(table))
        _log.info("stored write %s of %s", write_id, self._path(table))


def _parse_generation(match: re.Match) -> _Generation:
    return _Generation(match[1] or "", int(match[2]), int(match[3]))


def _next_write_number(folders: Iterable[_WriteFolder]) -> int:
    return max((folder.number for folder in folders), default=-1) + 1


def _day_partition_value(table: Table) -> Column:
    return utc_day(table.time_column).cast("string") if table.time_column else lit("")


def _lookup_by_day(
    day: Column, values: Mapping[str, object], default: object
) -> Column:
    """Look up ``day`` in ``values`` and return a string column, falling back to ``default``."""
    overrides = {key: str(value) for key, value in values.items() if value != default}
    if not overrides:
        return lit(str(default))
    lookup = from_json(lit(json.dumps(overrides)), "map<string, string>")
    return coalesce(try_element_at(lookup, day), lit(str(default)))


def _source_folder_columns() -> list[Column]:
    """Extract the day, generation start, edition and write ID from each row's source file path."""
    day, *numeric_cols = (
        regexp_extract("_metadata.file_path", f"{_WRITE_FOLDER_PATTERN}/[^/]+$", group)
        for group in range(1, 5)
    )
    return [day, *(column.cast("long") for column in numeric_cols)]
