"""Versioned tables that support appends and upserts, stored as numbered commit folders of plain files.

Plain Parquet supports neither atomic appends nor updates. Here each write is published as the next
``commit=N`` subfolder by an atomic rename. An upsert writes only the changed rows, which are merged by key
on read, so write cost scales with the change rather than the table. Earlier commits are immutable.

Append-only tables get a compacted copy of every 64 commits, of every 64 such copies, and so on. Reads use
the largest copies that fit, so the number of folders opened is logarithmic in the number of commits.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode
from pyspark.sql.types import StructType

from millwright.errors import InputError
from millwright.functions.numbers import as_column
from millwright.operators.joins import filter_to_range_of
from millwright.operators.reshape import get_latest_per_key
from millwright.schemas import TIMESTAMP_FORMAT
from millwright.session import cached, run_concurrently
from millwright.sources.folders import COMMIT, Folder
from millwright.sources.tables import local_frame

Transform = Callable[[DataFrame], DataFrame]

FOLD_AFTER = 64
_LOG = logging.getLogger(__name__)
_NOTE = "_commit.json"
_DAY = "stored_day"
_PACKED_ROWS = "/rows"
_FORMAT_OPTIONS = {"timestampNTZFormat": TIMESTAMP_FORMAT}


@dataclass(frozen=True)
class Request:
    """Idempotency key for a write. Streams use ``sequence`` to number their micro-batches."""

    name: str
    sequence: int = 0


def last_write_wins(*key: str) -> Transform:
    """Return a merge function that keeps the most recently committed row for each key."""
    return lambda rows: get_latest_per_key(rows, key, [COMMIT])


def get_covered_days(
    rows: DataFrame, first: Column | str, last: Column | str | None = None
) -> list[date]:
    """Collect the distinct dates of ``first``, or of each row's range from ``first`` through ``last``."""
    date_range = F.sequence(
        *(
            as_column(bound).cast("date")
            for bound in (first, first if last is None else last)
        )
    )
    return [day for (day,) in rows.select(explode(date_range)).distinct().collect()]


class StoredTable:
    """A versioned table stored at a path.

    Without ``merge`` the table is append-only. With it, ``append`` is an upsert: each write contains at
    most one row per key, and ``merge`` combines rows across commits. ``schema`` allows the table to be read
    as empty before its first write. ``dated_by`` partitions an append-only table by the date of the given
    timestamp column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Transform | None = None,
        schema: str | None = None,
        file_format: str = "parquet",
        dated_by: str | None = None,
    ):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self._merge = merge
        self._schema = schema
        self._format = file_format
        self._dated_by = dated_by

    @property
    def version(self) -> int:
        """The current table version, or 0 before the first write."""
        return self._folder.last_commit()

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot at ``version``, by default the latest. Later writes do not affect the result."""
        version = self.version if version is None else version
        if version == 0:
            if self._schema is None:
                raise InputError(f"Nothing has been stored in {self.path} yet.")
            return local_frame(self.spark, [], self._schema)
        base_version = self._note(version)["first"]
        rows = self._commits(base_version, version)
        return (
            self._merge(rows) if self._merge and base_version < version else rows
        ).drop(COMMIT)

    def read_days(self, days: Iterable[date], version: int) -> DataFrame:
        """Read the given date partitions at a committed version, without listing files in other partitions."""
        folders = self._folders(self._note(version)["first"], version)
        paths = (f"{folder}/{_DAY}={day}" for day in days for folder in folders)
        return self._load(
            [
                path
                for path in paths
                if self._folder.exists(path.removeprefix(self.path))
            ],
            version,
        )

    def has_applied(self, request: Request) -> bool:
        """Return whether the write request has already been committed."""
        return _is_applied(self._note(self.version), request)

    def version_before(self, request: Request) -> int:
        """Return the version just before the request was applied, or the current version if it has not been."""
        version = self.version
        while _is_applied(metadata := self._note(version), request):
            version = metadata["requests"][request.name]["version"] - 1
        return version

    def append(
        self, rows: DataFrame, request: Request | None = None, onto: int | None = None
    ) -> None:
        """Append the rows atomically. If ``onto`` is given, fail unless it is still the current version."""
        self._write(rows, request, onto, replace=False)
        if self._merge:
            self._fold_updates()
        else:
            self._pack_commits()

    def missing(self, rows: DataFrame, key: Sequence[str], version: int) -> DataFrame:
        """Return the rows whose key is not in the table at ``version``. Expects one row per key.

        Reads only the matching date partitions or, if unpartitioned, the input's range of the first key column.
        With timestamps or increasing ids, the cost therefore scales with the new rows, not the table's history.
        """
        if version == 0:
            return rows
        if self._dated_by:
            existing_df = self.read_days(
                get_covered_days(rows, self._dated_by), version
            )
        else:
            existing_df = filter_to_range_of(self.read(version), key[0], rows)
        return rows.join(existing_df.select(*key), list(key), "left_anti").select(
            *rows.columns
        )

    def append_missing(self, rows: DataFrame, key: Sequence[str]) -> None:
        """Insert the rows whose key is not yet in the table. Expects one row per key."""
        version = self.version
        self.append(self.missing(rows, key, version), onto=version)

    def append_changed(self, rows: DataFrame) -> None:
        """Upsert only the new or changed rows."""
        version = self.version
        self.append(
            rows.subtract(self.read(version)) if version else rows, onto=version
        )

    def replace(self, rows: DataFrame, request: Request | None = None) -> None:
        """Overwrite the table with the given rows."""
        self._write(rows, request, None, replace=True)

    def feed(
        self, targets: Mapping[StoredTable, Transform], prepare: Transform | None = None
    ) -> None:
        """Incrementally update each target table by transforming and appending the commits it has not processed.

        ``prepare`` is a shared preprocessing step, computed once for all targets at the same offset.
        """
        request = Request("follow", self.version)
        targets_by_offset = defaultdict(list)
        for table, transform in targets.items():
            offset = table._note(table.version)["requests"].get(
                request.name, {"sequence": 0}
            )["sequence"]
            if offset < request.sequence:
                targets_by_offset[offset].append((table, transform))
        for offset, tables in targets_by_offset.items():
            unprocessed_df = self._commits(offset + 1, request.sequence).drop(COMMIT)
            with (
                cached(prepare(unprocessed_df))
                if prepare
                else nullcontext(unprocessed_df)
            ) as rows:
                run_concurrently(
                    self.spark,
                    [
                        partial(table.append, func(rows), request)
                        for table, func in tables
                    ],
                )

    def _fold_updates(self) -> None:
        """Rewrite the table once enough deltas accumulate and they reach the base size, amortizing the cost."""
        version = self.version
        metadata = self._note(version)
        if (
            version - metadata["first"] >= FOLD_AFTER
            and metadata["update_bytes"] >= metadata["first_bytes"]
        ):
            self._write(self.read(version), None, version, replace=True)

    def _pack_commits(self) -> None:
        version, size = self.version, FOLD_AFTER
        while (
            version % size == 0 and version - size >= self._note(version)["first"] - 1
        ):
            if not self._folder.exists(name := _compacted_name(version, size)):
                rows = self._commits(version - size + 1, version)
                with self._folder.new_folder(f"{self.path}/{name}") as staging:
                    self._save(
                        rows if self._dated_by else rows.hint("rebalance"),
                        staging.path + _PACKED_ROWS,
                    )
            size *= FOLD_AFTER

    def _save(self, rows: DataFrame, path: str) -> None:
        writer = rows.write
        if self._dated_by:
            dated_df = rows.withColumn(_DAY, col(self._dated_by).cast("date"))
            writer = dated_df.hint("rebalance", _DAY).write.partitionBy(_DAY)
        writer.format(self._format).options(**_FORMAT_OPTIONS).save(path)

    def _write(
        self, rows: DataFrame, request: Request | None, onto: int | None, replace: bool
    ) -> None:
        current_version = self.version
        metadata = self._note(current_version)
        if request and _is_applied(metadata, request):
            return
        version = (current_version if onto is None else onto) + 1
        if request:
            metadata["requests"][request.name] = {
                "sequence": request.sequence,
                "version": version,
            }
        metadata.update(
            first=version if replace else metadata["first"],
            schema=rows.schema.jsonValue(),
        )
        with self._folder.new_commit(version) as staging:
            self._save(rows, staging.path)
            if version == metadata["first"]:
                metadata.update(first_bytes=staging.size_bytes(), update_bytes=0)
            else:
                metadata["update_bytes"] += staging.size_bytes()
            staging.write_json(_NOTE, metadata)
        _LOG.info("Wrote version %d of %s", version, self.path)

    def _note(self, version: int) -> dict:
        if version == 0:
            return {"first": 1, "requests": {}}
        return Folder(self.spark, self._folder.commit_path(version)).read_json(_NOTE)

    def _folders(self, first: int, last: int) -> list[str]:
        """Return the fewest compacted and single-commit folders that cover a range of commits."""
        folders = []
        while last >= first:
            size, next_size = 1, FOLD_AFTER
            while (
                last % next_size == 0
                and last - next_size >= first - 1
                and self._folder.exists(_compacted_name(last, next_size))
            ):
                size = next_size
                next_size = next_size * FOLD_AFTER
            compacted_path = f"{self.path}/{_compacted_name(last, size)}{_PACKED_ROWS}"
            folders.append(
                compacted_path if size > 1 else self._folder.commit_path(last)
            )
            last -= size
        return folders

    def _load(self, folders: list[str], version: int) -> DataFrame:
        reader = self.spark.read.format(self._format).schema(
            StructType.fromJson(self._note(version)["schema"])
        )
        return reader.options(recursiveFileLookup=True, **_FORMAT_OPTIONS).load(folders)

    def _commits(self, first: int, last: int) -> DataFrame:
        if not self._merge:
            return self._load(self._folders(first, last), last)
        schema = StructType.fromJson(self._note(last)["schema"]).add(COMMIT, "integer")
        reader = (
            self.spark.read.format(self._format)
            .schema(schema)
            .options(basePath=self.path, **_FORMAT_OPTIONS)
        )
        return reader.load(
            [self._folder.commit_path(version) for version in range(first, last + 1)]
        )


def _compacted_name(last: int, size: int) -> str:
    """Return a compacted folder's name. The leading underscore hides it from streams reading the table."""
    return f"_commits-{last - size + 1:09d}-{last:09d}"


def _is_applied(note: dict, request: Request) -> bool:
    last_applied = note["requests"].get(request.name)
    return last_applied is not None and last_applied["sequence"] >= request.sequence
