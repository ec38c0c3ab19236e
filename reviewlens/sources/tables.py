"""Output tables with atomic writes, safe against job failures and retries.

Plain files have no transactions: an overwrite deletes the old rows before the new ones exist,
and a retried append creates duplicates. Each write therefore goes to its own directory, a *part*,
which is committed once Spark writes its ``_SUCCESS`` marker. Nothing is renamed or deleted, which
keeps this safe on object stores. A table must have one writer at a time.
"""

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reviewlens import files
from reviewlens.sources.formats import PARQUET, FileFormat

_SUCCESS_MARKER_PATTERN = re.compile(
    r"(?P<path>.*/(?P<number>\d+)-(?P<mode>\w+)-(?P<tag>\w+)-\w+)/_SUCCESS"
)
DEFAULT_TAG = "run"
BUCKET_COLUMN = "bucket"


@dataclass(frozen=True)
class Part:
    """A committed write. Its tag identifies the unit of work so that a rerun can skip it."""

    path: str
    number: int
    mode: str
    tag: str


@dataclass(frozen=True)
class Table:
    """A directory of parts. The current snapshot is the last replacement plus all later appends.

    A part may also replace individual buckets, each stored as a subdirectory. ``on_write`` is
    called after every write.
    """

    spark: SparkSession
    path: str
    schema: StructType | None = None
    file_format: FileFormat = PARQUET
    on_write: Callable[[], None] | None = None

    def parts(self) -> list[Part]:
        """Return the parts in the current snapshot, oldest first."""
        committed_parts = self._finished()
        start = max(
            (i for i, part in enumerate(committed_parts) if part.mode == "replace"),
            default=0,
        )
        return committed_parts[start:]

    def folders(self) -> list[str]:
        """Return the data directories in the current snapshot."""
        parts = self.parts()
        unbucketed_paths = [part.path for part in parts if part.mode != BUCKET_COLUMN]
        return unbucketed_paths + list(self._bucket_folders(parts).values())

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self.parts())

    def tagged(self, tag: str) -> list[Part]:
        """Return the committed parts with this tag, including superseded ones."""
        return [part for part in self._finished() if part.tag == tag]

    def has(self, tag: str) -> bool:
        """Return whether a write with this tag has been committed."""
        return bool(self.tagged(tag))

    def read(self, parts: Sequence[Part] | None = None) -> DataFrame:
        """Read the current snapshot or the given parts. Later writes do not change the result."""
        paths = self.folders() if parts is None else [part.path for part in parts]
        if not paths and self.schema is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return self.file_format.read(self.spark, self.schema, *paths)

    def read_buckets(self, buckets: Sequence[int]) -> DataFrame:
        """Read the given buckets from the current snapshot."""
        bucket_paths = self._bucket_folders(self.parts())
        paths = (bucket_paths[bucket] for bucket in buckets if bucket in bucket_paths)
        return self.file_format.read(self.spark, self.schema, *paths)

    def append(self, df: DataFrame, tag: str = DEFAULT_TAG) -> DataFrame:
        """Append rows atomically and return them as written."""
        return self._write(df, "append", tag)

    def append_once(self, df: DataFrame, tag: str) -> None:
        """Append rows idempotently, skipping the write if this tag is already committed."""
        if not self.has(tag):
            self.append(df, tag)

    def replace(self, df: DataFrame, tag: str = DEFAULT_TAG) -> DataFrame:
        """Overwrite the table and return the written rows. ``df`` may derive from this table."""
        return self._write(df, "replace", tag)

    def replace_buckets(self, df: DataFrame, buckets: Sequence[int], tag: str) -> None:
        """Overwrite the given buckets by `BUCKET_COLUMN`, emptying any with no rows in ``df``."""
        path = self._new_part(BUCKET_COLUMN, tag)
        for bucket in buckets:
            files.make_dirs(self.spark, f"{path}/{BUCKET_COLUMN}={bucket}")
        df = df.to(StructType([*self.schema, df.schema[BUCKET_COLUMN]]))
        self.file_format.write(df.hint("rebalance", BUCKET_COLUMN), path, BUCKET_COLUMN)
        if self.on_write:
            self.on_write()

    def obsolete_files(self) -> list[str]:
        """List superseded or uncommitted data files, safe to delete while no job is running."""
        current_prefixes = tuple(f"{folder}/" for folder in self.folders())
        data_files = files.glob_paths(
            self.spark, f"{self.path}/*/{{part-*,{BUCKET_COLUMN}=*/part-*}}"
        )
        return [path for path in data_files if not path.startswith(current_prefixes)]

    def _bucket_folders(self, parts: Sequence[Part]) -> dict[int, str]:
        """Map each bucket to its latest directory."""
        bucketed_part_paths = {
            part.path for part in parts if part.mode == BUCKET_COLUMN
        }
        bucket_paths = (
            files.glob_paths(self.spark, f"{self.path}/*/{BUCKET_COLUMN}=*")
            if bucketed_part_paths
            else []
        )
        split_paths = (path.rpartition(f"/{BUCKET_COLUMN}=") for path in bucket_paths)
        return {
            int(bucket): part_path + sep + bucket
            for part_path, sep, bucket in split_paths
            if part_path in bucketed_part_paths
        }

    def _finished(self) -> list[Part]:
        matches = map(
            _SUCCESS_MARKER_PATTERN.fullmatch,
            files.glob_paths(self.spark, f"{self.path}/*/_SUCCESS"),
        )
        return [
            Part(m["path"], int(m["number"]), m["mode"], m["tag"]) for m in matches if m
        ]

    def _new_part(self, mode: str, tag: str) -> str:
        if not re.fullmatch(r"\w+", tag):
            raise ValueError(
                f"a tag may hold only letters, digits and underscores: {tag!r}"
            )
        part_number = max((part.number for part in self._finished()), default=0) + 1
        return f"{self.path}/{part_number:09d}-{mode}-{tag}-{uuid.uuid4().hex[:8]}"

    def _write(self, df: DataFrame, mode: str, tag: str) -> DataFrame:
        if self.schema is not None:
            df = df.select(*self.schema.names).to(self.schema)
        path = self._new_part(mode, tag)
        self.file_format.write(df, path)
        if self.on_write:
            self.on_write()
        return self.file_format.read(self.spark, df.schema, path)
