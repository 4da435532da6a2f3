"""Tables stored as plain Parquet or JSON directories that stay readable when a write fails.

Spark's overwrite mode deletes existing data before writing, and cannot overwrite a table that the
same job is reading. Writes therefore go to a hidden staging directory and are committed by moving
the finished files into place. Any Spark reader of the table directory sees exactly the current rows.

Nothing is deleted. Replaced files move to ``_replaced`` and failed writes stay in ``_drafts``; no
job reads either, so a storage lifecycle rule may expire them. A table supports one writer at a time.
"""

import json
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import input_file_name
from pyspark.sql.types import StructType

from marklake.operators.keyed import BatchKeys
from marklake.sources.filesystem import FileSystem, escape_glob
from marklake.sources.places import RowPositionBitmap, with_row_positions

_BATCH_TAG_PATTERN = re.compile(r"\w[\w.-]*")
_SCHEMA_FILE = "_schema.json"
_REPLACES_FILE = "_replaces.json"


class MissingTableError(LookupError):
    """Raised when reading a table that has never been written."""


@dataclass(frozen=True)
class Table:
    """A file-based table at ``path``. Partition column values must not be null.

    An optional ``tag`` makes a write idempotent: it is skipped if that batch is already committed.
    New rows are shuffled by the partition columns, unless ``clustered`` indicates that each task
    already writes to only a few partitions.
    """

    spark: SparkSession
    path: str
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    file_format: str = "parquet"
    compression: str | None = None

    def exists(self) -> bool:
        """Return whether any write has been committed, even an empty one."""
        self._move_in()
        return self._files.exists(f"{self.path}/{_SCHEMA_FILE}")

    def has_batch(self, tag: str | None) -> bool:
        """Return whether a write with this tag has been committed."""
        if tag and not _BATCH_TAG_PATTERN.fullmatch(tag):
            raise ValueError(
                f"a tag consists of letters, digits, '.', '_' and '-', unlike {tag!r}"
            )
        return (
            self.exists()
            and bool(tag)
            and self._files.exists(f"{self.path}/_batches/{tag}")
        )

    def read(self, files: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table or a subset of its ``inputFiles``.

        Consume the result before a later write replaces the underlying files.
        """
        schema = self._schema()
        paths = [self.path] if files is None else map(unquote, files)
        reader = self.spark.read.format(self.file_format).schema(schema)
        df = reader.option("basePath", self.path).load(list(map(escape_glob, paths)))
        if self.partition_by:
            # Partition paths do not distinguish empty strings from nulls.
            df = df.fillna("", subset=list(self.partition_by))
        return df.to(schema)

    def append(
        self, df: DataFrame, tag: str | None = None, clustered: bool = False
    ) -> None:
        """Append ``df``, which must match the table schema."""
        if not self.has_batch(tag):
            self._write(self._clustered(self._conforming(df), clustered), [], tag)

    def replace(
        self, df: DataFrame, tag: str | None = None, clustered: bool = False
    ) -> None:
        """Overwrite the table's data and schema."""
        if not self.has_batch(tag):
            existing_paths = self._files.glob(
                self.path, f"{{part-*,*=*,{_SCHEMA_FILE}}}"
            )
            self._write(self._clustered(df, clustered), existing_paths, tag)

    def upsert(
        self,
        keys: BatchKeys,
        df: DataFrame,
        tag: str | None = None,
        clustered: bool = False,
    ) -> None:
        """Replace the rows matching ``keys`` with ``df``, rewriting only the affected files."""
        if not self.exists() or self.has_batch(tag):
            return self.append(df, tag, clustered)
        files, unmatched_df = self._files_with(keys)
        merged_df = unmatched_df.union(self._clustered(self._conforming(df), clustered))
        self._write(merged_df, list(map(unquote, files)), tag)

    @cached_property
    def _files(self) -> FileSystem:
        return FileSystem(self.spark, self.path)

    def _schema(self) -> StructType:
        if not self.exists():
            raise MissingTableError(f"table {self.path} has never been written")
        return StructType.fromJson(
            json.loads(self._files.read_text(f"{self.path}/{_SCHEMA_FILE}"))
        )

    def _files_with(self, keys: BatchKeys) -> tuple[list[str], DataFrame]:
        """Return the files containing any of ``keys``, and the unmatched rows in those files."""
        if keys.are_few or self.file_format != "parquet":
            candidates_df = keys.narrow(self.read()).withColumn(
                "_file", input_file_name()
            )
            files = [
                row[0]
                for row in keys.within(candidates_df)
                .select("_file")
                .distinct()
                .collect()
            ]
            return files, keys.outside(self.read(files))
        # Use a bitmap, since joining on this many keys would shuffle the unmatched rows in full.
        bitmap = RowPositionBitmap(keys.within(with_row_positions(self.read())))
        return bitmap.files, bitmap.outside(self.read(bitmap.files))

    def _conforming(self, df: DataFrame) -> DataFrame:
        if not self.exists():
            return df
        expected_types = {
            field.name: field.dataType.simpleString() for field in self._schema()
        }
        if dict(df.dtypes) != expected_types:
            raise ValueError(
                f"table {self.path} has the columns {expected_types}, not {dict(df.dtypes)}"
            )
        return df.select(*expected_types)

    def _clustered(self, df: DataFrame, is_clustered: bool = False) -> DataFrame:
        if is_clustered or not self.partition_by:
            return df
        # Unlike a repartition, a rebalance splits a skewed partition across many tasks.
        return df.hint("rebalance", *self.partition_by)

    def _write(self, df: DataFrame, replaced_paths: list[str], tag: str | None) -> None:
        write_id = uuid.uuid4().hex
        staging_dir = f"{self.path}/_drafts/{write_id}"
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        writer = df.write.format(self.file_format).option("ignoreNullFields", False)
        if self.compression:
            writer = writer.option("compression", self.compression)
        writer.partitionBy(*self.partition_by).save(staging_dir)
        self._files.create_text(
            f"{staging_dir}/{_SCHEMA_FILE}", df.schema.toNullable().json()
        )
        self._files.create_text(
            f"{staging_dir}/{_REPLACES_FILE}", json.dumps(replaced_paths)
        )
        self._files.move(staging_dir, f"{self.path}/_ready/{tag or write_id}")
        self._move_in()

    def _move_in(self) -> None:
        """Commit fully staged writes. An interrupted commit is completed on the next access."""
        fs, path = self._files, self.path
        for batch_name in fs.children(f"{path}/_ready", "*"):
            ready_dir = f"{path}/_ready/{batch_name}"
            for i, old_path in enumerate(
                json.loads(fs.read_text(f"{ready_dir}/{_REPLACES_FILE}"))
            ):
                fs.move_once(old_path, f"{path}/_replaced/{batch_name}/{i}")
            fs.move_data(ready_dir, path)
            fs.move_once(f"{ready_dir}/{_SCHEMA_FILE}", f"{path}/{_SCHEMA_FILE}")
            fs.move_once(ready_dir, f"{path}/_batches/{batch_name}")
