"""Folders and tables whose whole versions replace each other, committed by a marker.

Every write goes to a new folder ``data-...``. Only when it is complete is an
empty marker ``_commits/NNNNNNNN.data-...`` created; readers take the folder
with the highest number. A job that stops midway leaves no marker, so readers
see the old or the new state and never a mix. Nothing is renamed, overwritten
or deleted, whatever else lies in the folder; earlier versions and what
stopped jobs left stay until their owner deletes them.

A :class:`RangedTable` is split by ranges of a number. Its versions hold only
the ranges that they change, beside a list of where the others are.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from webkpi.sources.workspace import list_children, path_exists, read_text, write_text

_COMMITS = "_commits"


class VersionedFolder:
    """Files of any kind under ``root`` that replace earlier ones all at once."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self) -> dict[int, str]:
        """The name of each committed version's folder."""
        marks = (name.partition(".") for name in sorted(list_children(self.spark, f"{self.root}/{_COMMITS}")))
        return {int(number): folder for number, _, folder in marks if number.isdigit()}

    def current_version(self) -> int | None:
        return max(self._versions(), default=None)

    def exists(self) -> bool:
        return self.current_version() is not None

    def path(self, version: int | None = None) -> str:
        """The folder of the current version, or of an earlier one."""
        versions = self._versions()
        version = max(versions, default=None) if version is None else version
        if version not in versions:
            raise FileNotFoundError(f"no committed version {'' if version is None else version} under {self.root}")
        return f"{self.root}/{versions[version]}"

    def new_path(self) -> str:
        """A folder to fill and then to :meth:`publish`."""
        return f"{self.root}/data-{uuid.uuid4().hex}"

    def publish(self, path: str, version: int | None = None) -> int:
        """Make a filled :meth:`new_path` the current version; returns the version number.

        ``version`` lets a caller tie versions to its own progress (such as a
        streaming batch id).
        """
        if version is None:
            version = max(self._versions(), default=-1) + 1
        write_text(self.spark, f"{self.root}/{_COMMITS}/{version:08d}.{path.rpartition('/')[2]}", "")
        return version


class VersionedTable(VersionedFolder):
    """A Parquet table under ``root`` whose readers see only committed versions."""

    def read(self, version: int | None = None, schema: StructType | None = None) -> DataFrame:
        """The current version, or an earlier one; a partitioned table without rows can be read with its ``schema`` only."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path(version))

    def commit(self, df: DataFrame, version: int | None = None, partition_by: Sequence[str] = ()) -> int:
        """Write ``df`` as a new version and publish it; returns the version number."""
        return self.publish(self._write(df, partition_by), version)

    def _write(self, df: DataFrame, partition_by: Sequence[str]) -> str:
        path = self.new_path()
        df.write.partitionBy(*partition_by).parquet(path)
        if not path_exists(self.spark, f"{path}/_SUCCESS"):
            raise RuntimeError(f"{path} was not completed")
        return path


class RangedTable(VersionedTable):
    """A versioned table in which a commit replaces only the ranges of ``column`` that it has rows of.

    A range spans ``width`` values. Each version folder has a file ``_ranges``
    that names, for every range of the table, the folder that holds it. The
    file is complete before the version is committed, and has one entry per
    range, however many rows there are.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, column: str, width: int):
        super().__init__(spark, root)
        self.schema, self.column, self.width = schema, column, width

    def _range(self):
        # Rows without a value lie with those just below 0.
        return F.coalesce(F.floor(F.col(self.column) / self.width), F.lit(-1)).cast("long").alias("range")

    def ranges_of(self, rows: DataFrame) -> set[int]:
        """The ranges that ``rows`` fall into."""
        return {r.range for r in rows.select(self._range()).distinct().collect()}

    def _holders(self, version: int | None) -> dict[int, str]:
        if version is None:
            return {}
        listed = json.loads(read_text(self.spark, f"{self.path(version)}/_ranges"))
        return {int(r): holder for r, holder in listed.items()}

    def read(self, version: int | None = None, ranges: Collection[int] | None = None) -> DataFrame:
        """The current version, or an earlier one; ``ranges`` reads only those. Without a version it is empty."""
        holders = self._holders(self.current_version() if version is None else version)
        paths = [f"{self.root}/{holder}/range={r}" for r, holder in sorted(holders.items())
                 if ranges is None or r in ranges]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def commit(self, df: DataFrame, version: int | None = None) -> int:
        """Replace the ranges that ``df`` has rows of, and publish them; returns the version number."""
        holders = self._holders(self.current_version())
        rows = df.select(*self.schema.names, self._range()).hint("rebalance", "range")
        path = self._write(rows, ["range"])
        written = [n.removeprefix("range=") for n in list_children(self.spark, path) if n.startswith("range=")]
        holders |= {int(r): path.rpartition("/")[2] for r in written}
        write_text(self.spark, f"{path}/_ranges", json.dumps(holders))
        return self.publish(path, version)
