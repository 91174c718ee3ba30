"""A Parquet table range-partitioned by ``txn_id``, so that an update rewrites only the affected files."""

import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, substring_index
from pyspark.sql.types import StructType

from fraudspark.runtime import materialize, create_local_dataframe
from fraudspark.schema import ID
from fraudspark.sources import files
from fraudspark.sources.versions import VersionedFolder

ROWS_PER_FILE = 4_000_000
MANIFEST_FILE = "files.json"

_RANGE_COLUMN = "former_range"


@dataclass(frozen=True)
class RangePartitionedTable:
    """A copy-on-write table whose manifest lists files by minimum id. Each file's range ends where the next begins.

    A version stores only the files it rewrote; its manifest references unchanged files in earlier versions.
    """

    spark: SparkSession
    path: str
    rows_per_file: int = ROWS_PER_FILE

    def exists(self) -> bool:
        """Return whether a version has been published."""
        return self._listing(None) is not None

    def read(self) -> DataFrame:
        """Read the latest version. Raises if none has been published."""
        manifest = self._listing(None)
        if manifest is None:
            raise FileNotFoundError(f"No table has been published in {self.path}")
        return self._rows(
            (file_path for _, file_path in manifest["files"]), manifest["schema"]
        )

    def find(self, ids_df: DataFrame, before: int) -> DataFrame | None:
        """Look up ids in the latest version below ``before``, if any, scanning only the files that may contain them."""
        manifest = self._listing(before)
        if manifest is None:
            return None
        return self._rows(
            _find_affected_files(manifest["files"], ids_df), manifest["schema"]
        ).join(ids_df.select(ID), ID, "left_semi")

    def update(
        self,
        ids_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        initial_df: DataFrame,
        version_number: int | None = None,
    ) -> tuple[DataFrame, DataFrame]:
        """Atomically rewrite the ranges containing the given ids by applying ``transform`` to their rows.

        A table with no version starts from ``initial_df``. Streams pass their batch id as ``version_number``, so a
        retried batch starts from the same state. Returns the rewritten rows read back from storage, including any
        columns added by ``transform``, and the unchanged rows.
        """
        manifest = self._listing(version_number) or {
            "schema": initial_df.schema.toNullable().toDDL(),
            "files": [],
        }
        affected_files = _find_affected_files(manifest["files"], ids_df)
        unchanged_entries = [
            [min_id, file_path]
            for min_id, file_path in manifest["files"]
            if file_path not in affected_files
        ]
        updated_df = materialize(
            transform(
                self._rows(affected_files, manifest["schema"])
                if manifest["files"]
                else initial_df
            )
        )

        with VersionedFolder(self.spark, self.path).publishing(
            version_number
        ) as version:
            new_entries = self._write(
                updated_df.withColumn(
                    _RANGE_COLUMN, _range_partition_index(manifest["files"])
                ),
                version.path,
            )
            manifest["files"] = sorted(unchanged_entries + new_entries)
            files.create_text(
                self.spark, f"{version.path}/{MANIFEST_FILE}", json.dumps(manifest)
            )
        return (
            self._rows(
                (file_path for _, file_path in new_entries),
                updated_df.schema.toNullable().toDDL(),
            ),
            self._rows(
                (file_path for _, file_path in unchanged_entries), manifest["schema"]
            ),
        )

    def _write(self, df: DataFrame, folder: str) -> list[list]:
        """Write files that do not cross existing range boundaries, and return their minimum ids and relative paths."""
        sorted_df = df.repartitionByRange(ID).sortWithinPartitions(_RANGE_COLUMN, ID)
        sorted_df.write.partitionBy(_RANGE_COLUMN).option(
            "maxRecordsPerFile", self.rows_per_file
        ).parquet(folder)
        file_path = substring_index("_metadata.file_path", "/", -3).alias("name")
        ids_df = self.spark.read.schema(StructType([df.schema[ID]])).parquet(folder)
        return [
            [min_id, file_path]
            for file_path, min_id in ids_df.groupBy(file_path).agg(F.min(ID)).collect()
        ]

    def _listing(self, before: int | None) -> dict | None:
        version = VersionedFolder(self.spark, self.path).latest(before)
        if version is None or not files.exists(
            self.spark, f"{version.path}/{MANIFEST_FILE}"
        ):
            return None
        return json.loads(
            files.read_text(self.spark, f"{version.path}/{MANIFEST_FILE}")
        )

    def _rows(self, relative_paths: Iterable[str], schema: str) -> DataFrame:
        paths = [f"{self.path}/{file_path}" for file_path in relative_paths]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_dataframe(self.spark, [], schema)
        )


def _find_affected_files(manifest_entries: list[list], ids_df: DataFrame) -> set[str]:
    """Return the relative paths of the files whose ranges contain any of the ids."""
    if len(manifest_entries) <= 1:
        return {file_path for _, file_path in manifest_entries}
    return {
        manifest_entries[index][1]
        for (index,) in ids_df.select(_range_partition_index(manifest_entries))
        .distinct()
        .collect()
    }


def _range_partition_index(manifest_entries: list[list]) -> Column:
    boundaries = np.array([min_id for min_id, _ in manifest_entries[1:]], np.int64)

    @arrow_udf("bigint")
    def find_partition_index(ids: pa.Array) -> pa.Array:
        return pa.array(boundaries.searchsorted(ids, side="right"))

    return find_partition_index(ID) if len(boundaries) else lit(0)
