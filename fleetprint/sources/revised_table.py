"""A merge-on-read Parquet table that appends changes, so write cost scales with change size."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetprint.sources.tables import create_local_df
from fleetprint.storage import StoragePath

# Above this revision count, an append also compacts the most recent revisions.
MAX_REVISIONS = 16


class VersionedTable:
    """A versioned table at ``path`` that supports a single writer and concurrent readers.

    Each *revision* is an immutable directory. A manifest lists the table's revisions, and writing
    it commits them. Commits alternate between two manifest files, so one stays intact while the
    other is written: readers always see a consistent snapshot, and a writer can safely stop at any
    point. Unreferenced directories are left to the storage system's lifecycle policy.

    Args:
        schema: Table schema as a DDL string.
        current: Merge function. Takes rows from consecutive revisions, with a ``revision`` column,
            and returns the rows that are current as of the last of those revisions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        current: Callable[[DataFrame], DataFrame],
    ):
        self._folder = StoragePath(spark, path)
        self._empty = create_local_df(spark, [], schema)
        self._current = current

    def read(self) -> DataFrame:
        return self._resolve(self._manifest()["revisions"])

    def append(self, changes: DataFrame) -> None:
        """Commit new and updated rows, compacting if there are too many revisions.

        Compaction starts at the oldest revision with no more rows than all later ones combined.
        If there is none, the last two revisions are merged.
        """
        self._publish(changes, self._manifest()["revisions"])
        sizes = [revision["n_rows"] for revision in self._manifest()["revisions"]]
        if len(sizes) > MAX_REVISIONS:
            start_indices = (
                i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
            )
            self.compact(next(start_indices, len(sizes) - 2))

    def compact(self, start_index: int = 0) -> None:
        """Merge the revisions from ``start_index`` onward into one to reduce read cost."""
        revisions = self._manifest()["revisions"]
        self._publish(self._resolve(revisions[start_index:]), revisions[:start_index])

    def _resolve(self, revisions: list[dict]) -> DataFrame:
        if not revisions:
            return self._empty
        reader = self._folder.spark.read.schema(self._empty.schema)
        paths = [(self._folder / revision["folder"]).path for revision in revisions]
        df = reader.option("basePath", self._folder.path).parquet(*paths)
        return (self._current(df) if len(revisions) > 1 else df).select(
            *self._empty.columns
        )

    def _publish(self, df: DataFrame, base_revisions: list[dict]) -> None:
        number = self._manifest()["number"] + 1
        revision_dir = f"revision={number}/attempt=a{uuid.uuid4().hex[:8]}"
        df.select(*self._empty.columns).write.parquet(
            (self._folder / revision_dir).path
        )
        new_revision = {"folder": revision_dir}
        new_revision["n_rows"] = self._resolve([new_revision]).count()
        manifest = {"number": number, "revisions": [*base_revisions, new_revision]}
        self._manifest_file(number).write_bytes(json.dumps(manifest).encode())

    def _manifest(self) -> dict:
        """Return the latest fully written manifest."""
        contents = (self._manifest_file(number).read_bytes() for number in (0, 1))
        manifests = [
            json.loads(content) for content in contents if content.endswith(b"]}")
        ]
        return max(
            manifests, key=lambda m: m["number"], default={"number": 0, "revisions": []}
        )

    def _manifest_file(self, number: int) -> StoragePath:
        return self._folder / f"_manifest-{number % 2}.json"
