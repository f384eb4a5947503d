"""Crash-safe file replacement for partitioned tables, without data loss or duplicates.

New files are written to a hidden staging directory. A manifest then records the old and new files,
the new files are moved into place, and the old ones are removed. While a manifest exists, the old
files remain authoritative until all the new files are in place.

Only files written by the current run are deleted. Older files are archived in the table's hidden
``_retired`` directory, which the library never cleans up.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrameWriter, SparkSession

from tickloom import files


@dataclass(frozen=True)
class FileSwapLog:
    """Write-ahead log of file swaps for the table at ``location``. Paths are ``partition/file``."""

    spark: SparkSession
    location: str

    def swap(
        self, writer: DataFrameWriter, old_files: Iterable[str] | None = None
    ) -> None:
        """Replace ``old_files`` with the output of ``writer``.

        By default, replaces all existing files in the partitions being written.
        """
        swap_id = uuid.uuid4().hex
        staging_dir = f"{self.location}/_{files.RUN_MARK}-{swap_id}"
        files.with_run_marker(writer).parquet(staging_dir)
        partitions = files.list_names(self.spark, staging_dir)
        new_files = self._files_in(staging_dir, partitions)
        old_files = (
            self._files_in(self.location, partitions)
            if old_files is None
            else list(old_files)
        )

        manifest_path = f"{self.location}/_swaps/{files.RUN_MARK}-{swap_id}"
        files.write_text(
            self.spark,
            f"{staging_dir}/_note",
            json.dumps({"old": old_files, "new": new_files}),
        )
        files.rename(self.spark, f"{staging_dir}/_note", manifest_path)
        for file in new_files:
            files.rename(self.spark, f"{staging_dir}/{file}", f"{self.location}/{file}")
        self._retire(old_files)
        files.remove_if_own(self.spark, manifest_path)
        files.remove_if_own(self.spark, staging_dir)

    def surplus(self) -> list[str]:
        """Return the files left by incomplete swaps whose rows are duplicated in other files."""
        redundant_files = []
        for manifest_path in self._notes():
            manifest = json.loads(
                files.read_text(self.spark, f"{self.location}/{manifest_path}")
            )
            in_place = (
                files.exists(self.spark, f"{self.location}/{file}")
                for file in manifest["new"]
            )
            redundant_files += manifest["old"] if all(in_place) else manifest["new"]
        return redundant_files

    def recover(self) -> None:
        """Complete or roll back interrupted swaps. Only the table's writer may call this."""
        self._retire([*self.surplus(), *self._notes()])

    def _notes(self) -> list[str]:
        return self._files_in(self.location, ["_swaps"])

    def _files_in(self, root: str, subdirs: Iterable[str]) -> list[str]:
        listings = (
            (subdir, files.list_names(self.spark, f"{root}/{subdir}"))
            for subdir in subdirs
        )
        return [f"{subdir}/{name}" for subdir, names in listings for name in names]

    def _retire(self, relative_paths: Iterable[str]) -> None:
        for relative_path in relative_paths:
            path = f"{self.location}/{relative_path}"
            if not files.remove_if_own(self.spark, path) and files.exists(
                self.spark, path
            ):
                files.rename(
                    self.spark, path, f"{self.location}/_retired/{relative_path}"
                )
