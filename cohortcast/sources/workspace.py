"""Versioned storage for a job's outputs: tables, models, text files and reports."""

import json
import logging
import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortcast.operators.profiling import require_row_count
from cohortcast.runtime import collect_model, hadoop_path, new_shared_path

log = logging.getLogger("cohortcast")

_COMMIT_MARKER = "_FINISHED"
_METADATA_FILE = "_notes.json"
_VERSION_DIR_PATTERN = re.compile(r"/(v(\d+)-[0-9a-f]+)(?=[,}])")
_MAX_REPORT_ROWS = 20_000


class Workspace:
    """Versioned outputs under one root directory, each stored at ``<name>/v<number>-<tag>/``.

    Nothing is overwritten. Each write creates a new version, which is committed once its marker file
    exists, and readers use the latest committed version. A failure at any point therefore leaves either
    the old or the new output intact, even on object stores without atomic rename.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else new_shared_path(spark, "output")
        )
        self._seen_finished: set[str] = set()

    def versions(self, name: str) -> dict[int, str]:
        """Return an output's committed versions mapped to their directories, oldest first."""
        file_system, parent = hadoop_path(self.spark, f"{self.folder}/{name}")
        if not file_system.exists(parent):
            return {}
        # List once and fetch the result in one JVM call. Commit markers are cached once found.
        apache, committed = self.spark._jvm.org.apache, {}
        children = apache.hadoop.fs.FileUtil.stat2Paths(file_system.listStatus(parent))
        for child, version in _VERSION_DIR_PATTERN.findall(
            apache.commons.lang3.ArrayUtils.toString(children)
        ):
            folder = f"{self.folder}/{name}/{child}"
            if folder in self._seen_finished or file_system.exists(
                parent.suffix(f"/{child}/{_COMMIT_MARKER}")
            ):
                self._seen_finished.add(folder)
                committed[int(version)] = folder
        return dict(sorted(committed.items()))

    def has(self, name: str) -> bool:
        return bool(self.versions(name))

    def location(self, name: str, version: int | None = None) -> str:
        """Return the directory of a committed version of an output, by default the latest."""
        versions = self.versions(name)
        if not versions:
            raise FileNotFoundError(f"{self.folder} holds no finished {name}")
        return versions[max(versions) if version is None else version]

    def publish(
        self,
        name: str,
        write_fn: Callable[[str], None] | None,
        metadata: object = None,
        version: int | None = None,
    ) -> str:
        """Call ``write_fn`` with a new version directory, save ``metadata`` as JSON and commit the version."""
        if version is None:
            version = max(self.versions(name), default=0) + 1
        folder = f"{self.folder}/{name}/v{version:05d}-{uuid.uuid4().hex[:16]}"
        file_system, version_path = hadoop_path(self.spark, folder)
        try:
            if write_fn:
                write_fn(folder)
            stream = file_system.create(
                version_path.suffix(f"/{_METADATA_FILE}"), False
            )
            stream.write(json.dumps(metadata).encode())
            stream.close()
        except BaseException:
            file_system.delete(version_path, True)
            raise
        file_system.create(version_path.suffix(f"/{_COMMIT_MARKER}"), False).close()
        return folder

    def notes(self, name: str, version: int | None = None):
        """Return the metadata published with a version, by default the latest."""
        file_system, path = hadoop_path(
            self.spark, f"{self.location(name, version)}/{_METADATA_FILE}"
        )
        stream = file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write(
        self,
        name: str,
        df: DataFrame,
        expected_rows: int | None = None,
        partition_by: str | None = None,
        version: int | None = None,
        **metadata,
    ) -> DataFrame:
        """Write a table and read it back. Nothing is published if the ``expected_rows`` check fails."""

        def save(folder: str) -> None:
            df.write.parquet(folder, partitionBy=partition_by)
            if expected_rows is not None:
                require_row_count(
                    self.spark.read.schema(df.schema).parquet(folder),
                    expected_rows,
                    name,
                )

        folder = self.publish(
            name, save, {"schema": df.schema.jsonValue(), **metadata}, version
        )
        return self.spark.read.schema(df.schema).parquet(folder)

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a table."""
        return self._reader(name).parquet(self.location(name))

    def read_appended(self, name: str, since: int = 0) -> DataFrame:
        """Read an append-only table with one version per load, combining all versions from ``since`` onward."""
        folders = [
            folder
            for version, folder in self.versions(name).items()
            if version >= since
        ]
        return self._reader(name).parquet(*folders)

    def ensure(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Read a table, building and writing it first if it has no committed version."""
        return self.read(name) if self.has(name) else self.write(name, build_fn())

    def report(self, name: str, metrics: DataFrame | dict | list) -> None:
        """Log a short report and save it under ``reports/``."""
        if isinstance(metrics, DataFrame):
            metrics = collect_model(
                metrics, _MAX_REPORT_ROWS, f"rows in the report {name}"
            ).to_pylist()
        log.info("%s: %s", name, json.dumps(metrics))
        self.publish(f"reports/{name}", None, metrics)

    def read_report(self, name: str):
        return self.notes(f"reports/{name}")

    def _reader(self, name: str):
        return self.spark.read.schema(StructType.fromJson(self.notes(name)["schema"]))
