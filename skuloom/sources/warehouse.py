"""Versioned table storage for job outputs."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skuloom.runtime import new_scratch_path
from skuloom.sources.buckets import BucketSpec
from skuloom.sources.filesystem import glob, read_text, write_text

_PUBLISH_MARKER = "_PUBLISHED"
_METADATA_FILE = "_facts.json"
_CODECS = {"parquet": "zstd", "text": "gzip"}


class Version(NamedTuple):
    """A published snapshot of a table."""

    number: int
    run_id: str
    path: str

    @property
    def token(self) -> str:
        """An ID that is unique within the table, even if an abandoned staged version has the same number."""
        return f"{self.number}.{self.path.rpartition('-')[2]}"


class StagedVersion(NamedTuple):
    """A version that has been written and validated but is not yet visible to readers."""

    rows: DataFrame
    version: Version
    facts: dict

    def publish(self, **extra_metadata) -> DataFrame:
        """Write any metadata as JSON, publish this as the table's current version and return its DataFrame."""
        if metadata := self.facts | extra_metadata:
            write_text(
                self.rows.sparkSession,
                f"{self.version.path}/{_METADATA_FILE}",
                json.dumps(metadata),
            )
        write_text(self.rows.sparkSession, f"{self.version.path}/{_PUBLISH_MARKER}")
        return self.rows


class Warehouse:
    """Versioned tables under one root directory, updated using the write-audit-publish pattern.

    Each version is written to its own directory and becomes visible only once its marker file exists.
    Readers therefore never see a partially written or invalid table, an interrupted job leaves the previous
    version in place, and a job may read the table it replaces. Nothing is overwritten or deleted.

    Versions record the ``run_id`` of the job that wrote them, so a job restarted with the same
    ID can detect its completed stages. Concurrent writes to the same table are not supported.
    """

    def __init__(self, spark: SparkSession, root: str, run_id: str | None = None):
        if run_id is not None and not re.fullmatch(r"[A-Za-z0-9_.-]+", run_id):
            raise ValueError(
                f"A run id may hold only letters, digits, '_', '.' and '-': {run_id!r}"
            )
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.run_id = run_id or uuid.uuid4().hex[:12]

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def for_run(self, run_id: str) -> Warehouse:
        """Return a warehouse with the same root that writes under the given run ID."""
        return Warehouse(self.spark, self.root, run_id)

    def publish(self, name: str, df: DataFrame, *args, **options) -> DataFrame:
        """Publish ``df`` as a table's next version and return the written data. See ``draft`` for options."""
        return self.draft(name, df, *args, **options).publish()

    def draft(
        self,
        name: str,
        df: DataFrame,
        check: Callable[[DataFrame], None] | None = None,
        file_format: str = "parquet",
        number: int | None = None,
        partition_by: Sequence[str] = (),
        buckets: BucketSpec | None = None,
        options: Mapping[str, str] | None = None,
    ) -> StagedVersion:
        """Stage ``df`` as a table's next version without publishing it.

        ``check`` validates the written files, so ``df`` is computed only once; if it raises, the
        table is unchanged. ``number`` overrides the auto-incremented version number.
        The output is bucketed if ``buckets`` is set; otherwise ``partition_by`` and the writer ``options`` apply.
        """
        version = self._next_version(name, number)
        schema = df.schema.toNullable()
        # Store the schema, since an empty partitioned or bucketed table has no files to infer it from.
        metadata = (
            {"schema": schema.jsonValue(), "buckets": buckets}
            if partition_by or buckets
            else {}
        )
        if buckets:
            buckets.write(df, version.path)
        else:
            codec = (
                {"compression": _CODECS[file_format]} if file_format in _CODECS else {}
            )
            df.write.partitionBy(*partition_by).save(
                version.path, file_format, **{**codec, **(options or {})}
            )
        staged_df = self._rows(version, file_format, schema, buckets)
        if check:
            check(staged_df)
        return StagedVersion(staged_df, version, metadata)

    def publish_marker(self, name: str) -> None:
        """Publish a version with no data files. Readers use its run ID to locate the data."""
        write_text(self.spark, f"{self._next_version(name).path}/{_PUBLISH_MARKER}")

    def _next_version(self, name: str, number: int | None = None) -> Version:
        if number is None:
            number = (
                max((version.number for version in self.versions(name)), default=0) + 1
            )
        return Version(
            number,
            self.run_id,
            f"{self.root}/{name}/{number:010d}-{self.run_id}-{uuid.uuid4().hex[:8]}",
        )

    def _rows(
        self,
        version: Version,
        file_format: str,
        schema: StructType | None,
        buckets: BucketSpec | None,
    ) -> DataFrame:
        if buckets:
            return buckets.read(self.spark, version.path, schema)
        return self.spark.read.load(version.path, file_format, schema)

    def versions(self, name: str, *numbers: int) -> list[Version]:
        """List a table's published versions, oldest first, optionally filtered to ``numbers``."""
        prefix = (
            "{" + ",".join(f"{number:010d}" for number in numbers) + "}-"
            if numbers
            else ""
        )
        published_versions = []
        for marker_path in glob(
            self.spark, f"{self.root}/{name}/{prefix}*/{_PUBLISH_MARKER}"
        ):
            path = marker_path.removesuffix(f"/{_PUBLISH_MARKER}")
            version_number, run_id = re.search(r"/(\d+)-([^/]+)-\w+$", path).groups()
            published_versions.append(Version(int(version_number), run_id, path))
        return published_versions

    def latest(self, name: str, run_id: str | None = None) -> Version:
        """Return a table's latest published version, optionally restricted to ``run_id``."""
        matching_versions = [
            version
            for version in self.versions(name)
            if run_id in (None, version.run_id)
        ]
        if not matching_versions:
            raise FileNotFoundError(
                f"No table {name!r} has been published in {self.root}."
            )
        return matching_versions[-1]

    def read(
        self, name: str, run_id: str | None = None, file_format: str = "parquet"
    ) -> DataFrame:
        """Read the table version returned by ``latest``."""
        return self.load(self.latest(name, run_id), file_format)

    def load(self, version: Version, file_format: str = "parquet") -> DataFrame:
        """Load a version using its stored schema and bucket spec, if any."""
        schema, buckets = map(self.facts(version).get, ("schema", "buckets"))
        return self._rows(
            version,
            file_format,
            schema and StructType.fromJson(schema),
            buckets and BucketSpec(*buckets),
        )

    def facts(self, version: Version) -> dict:
        """Return the metadata recorded when a version was published."""
        return json.loads(
            read_text(self.spark, f"{version.path}/{_METADATA_FILE}") or "{}"
        )

    def has_published(self, name: str) -> bool:
        """Return whether this run has already published the table."""
        return any(version.run_id == self.run_id for version in self.versions(name))
