"""Versioned storage for a job's outputs."""

import posixpath
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from segmentkit.session import map_concurrently
from segmentkit.sources.filesystem import FileSystem

MODEL = "model"
FINISHED_MARKER = "_FINISHED"
_DETAILS_FILE = "_details.json"
_VERSION_NAME = re.compile(r"v(\d+)(?:\.json)?")


class Saveable(Protocol):
    """A fitted model that can be saved."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model's files to a new directory."""


class Store:
    """Named outputs under one directory, versioned as `<name>/v000001`, `<name>/v000002` and so on.

    Each write adds a version, and readers get the latest committed one. A failed run therefore
    leaves the previous output readable, a job can rewrite the table it is reading, and nothing is
    ever deleted. Only one job may write to a store at a time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.files = FileSystem(spark, root)
        self._last_written: dict[str, int] = {}

    def folder(self, *parts: str) -> str:
        """Build a path under the store's root."""
        return posixpath.join(self.root, *parts)

    def _versions(self, name: str) -> list[re.Match]:
        matches = map(_VERSION_NAME.fullmatch, self.files.names_in(self.folder(name)))
        return sorted(filter(None, matches), key=lambda version: int(version[1]))

    def _next_path(self, name: str) -> str:
        if name not in self._last_written:
            self._last_written[name] = max(
                (int(version[1]) for version in self._versions(name)), default=0
            )
        self._last_written[name] += 1
        return self.folder(name, f"v{self._last_written[name]:06d}")

    def find(self, name: str) -> str | None:
        """Return the path of the latest committed version, or None if there is none."""
        for version in reversed(self._versions(name)):
            if self.files.exists(self.folder(name, version[0], FINISHED_MARKER)):
                return self.folder(name, version[0])
        return None

    def path(self, name: str) -> str:
        """Return the path of the latest committed version, or raise `FileNotFoundError`."""
        version_dir = self.find(name)
        if version_dir is None:
            raise FileNotFoundError(f"No finished '{name}' in {self.root}")
        return version_dir

    def details(self, name: str) -> dict:
        """Return the latest committed version's metadata, or an empty dict if there is none."""
        version_dir = self.find(name)
        path = version_dir and posixpath.join(version_dir, _DETAILS_FILE)
        return self.files.read_json(path) if path and self.files.exists(path) else {}

    @contextmanager
    def new_version(self, name: str, metadata: dict | None = None) -> Iterator[str]:
        """Yield the path for a new version, and commit it only if the block exits without an error."""
        path = self._next_path(name)
        yield path
        if metadata:
            self.files.write_json(posixpath.join(path, _DETAILS_FILE), metadata)
        self.files.touch(posixpath.join(path, FINISHED_MARKER))

    def write(
        self, name: str, df: DataFrame, metadata: dict | None = None
    ) -> DataFrame:
        """Write a table as Parquet and return a DataFrame backed by the new files."""
        with self.new_version(name, metadata) as path:
            (df.coalesce(1) if df.isLocal() else df).write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several tables concurrently."""
        written_dfs = map_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )
        return dict(zip(tables, written_dfs))

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.spark.read.parquet(self.path(name))

    def require_no_model(self) -> None:
        """Raise if a model exists. Jobs that must not replace one call this before training."""
        if model_dir := self.find(MODEL):
            raise FileExistsError(f"A model already exists at {model_dir}")

    def save_model(self, model: Saveable, replace: bool = False) -> None:
        """Save the job's model. Raise if one already exists, unless `replace` is set."""
        if not replace:
            self.require_no_model()
        with self.new_version(MODEL) as model_dir:
            model.save(self.spark, model_dir)

    def model_folder(self) -> str:
        """Return the directory of the current model."""
        return self.path(MODEL)

    def save_state(self, name: str, state: dict) -> None:
        """Save the progress of a long-running job as a small JSON document."""
        self.files.write_json(self._next_path(name) + ".json", state)

    def saved_states(self, name: str) -> Iterator[dict]:
        """Yield the states written by `save_state`, newest first."""
        for version in reversed(self._versions(name)):
            yield self.files.read_json(self.folder(name, version[0]))
