"""Document stores that back the dashboards, with one document per row."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridlume.defaults import DATABASE

_SAVE_MODES = {"replace": "overwrite", "overwrite": "overwrite", "append": "append"}


def _resolve_save_mode(mode: str) -> str:
    if mode not in _SAVE_MODES:
        raise ValueError(f"unsupported write mode {mode!r}; use 'replace' or 'append'")
    return _SAVE_MODES[mode]


class DocumentStore(Protocol):
    """A database of named collections."""

    def write(self, rows: DataFrame, collection: str, mode: str = "replace") -> None:
        """Overwrite a collection with ``rows``, or append them without upserting."""

    def read(
        self, spark: SparkSession, collection: str, schema: StructType | str
    ) -> DataFrame:
        """Read a collection. A schema is required because documents do not preserve field order or numeric widths."""


@dataclass(frozen=True)
class JsonFolderStore:
    """A document store with each collection in a folder of JSON Lines files at ``<root>/<database>/<collection>``."""

    root: str
    database: str = DATABASE

    def _path(self, collection: str) -> str:
        return f"{self.root}/{self.database}/{collection}"

    def write(self, rows: DataFrame, collection: str, mode: str = "replace") -> None:
        rows.write.json(
            self._path(collection),
            mode=_resolve_save_mode(mode),
            ignoreNullFields=False,
        )

    def read(
        self, spark: SparkSession, collection: str, schema: StructType | str
    ) -> DataFrame:
        return spark.read.json(self._path(collection), schema=schema, mode="FAILFAST")


@dataclass(frozen=True)
class ConnectorStore:
    """A document store backed by a Spark connector that accepts the ``database`` and ``collection`` options.

    The connector must be on the classpath. Set its address and credentials in the Spark session configuration.
    """

    connector: str
    database: str = DATABASE
    options: Mapping[str, str] = field(default_factory=dict)

    def _options(self, collection: str) -> dict[str, str]:
        return {**self.options, "database": self.database, "collection": collection}

    def write(self, rows: DataFrame, collection: str, mode: str = "replace") -> None:
        rows.write.save(
            format=self.connector,
            mode=_resolve_save_mode(mode),
            **self._options(collection),
        )

    def read(
        self, spark: SparkSession, collection: str, schema: StructType | str
    ) -> DataFrame:
        return spark.read.load(
            format=self.connector, schema=schema, **self._options(collection)
        )
