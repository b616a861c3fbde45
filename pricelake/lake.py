"""Access to the data lake: all datasets that the jobs store under one storage root."""

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pricelake.domain import FEEDS
from pricelake.operators.frames import union_with_label
from pricelake.operators.sizing import SMALL_SPLITS
from pricelake.schemas import CLEANED_TABLES, TABLES
from pricelake.session import configured, run_concurrently
from pricelake.sources.catalog import (
    create_namespace,
    refresh_definition,
    register_table,
)
from pricelake.sources.folders import read_json_metadata, write_note
from pricelake.sources.parquet import ParquetTable, read_table
from pricelake.sources.raw_store import RawStore
from pricelake.sources.scratch import materialize, scratch_path


@dataclass(frozen=True)
class Lake:
    """The raw store, dimensions, cleaned (silver) tables and (gold) marts under `root`."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Return an empty lake in the session's shared scratch directory, for one-off runs."""
        return cls(spark, scratch_path(spark, "lake"))

    @property
    def raw(self) -> RawStore:
        return RawStore(self.spark, f"{self.root}/documents")

    def table(self, name: str) -> ParquetTable:
        spec = TABLES[name]
        path = f"{self.root}/{spec.folder}"
        return ParquetTable(
            self.spark, path, spec.schema, spec.partitions, spec.sort_by
        )

    def read(self, name: str) -> DataFrame:
        """Read a table from its current files, picking up added and removed partitions."""
        return self.table(name).read()

    def dimensions(self, *names: str) -> list[DataFrame]:
        """Read required dimension tables, raising FileNotFoundError if any is missing.

        Cleaning without a dimension would wipe the looked-up names from days that were valid.
        """
        for name in names:
            if not self.table(name).exists():
                raise FileNotFoundError(
                    f"The lake at {self.root} has no {name}; load it first"
                )
        return [self.read(name) for name in names]

    def row_counts(self, names: Iterable[str]) -> DataFrame:
        """Return `table_name` and `row_count` for each given table, including empty ones."""
        counts = {
            name: self.read(name).selectExpr("count(*) AS row_count") for name in names
        }
        return union_with_label(counts, "table_name")

    def adopt(self, data_dir: str, *names: str) -> "Lake":
        """Import exported tables from `data_dir` into the lake's layout, and return the lake.

        Tables that already contain rows are skipped, so the import is idempotent. Passing a feed
        name imports that feed's raw documents.
        """

        def import_table(name: str) -> None:
            if name in FEEDS:
                self.raw.land(name, read_table(self.spark, data_dir, "raw_documents"))
            elif not self.table(name).exists() or self.read(name).isEmpty():
                self.table(name).copy_from(read_table(self.spark, data_dir, name))

        with configured(self.spark, SMALL_SPLITS):
            run_concurrently(self.spark, import_table, names)
        return self

    def replace_dimension(self, name: str, df: DataFrame) -> None:
        """Overwrite a dimension. `df` is materialized first, so a corrupt file changes nothing."""
        self.table(name).overwrite(materialize(df, name))

    def register(
        self, namespace: str | None = None, names: Sequence[str] = CLEANED_TABLES
    ) -> str:
        """Register tables in the catalog as NAMESPACE.NAME and return the namespace.

        A new namespace is generated by default. Registrations are persisted in the lake, and its
        jobs keep the catalog's partitions in sync.
        """
        namespace = namespace or f"lake_{uuid.uuid4().hex}"

        def create_catalog_table(name: str) -> None:
            if not self.table(name).exists():
                self.table(name).clear()
            register_table(self.table(name), f"{namespace}.{name}")

        create_namespace(self.spark, namespace, f"{self.root}/catalog/{namespace}")
        run_concurrently(self.spark, create_catalog_table, names)
        registered = self._registered() | {
            f"{namespace}.{name}": name for name in names
        }
        write_note(self.spark, f"{self.root}/catalog/registered.json", registered)
        return namespace

    def sync_catalog(self, *names: str) -> None:
        """Refresh the catalog entries of the given tables, skipping unregistered ones."""
        stale = {
            alias: name for alias, name in self._registered().items() if name in names
        }
        run_concurrently(
            self.spark,
            lambda alias: refresh_definition(self.table(stale[alias]), alias),
            stale,
        )

    def _registered(self) -> dict[str, str]:
        return (
            read_json_metadata(self.spark, f"{self.root}/catalog/registered.json") or {}
        )
