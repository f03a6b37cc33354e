"""Schemas and views in the Spark catalog, with their data stored under one root location."""

from __future__ import annotations

import hashlib
import json
import logging
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from martwright.functions.names import quoted, sql_text
from martwright.session import new_scratch_path
from martwright.sources import ddl, files
from martwright.sources.tables import Table

logger = logging.getLogger(__name__)

type Target = Warehouse | str | None


def open_warehouse(spark: SparkSession, target: Target = None) -> Warehouse:
    """Return the target warehouse, or create one in the shared scratch directory if no target is given."""
    if isinstance(target, Warehouse):
        return target
    if target is None:
        return Warehouse(spark, new_scratch_path(spark, "warehouse"), reopenable=False)
    return Warehouse(spark, str(target))


class Warehouse:
    """A collection of schemas, named ``<warehouse>_<schema>`` in the catalog.

    Tables are registered in the session catalog, which on a cluster is a metastore. An in-memory
    catalog is lost when the session ends, so in that case each table's current DDL is also saved
    under ``<location>/_definitions``, and the next session replays it to restore the tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        name: str | None = None,
        reopenable: bool = True,
    ):
        self.spark = spark
        self.location = files.qualify_path(spark, location)
        self.name = (
            name
            or "warehouse_" + hashlib.sha256(self.location.encode()).hexdigest()[:10]
        )
        self._lock = threading.Lock()
        self._schemas: dict[str, Schema] = {}
        is_in_memory = spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
        self._definitions = (
            f"{self.location}/_definitions/{self.name}"
            if reopenable and is_in_memory
            else None
        )
        if self._definitions:
            self._reopen()

    def schema(self, name: str) -> Schema:
        """Return the named schema, creating it if it does not exist."""
        with self._lock:
            if name not in self._schemas:
                ddl_dir = self._definitions and f"{self._definitions}/{name}"
                self._schemas[name] = Schema(
                    self, f"{self.name}_{name}", f"{self.location}/{name}", ddl_dir
                )
            return self._schemas[name]

    def table(self, schema: str, name: str) -> Table:
        return self.schema(schema).table(name)

    @contextmanager
    def temporary_schema(self, purpose: str) -> Iterator[Schema]:
        """Yield an isolated schema, then drop it and delete its files on exit, even if the block raises."""
        temp_dir = files.ManagedFolder(self.spark, f"{self.location}/{purpose}")
        schema = Schema(self, f"{self.name}_{purpose}_{temp_dir.name}", temp_dir.path)
        try:
            yield schema
        finally:
            self.spark.sql(f"DROP DATABASE {quoted(schema.name)} CASCADE")
            temp_dir.remove()

    def _reopen(self) -> None:
        saved_warehouses = files.list_names(self.spark, f"{self.location}/_definitions")
        if saved_warehouses and self.name not in saved_warehouses:
            raise ValueError(
                f"{self.location} holds the warehouse {saved_warehouses[0]!r}; open it under that name."
            )
        saved_schemas = files.list_names(self.spark, self._definitions)
        unregistered = [
            name
            for name in saved_schemas
            if not self.spark.catalog.databaseExists(f"{self.name}_{name}")
        ]
        pending = [
            statements
            for name in unregistered
            for statements in self.schema(name).remembered()
        ]
        # Views can depend on other views, so retry failed DDL until a pass makes no progress.
        while len(
            failed := [
                statements for statements in pending if not self._registered(statements)
            ]
        ) < len(pending):
            pending = failed
        for statements in failed:
            logger.warning(
                "Not restored, because its input is gone: %s", statements[-1]
            )

    def _registered(self, statements: list[str]) -> bool:
        try:
            for statement in statements:
                self.spark.sql(statement)
        except AnalysisException:
            return False
        return True


class Schema:
    """A database in the catalog. If ``ddl_dir`` is set, the DDL of its tables and views is saved there."""

    def __init__(
        self, warehouse: Warehouse, name: str, location: str, ddl_dir: str | None = None
    ):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.name = name.lower()
        self.location = location
        self._definitions = ddl_dir
        self._locks: dict[str, threading.RLock] = {}
        self._read_before: set[str] = set()
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(name)} LOCATION {sql_text(location)}"
        )

    def sql_name(self, name: str) -> str:
        """Return the quoted, schema-qualified SQL identifier of a table or view."""
        return f"{quoted(self.name)}.{quoted(name)}"

    def table(self, name: str) -> Table:
        return Table(self, name)

    def lock_for(self, name: str) -> threading.RLock:
        """Return the lock that guards a multi-statement table change from this job's other threads."""
        return self._locks.setdefault(name, threading.RLock())

    def names(self, pattern: str = "*") -> list[str]:
        """List the tables and views matching a ``SHOW TABLES`` pattern, excluding internal storage tables."""
        tables = self.spark.sql(
            f"SHOW TABLES IN {quoted(self.name)} LIKE {sql_text(pattern)}"
        ).collect()
        return sorted(
            row.tableName
            for row in tables
            if not row.isTemporary and ddl.STORAGE_TABLE_MARKER not in row.tableName
        )

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def read_afresh(self, name: str) -> DataFrame:
        """Read a catalog entry directly. The first read invalidates anything cached for it before this job."""
        if name not in self._read_before:
            self.spark.catalog.refreshTable(self.sql_name(name))
            self._read_before.add(name)
        return self.spark.table(self.sql_name(name))

    def create_view(self, name: str, query: str, description: str = "") -> DataFrame:
        """Create a view, which is re-evaluated on every read, and return it as a DataFrame."""
        self.spark.sql(
            statement := ddl.create_view(self.sql_name(name), query, description)
        )
        self.remember(name, lambda: [statement])
        return self.spark.table(self.sql_name(name))

    def remember(self, name: str, get_ddl: Callable[[], list[str]]) -> None:
        """Save the current DDL statements of a table or view. The list is empty if it has been dropped."""
        if self._definitions:
            version = len(self._versions(name))
            files.create_text_file_atomically(
                self.spark,
                f"{self._definitions}/{name}/{version:09d}.json",
                json.dumps(get_ddl()),
            )

    def remembered(self) -> list[list[str]]:
        """Return the latest saved DDL statements for each table and view."""
        latest_paths = [
            path
            for name in files.list_names(self.spark, self._definitions)
            for path in self._versions(name)[-1:]
        ]
        return [json.loads(files.read_text(self.spark, path)) for path in latest_paths]

    def _versions(self, name: str) -> list[str]:
        table_dir = f"{self._definitions}/{name}"
        return [
            f"{table_dir}/{file}"
            for file in files.list_names(self.spark, table_dir)
            if file.endswith(".json")
        ]
