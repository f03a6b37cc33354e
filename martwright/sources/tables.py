"""Parquet tables that are updated atomically by staging a write and then repointing a view.

Parquet tables have no ``MERGE``, ``UPDATE`` or ``DELETE``, and cannot be overwritten while being
read, so each table is exposed as a view over an external storage table. A change writes to a new
folder and prepares the storage table without affecting readers, then commits by altering the view
in a single statement. If a job fails at any point, ``spark.table(name)`` returns either the old or
the new rows. Superseded files are left in place; ``maintenance.find_unreferenced_folders`` lists them.

Only one job at a time may write to a table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from martwright.functions.names import quoted, sql_text
from martwright.sources import catalog, ddl, files
from martwright.sources.ddl import (
    LOAD_ID_COLUMN,
    STORAGE_TABLE_MARKER,
    Partition,
    Properties,
)
from martwright.sources.layout import DEFAULT_LAYOUT, Layout

if TYPE_CHECKING:
    from martwright.sources.warehouse import Schema

_STAGING_SUFFIX = "__incoming"


@dataclass(frozen=True)
class StagedWrite:
    """Data that has been written but not yet committed to a table."""

    folder: files.ManagedFolder
    columns: StructType
    layout: Layout

    def read(self) -> DataFrame:
        return self.folder.spark.read.schema(self.columns).parquet(self.folder.path)

    def partition_folders(self) -> dict[str | None, str]:
        """Map each partition value to its folder."""
        if not self.layout.partition_by:
            return {None: self.folder.path}
        names = [
            name
            for name in files.list_names(self.folder.spark, self.folder.path)
            if "=" in name
        ]
        return {
            ddl.parse_partition_value(name): f"{self.folder.path}/{name}"
            for name in names
        }


class Table:
    """A handle to a named table in a schema. The table need not exist yet.

    Its properties record the current ``storage`` table, the last committed ``load`` ID and the ``retired``
    partitions to exclude. Retired partitions and the ``former`` storage table remain in the catalog until
    the next change, so that in-flight readers can finish.
    """

    def __init__(self, schema: Schema, name: str):
        self.schema = schema
        self.spark = schema.spark
        self.name = name.lower()
        self.sql_name = schema.sql_name(self.name)
        self._lock = schema.lock_for(self.name)

    def exists(self) -> bool:
        with self._lock:
            return catalog.table_exists(self.spark, self.schema.name, self.name)

    def properties(self) -> dict[str, str]:
        """Return the metadata committed with the data, such as the last applied run."""
        with self._lock:
            return (
                catalog.get_view_metadata(self.spark, self.schema.name, self.name)
                if self.exists()
                else {}
            )

    def layout(self) -> Layout:
        return _parse_layout(self.properties())

    @property
    def storage_name(self) -> str:
        """The SQL identifier of the current external storage table."""
        return self.schema.sql_name(self.properties().get("storage", self.name))

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the table, optionally restricted to the given partitions."""
        df = self.read_with_load()
        if partitions is not None:
            df = df.where(ddl.partition_filter(self.layout(), partitions))
        return df.drop(LOAD_ID_COLUMN)

    def read_with_load(self) -> DataFrame:
        """Read the table, including the load ID column required by ``partitions_of``."""
        metadata = self.properties()
        df = self.schema.read_afresh(metadata.get("storage", self.name))
        return (
            df.where(_active_partition_filter(metadata))
            if _parse_layout(metadata).takes_loads
            else df
        )

    def partitions(self) -> list[Partition]:
        """List the active partitions using only catalog metadata."""
        metadata = self.properties()
        retired = set(_parse_retired_partitions(metadata))
        return [
            part
            for part in self._listed(metadata)
            if part.load <= int(metadata["load"]) and part not in retired
        ]

    def partitions_of(self, rows: DataFrame) -> list[Partition]:
        """Return the partitions containing ``rows``, which must come from ``read_with_load``."""
        column = self.layout().partition_by
        partitions_df = rows.selectExpr(
            f"{quoted(column) if column else 'NULL'} AS value", LOAD_ID_COLUMN
        ).distinct()
        return [
            Partition(*row)
            for row in partitions_df.selectExpr(
                "CAST(value AS string)", LOAD_ID_COLUMN
            ).collect()
        ]

    def folders(
        self, partitions: Iterable[Partition] | None = None
    ) -> dict[Partition | None, str]:
        """Map each partition to its folder. A non-incremental table has a single folder, keyed by ``None``."""
        metadata = self.properties()
        catalog_args = (self.spark, self.schema.name, metadata["storage"])
        layout = _parse_layout(metadata)
        if not layout.takes_loads:
            return {None: catalog.location(*catalog_args)}
        partitions = self.partitions() if partitions is None else partitions
        return {
            part: catalog.location(*catalog_args, ddl.partition_spec(layout, part))
            for part in partitions
        }

    def draft(self, rows: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> StagedWrite:
        """Stage rows in a new folder without making them visible to readers."""
        folder = files.ManagedFolder(
            self.spark,
            f"{self.schema.location}/{self.name.removesuffix(_STAGING_SUFFIX)}",
        )
        rows = layout.arrange(rows)
        writer = rows.write.format("parquet").option("path", folder.path)
        if layout.partition_by:
            writer = writer.partitionBy(layout.partition_by)
        if layout.bucket_by:
            # Spark can only write bucketed files through a catalog table.
            temp_table = self.schema.sql_name(self._new_storage())
            writer.bucketBy(layout.buckets, *layout.bucket_by).sortBy(
                *layout.bucket_order
            ).saveAsTable(temp_table)
            self._execute(ddl.drop_table(temp_table))
        else:
            writer.save()
        return StagedWrite(folder, rows.schema, layout)

    def publish(
        self,
        staged: StagedWrite,
        description: str | None = None,
        properties: Properties | None = None,
    ) -> None:
        """Replace the table's data with a staged write, keeping its description and properties unless overridden."""
        metadata = dict(properties or {})
        if description is not None:
            metadata["description"] = description
        folders = staged.partition_folders() if staged.layout.takes_loads else {}
        self._point_at(
            staged.folder.path, folders, staged.columns, staged.layout, metadata
        )

    def replace(
        self,
        rows: DataFrame,
        layout: Layout = DEFAULT_LAYOUT,
        description: str | None = None,
        properties: Properties | None = None,
    ) -> Table:
        """Rebuild the table. ``rows`` may be computed from the table itself."""
        self.publish(self.draft(rows, layout), description, properties)
        return self

    def attach(self, location: str, columns: StructType) -> Table:
        """Point the table at existing Parquet files without copying them."""
        self._point_at(
            files.qualify_path(self.spark, location), {}, columns, DEFAULT_LAYOUT, {}
        )
        return self

    def patch(
        self,
        add: DataFrame | StagedWrite | None = None,
        drop: Iterable[Partition] = (),
        properties: Properties | None = None,
    ) -> None:
        """Append rows, drop partitions and set properties in one atomic commit, without rewriting other files."""
        layout = self.layout()
        if not layout.takes_loads:
            raise ValueError(
                f"{self.sql_name} is missing, or neither partitioned nor appendable."
            )
        staged = self.draft(add, layout) if isinstance(add, DataFrame) else add
        with self._lock:
            metadata = self.properties()
            storage_table = self.schema.sql_name(metadata["storage"])
            load_id = int(metadata["load"]) + 1
            uncommitted_partitions = self._listed(
                metadata, {LOAD_ID_COLUMN: str(load_id)}
            )
            self._execute(
                *ddl.drop_partitions(
                    storage_table,
                    layout,
                    [*_parse_retired_partitions(metadata), *uncommitted_partitions],
                ),
                *ddl.add_partitions(
                    storage_table,
                    layout,
                    _partition_folders_for_load(
                        staged.partition_folders() if staged else {}, load_id
                    ),
                ),
            )
            self._show(
                {
                    **metadata,
                    **(properties or {}),
                    "load": load_id,
                    "retired": json.dumps(list(drop)),
                }
            )

    def overwrite_partitions(
        self, rows: DataFrame, layout: Layout, properties: Properties | None = None
    ) -> None:
        """Overwrite only the partitions present in ``rows``, creating the table if it does not exist."""
        if not layout.partition_by:
            raise ValueError("Overwriting partitions needs a layout with partition_by.")
        staged = self.draft(rows, layout)
        with self._lock:
            if self.exists():
                staged_folders = staged.partition_folders()
                self.patch(
                    staged,
                    [
                        part
                        for part in self.partitions()
                        if part.value in staged_folders
                    ],
                    properties,
                )
            else:
                self.publish(staged, properties=properties)

    def add_columns(self, columns: StructType) -> None:
        """Add columns without rewriting any files. The new columns are null for existing rows."""
        with self._lock:
            self._execute(
                f"ALTER TABLE {self.storage_name} ADD COLUMNS ({ddl.format_column_definitions(columns)})"
            )
            self._show(self.properties())

    @property
    def incoming(self) -> Table:
        """The staging table that ``promote`` makes live. While it exists, a swap is incomplete."""
        return self.schema.table(self.name + _STAGING_SUFFIX)

    def promote(self, previous: Table) -> None:
        """Promote the ``incoming`` table to this name, and expose the current data as ``previous``.

        No data is moved and both names stay available throughout. If interrupted, call again to resume.
        """
        self._require_sibling(previous)
        with self._lock:
            current_metadata = self.properties()
            incoming_metadata = self.incoming.properties()
            previous_metadata = previous.properties()
            if not current_metadata or not incoming_metadata:
                raise LookupError(f"{self.sql_name} and its successor must both exist.")
            if current_metadata["storage"] != incoming_metadata["storage"]:
                previous._show(current_metadata)
                self._show(incoming_metadata)
            self.incoming._hide()
            if previous_metadata.get("storage") not in (
                previous.properties()["storage"],
                incoming_metadata["storage"],
            ):
                self._release(
                    previous_metadata.get("storage"), previous_metadata.get("former")
                )

    def swap_with(self, other: Table) -> None:
        """Swap the names of two tables in the same schema, or resume an interrupted swap."""
        self._require_sibling(other)
        with self._lock:
            if missing := [
                table.sql_name for table in (self, other) if not table.exists()
            ]:
                raise LookupError(f"{missing[0]} does not exist.")
            if not self.incoming.exists():
                self.incoming._show(other.properties())
            self.promote(other)

    def drop(self) -> None:
        """Drop the table from the catalog without deleting its files."""
        with self._lock:
            metadata = self.properties()
            self._hide()
            self._release(metadata.get("storage"), metadata.get("former"))

    def _point_at(
        self,
        location: str,
        folders: Mapping[str | None, str],
        columns: StructType,
        layout: Layout,
        metadata: Properties,
    ) -> None:
        with self._lock:
            previous_metadata = self.properties()
            storage_table = self._new_storage()
            load_id = int(previous_metadata.get("load", 0)) + 1
            partitions = _partition_folders_for_load(folders, load_id)
            self._execute(
                *ddl.create_table(
                    self.schema.sql_name(storage_table),
                    columns,
                    layout,
                    location,
                    partitions,
                )
            )
            storage_metadata = {
                "storage": storage_table,
                "former": previous_metadata.get("storage", ""),
                "load": load_id,
                "retired": "[]",
            }
            self._show(
                {
                    **previous_metadata,
                    **metadata,
                    **storage_metadata,
                    "layout": layout.to_json(),
                }
            )
            self._release(previous_metadata.get("former"))

    def _show(self, metadata: Properties) -> None:
        """Create or update the view from the given metadata.

        An existing view is altered because Spark replaces views in two steps, briefly leaving the name undefined.
        """
        metadata = {key: str(value) for key, value in metadata.items()}
        query = self._query(metadata)
        description = metadata.get("description", "")
        create_statement = ddl.create_view(self.sql_name, query, description)
        if not (current_metadata := self.properties()):
            self._execute(create_statement)
        else:
            if current_metadata.get("description", "") != description:
                self._execute(
                    f"ALTER VIEW {self.sql_name} SET TBLPROPERTIES ('comment' = {sql_text(description)})"
                )
            self._execute(f"ALTER VIEW {self.sql_name} AS {query}")
        self.schema.remember(
            self.name, lambda: [*self._storage_definition(), create_statement]
        )

    def _hide(self) -> None:
        self._execute(f"DROP VIEW IF EXISTS {self.sql_name}")
        self.schema.remember(self.name, list)

    def _query(self, metadata: Mapping[str, str]) -> str:
        select_clause = f"SELECT {ddl.format_metadata_comment(metadata)} *"
        storage_table = self.schema.sql_name(metadata["storage"])
        if _parse_layout(metadata).takes_loads:
            return f"{select_clause} EXCEPT ({LOAD_ID_COLUMN}) FROM {storage_table} WHERE {_active_partition_filter(metadata)}"
        return f"{select_clause} FROM {storage_table}"

    def _storage_definition(self) -> list[str]:
        location = catalog.location(
            self.spark, self.schema.name, self.properties()["storage"]
        )
        folders = self.folders() if (layout := self.layout()).takes_loads else {}
        return ddl.create_table(
            self.storage_name, self.read().schema, layout, location, folders
        )

    def _release(self, *storage_tables: str | None) -> None:
        """Drop superseded storage tables. Skipped during an incomplete swap, when two views may share one."""
        if any(storage_tables) and not self.schema.names(f"*{_STAGING_SUFFIX}"):
            self._execute(
                *(
                    ddl.drop_table(self.schema.sql_name(table))
                    for table in storage_tables
                    if table
                )
            )

    def _listed(
        self,
        metadata: Mapping[str, str],
        partition_spec: Mapping[str, str] | None = None,
    ) -> list[Partition]:
        partition_names = catalog.list_partition_names(
            self.spark, self.schema.name, metadata["storage"], partition_spec
        )
        partition_values = [
            [ddl.parse_partition_value(segment) for segment in name.split("/")]
            for name in partition_names
        ]
        return [
            Partition(values[0] if len(values) > 1 else None, int(values[-1]))
            for values in partition_values
        ]

    def _require_sibling(self, other: Table) -> None:
        if other.schema.name != self.schema.name or other.name == self.name:
            raise ValueError("Only two different tables of one schema can be swapped.")

    def _new_storage(self) -> str:
        return f"{self.name.removesuffix(_STAGING_SUFFIX)}{STORAGE_TABLE_MARKER}{uuid.uuid4().hex[:8]}"

    def _execute(self, *statements: str) -> None:
        for statement in statements:
            self.spark.sql(statement)


def _parse_layout(metadata: Mapping[str, str]) -> Layout:
    return Layout.from_json(metadata.get("layout", "{}"))


def _parse_retired_partitions(metadata: Mapping[str, str]) -> list[Partition]:
    return [Partition(*entry) for entry in json.loads(metadata["retired"])]


def _active_partition_filter(metadata: Mapping[str, str]) -> str:
    return f"{LOAD_ID_COLUMN} <= {metadata['load']} AND ({ddl.partition_filter(_parse_layout(metadata), _parse_retired_partitions(metadata))}) IS NOT TRUE"


def _partition_folders_for_load(
    folders: Mapping[str | None, str], load_id: int
) -> dict[Partition, str]:
    return {Partition(value, load_id): folder for value, folder in folders.items()}
