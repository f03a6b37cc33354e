"""Staging models: row-level cleaning of a single raw table, published as a view."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from martwright.functions.names import quoted
from martwright.quality.contracts import Contract, Field
from martwright.sources.raw import CatalogSource, Source
from martwright.sources.warehouse import Schema


@dataclass(frozen=True)
class StagingColumn:
    """A staging model column and its declared type. Without ``sql``, it selects the raw column of the same name."""

    name: str
    type: str
    sql: str | None = None

    @property
    def selected(self) -> str:
        return f"{self.sql} AS {quoted(self.name)}" if self.sql else quoted(self.name)


@dataclass(frozen=True)
class StagingModel:
    """A model that can be applied as a DataFrame transformation or published as a persistent view."""

    name: str
    raw_table: str
    description: str
    columns: Sequence[StagingColumn]
    where: str = "true"

    def apply(self, raw_df: DataFrame) -> DataFrame:
        return raw_df.where(self.where).selectExpr(
            *(column.selected for column in self.columns)
        )

    def read(self, source: Source | CatalogSource) -> DataFrame:
        """Return the staged rows, inlined into the caller's query plan without being materialized."""
        return self.apply(source.read(self.raw_table))

    def publish(self, source: Source | CatalogSource, schema: Schema) -> DataFrame:
        """Validate that the query still returns the declared types, then create or replace the view."""
        select_list = ", ".join(column.selected for column in self.columns)
        query = f"SELECT {select_list} FROM {source.sql_name(self.raw_table)} WHERE {self.where}"
        contract = Contract(
            [Field(column.name, column.type) for column in self.columns]
        )
        contract.verify_columns(source.spark.sql(query))
        return schema.create_view(self.name, query, self.description)
