"""Models written in Spark SQL, with named inputs, parameters and reusable helpers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.dates import to_literal


@dataclass(frozen=True)
class SqlFunction:
    """A SQL UDF that Spark inlines into the models that call it.

    ``returns`` is the data type of a scalar function, or ``TABLE`` for a table function whose ``body`` is a query.
    """

    signature: str
    returns: str
    body: str

    def define(self, spark: SparkSession) -> None:
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {self.signature} RETURNS {self.returns} RETURN {self.body}"
        )


CENTS_TO_UNITS = SqlFunction(
    "cents_to_units(cents decimal(38,0))", "double", "CAST(cents AS double) / 100"
)
SAFE_DIVIDE = SqlFunction(
    "safe_divide(numerator double, denominator double, fallback double DEFAULT 0)",
    "double",
    "if(denominator != 0, try_divide(numerator, denominator), fallback)",
)
AMOUNT_IF = SqlFunction(
    "amount_if(wanted boolean, amount decimal(20,0))",
    "decimal(20,0)",
    "if(wanted, amount, NULL)",
)


@dataclass(frozen=True)
class SqlModel:
    """A SQL query that references its inputs as ``{name}`` and its parameters as ``:name``."""

    text: str
    helpers: Sequence[SqlFunction] = ()

    def run(
        self,
        spark: SparkSession,
        inputs: Mapping[str, DataFrame],
        parameters: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Register the helpers and run the query. Parameters are bound as values, never interpolated into the SQL."""
        for helper in self.helpers:
            helper.define(spark)
        bind_params = {
            name: to_literal(value) for name, value in (parameters or {}).items()
        }
        return spark.sql(self.text, args=bind_params, **inputs)
