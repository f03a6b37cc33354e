"""Comparing schemas and conforming DataFrames to a target schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.functions.names import quoted


@dataclass(frozen=True)
class SchemaDifference:
    """The differences between an expected and an actual schema, ignoring column order and nullability.

    ``retyped`` maps each column whose type changed to its ``(expected, actual)`` types.
    """

    added: list[str]
    removed: list[str]
    retyped: dict[str, tuple[str, str]]

    @classmethod
    def between(cls, expected: StructType, actual: StructType) -> SchemaDifference:
        old, new = (
            {field.name: field.dataType.simpleString() for field in schema}
            for schema in (expected, actual)
        )
        return cls(
            added=[name for name in new if name not in old],
            removed=[name for name in old if name not in new],
            retyped={
                name: (dtype, new[name])
                for name, dtype in old.items()
                if new.get(name, dtype) != dtype
            },
        )

    def __bool__(self) -> bool:
        return bool(self.added or self.removed or self.retyped)

    def __str__(self) -> str:
        changes = [f"{name} is missing" for name in self.removed] + [
            f"{name} is new" for name in self.added
        ]
        changes += [
            f"{name} is {new} instead of {old}"
            for name, (old, new) in self.retyped.items()
        ]
        return "; ".join(changes)


def reshape(df: DataFrame, schema: StructType, lenient: bool = False) -> DataFrame:
    """Select, reorder and cast columns to match ``schema``, filling missing columns with null.

    A value that cannot be cast fails the job, or becomes null if ``lenient`` is set.
    """
    schema_diff = SchemaDifference.between(schema, df.schema)
    projection = []
    for field in schema:
        if field.name in schema_diff.removed or field.name in schema_diff.retyped:
            value = (
                F.lit(None)
                if field.name in schema_diff.removed
                else F.col(quoted(field.name))
            )
            projection.append(
                (value.try_cast if lenient else value.cast)(field.dataType).alias(
                    field.name
                )
            )
        else:
            projection.append(quoted(field.name))
    return df.select(*projection) if schema_diff or df.columns != schema.names else df
