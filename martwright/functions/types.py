"""Mapping from SQL warehouse type names to Spark SQL types."""

from __future__ import annotations

# Only names Spark does not recognize. Native types are unchanged: ``integer`` is 32-bit, ``timestamp`` timezone-aware.
_WAREHOUSE_TYPES = {
    "number": "decimal(38,0)",
    "int64": "bigint",
    "float64": "double",
    "double precision": "double",
    "bool": "boolean",
    "varchar": "string",
    "text": "string",
    "datetime": "timestamp_ntz",
    "json": "variant",
    "jsonb": "variant",
}


def to_spark_type(declared_type: str) -> str:
    """Return the Spark storage type for a declared type. The length in ``varchar(n)`` is dropped."""
    name, _, arguments = declared_type.strip().lower().partition("(")
    if name == "number" and arguments:
        return f"decimal({arguments}"
    return _WAREHOUSE_TYPES.get(name, declared_type)
