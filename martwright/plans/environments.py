"""Build environments: full data in production, limited rows in development, and schema only in a dry run."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

PRODUCTION = "prod"
DEVELOPMENT = "dev"
DRY_RUN = "dry_run"
DEFAULT_DEV_ROWS = 10_000


@dataclass(frozen=True)
class Environment:
    """A build environment. ``dev_row_limit`` is a project-wide setting that overrides per-model row limits."""

    name: str = PRODUCTION
    dev_row_limit: int | None = None

    def schema_name(self, layer: str) -> str:
        """Return the layer's schema name, suffixed with the environment name outside production."""
        return layer if self.name == PRODUCTION else f"{layer}_{self.name}"

    def limit(self, df: DataFrame, dev_rows: int = DEFAULT_DEV_ROWS) -> DataFrame:
        """Limit a model's rows in development, and keep only its schema in a dry run."""
        if self.name == DEVELOPMENT:
            return df.limit(
                dev_rows if self.dev_row_limit is None else self.dev_row_limit
            )
        return df.limit(0) if self.name == DRY_RUN else df
