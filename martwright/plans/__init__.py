"""Model materializations: views, incremental tables and history tables."""
