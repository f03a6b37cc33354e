"""Entry points for full, scheduled, preview and per-environment warehouse builds."""
