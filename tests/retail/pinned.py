"""Retail jobs with date arguments pinned to match their reference SQL and the sample tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from datetime import datetime
from functools import partial

from martwright.retail.cli import discover_jobs

NOW = datetime(2025, 1, 1)
LOAD_TIMES = (datetime(2024, 12, 1), datetime(2024, 12, 16))
JOBS_WITH_ONE_PRIOR_LOAD = ("incremental_full_refresh", "snap_product_prices")


def _pin_job_dates(job: Callable) -> Callable:
    prior_loads = (
        LOAD_TIMES[:1] if job.__name__ in JOBS_WITH_ONE_PRIOR_LOAD else LOAD_TIMES
    )
    date_kwargs = {
        "as_of": NOW,
        "earlier_loads": prior_loads,
        "first_built_at": LOAD_TIMES[0],
    }
    return partial(
        job,
        **{
            name: date_kwargs[name]
            for name in inspect.signature(job).parameters
            if name in date_kwargs
        },
    )


PINNED_JOBS = {name: _pin_job_dates(job) for name, job in discover_jobs().items()}
