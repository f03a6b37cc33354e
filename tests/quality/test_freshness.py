from __future__ import annotations

import json
from collections import Counter
from datetime import timedelta

from martwright.quality.freshness import (
    FreshnessCheck,
    FreshnessThresholds,
    check_freshness,
    write_report,
)
from tests.support import collect_multiset, day

DEFAULT_LIMITS = FreshnessThresholds(
    warn_after=timedelta(seconds=10), error_after=timedelta(seconds=20)
)
NOW = day(1)


def test_thresholds_are_exclusive_and_age_is_truncated_to_seconds(frame):
    ages = {
        "future": -1.5,
        "on_limit": 10.9,
        "late": 11,
        "on_error_limit": 20,
        "stale": 21,
    }
    tables = {
        name: frame("loaded_at timestamp_ntz", [(NOW - timedelta(seconds=age),)])
        for name, age in ages.items()
    }
    results_df = check_freshness(
        map(FreshnessCheck, ages), tables.get, DEFAULT_LIMITS, NOW
    )
    assert collect_multiset(results_df, "age_seconds", "status") == Counter(
        [(-1, "pass"), (10, "pass"), (11, "warn"), (20, "warn"), (21, "error")]
    )


def test_check_can_inherit_override_or_disable_thresholds(frame, tmp_path):
    checks = [
        FreshnessCheck("inherits"),
        FreshnessCheck(
            "only_warns", limits=FreshnessThresholds(warn_after=timedelta(hours=1))
        ),
        FreshnessCheck("no_rows", where="false", limits=FreshnessThresholds()),
        FreshnessCheck("static", enabled=False),
    ]
    results_df = check_freshness(
        checks,
        lambda _: frame("loaded_at timestamp_ntz", [(day(0),)]),
        DEFAULT_LIMITS,
        NOW,
    )
    assert collect_multiset(
        write_report(results_df, str(tmp_path))
    ) == collect_multiset(results_df)
    (report_path,) = tmp_path.glob("*/*.json")
    statuses = {
        entry["source"]: entry["status"]
        for entry in map(json.loads, report_path.read_text().splitlines())
    }
    assert statuses == {"inherits": "error", "only_warns": "warn", "no_rows": "error"}
