from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from martwright.session import settings
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, DOCUMENT_COLUMNS, EDGE_CASE_ROWS


@pytest.fixture
def documents(frame):
    """Return a factory that builds a documents DataFrame from ``(doc_id, text)`` rows."""
    return lambda rows: frame(DOCUMENT_COLUMNS, rows)


@pytest.fixture
def odd_documents(documents):
    return documents(EDGE_CASE_ROWS).withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )


@pytest.fixture
def as_if_large(spark, small_slices):
    """Force the large-data code paths: automatic broadcast joins are disabled and hot keys are split."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
