from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from martwright.sources.raw import MAX_FILES_TO_VALIDATE, MissingColumnsError, Source


@pytest.mark.parametrize("older_files", [1, MAX_FILES_TO_VALIDATE + 3])
def test_detects_column_missing_only_from_latest_file(spark, tmp_path, older_files):
    folder = tmp_path / "a b%20c" / "things.parquet" / "day=1"
    folder.mkdir(parents=True)
    for i in range(older_files):
        pq.write_table(pa.table({"ID": [i], "extra": [0]}), folder / f"{i}.parquet")
        os.utime(folder / f"{i}.parquet", (i, i))
    source = Source(spark, str(tmp_path / "a b%20c"), {"things": "id bigint, day int"})
    assert source.read("things").count() == older_files

    pq.write_table(pa.table({"key": [0]}), folder / "2b.parquet")
    with pytest.raises(
        MissingColumnsError, match="2b.parquet lacks the declared columns id"
    ):
        source.read("things")
