from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest

from martwright.sources.raw import Source
from martwright.sources.seeds import export_csv, load_seed, read_seed
from tests.odd_tables import NAMES
from tests.support import collect_multiset


@pytest.mark.parametrize(
    "columns", ["name string", "name string, at timestamp_ntz, active boolean"]
)
def test_csv_round_trip_preserves_special_characters(frame, table, tmp_path, columns):
    texts = [
        *NAMES,
        None,
        '"',
        "\\",
        ' "a" ',
        "﻿mark",
        "nul\0inside",
        "\0",
        "\n",
        "\r\n",
        "z" * 30_000,
    ]
    rows = [
        (text, datetime(2024, 3, 10, 2, 30, 0, 1), None)[: columns.count(",") + 1]
        for text in texts
    ]
    export_csv(frame(columns, rows), str(tmp_path / "seed"))
    loaded_df = load_seed(str(tmp_path / "seed"), table, columns).read()
    assert collect_multiset(loaded_df) == Counter(
        (row[0] or None, *row[1:]) for row in rows
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_declared_types_override_inferred_types(spark, tmp_path, line_end):
    (tmp_path / "seed.csv").write_text(
        "code,rank,since\n007,1,2024-01-01 10:00:00\n,2,\n", newline=line_end
    )
    seed_df = read_seed(spark, str(tmp_path / "seed.csv"), {"code": "string"})
    assert collect_multiset(seed_df) == Counter(
        [("007", 1, datetime(2024, 1, 1, 10)), (None, 2, None)]
    )
    with pytest.raises(ValueError, match="kode"):
        read_seed(spark, str(tmp_path / "seed.csv"), {"kode": "string"})


@pytest.mark.parametrize(
    "content", ["code,rank\nb,high\n", "rank,code\n1,2\n", "code,rank\nb,1,surplus\n"]
)
def test_schema_mismatch_raises_and_leaves_table_unchanged(table, tmp_path, content):
    seed_path = tmp_path / "seed.csv"
    seed_path.write_text("code,rank\na,1\n")
    load_seed(str(seed_path), table, "code string, rank int")
    seed_path.write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        load_seed(str(seed_path), table, "code string, rank int")
    assert collect_multiset(table.read()) == Counter([("a", 1)])


def test_logical_name_resolves_to_identifier(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "tbl_0042.parquet"))
    source = Source(spark, str(tmp_path), identifiers={"things": "tbl_0042"})
    assert (
        source.read("things").count()
        == spark.sql(f"SELECT * FROM {source.sql_name('things')}").count()
        == 3
    )
