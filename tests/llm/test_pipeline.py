from __future__ import annotations

import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from martwright import llm
from martwright.frames import materialized
from tests.llm.corpus import generate_text, word_tokenizer_file
from tests.support import values


def test_pipeline_applies_all_stages(spark, documents, frame, tmp_path):
    clean = {
        doc_id: generate_text(doc_id, 200 if doc_id == 1 else 12)
        for doc_id in range(30)
    }
    passage = generate_text(90, 9)
    clean[2] += "\n" + passage
    # Uppercase text with exclamation marks simulates low-quality documents.
    low_quality = {
        doc_id: generate_text(doc_id).upper().replace(" ", "!! ")
        for doc_id in range(30, 40)
    }
    duplicates = {
        40: clean[0].replace(" ", "  "),
        41: clean[1] + " Fin.",
        42: f"{generate_text(91)}\n{passage}",
    }
    documents((clean | low_quality | duplicates).items()).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    labels = [(doc_id, int(doc_id in clean)) for doc_id in range(38)]
    frame("doc_id long, quality int", labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )

    tokens_by_doc = {}
    tokenizer = Tokenizer.from_file(word_tokenizer_file())
    for chunk in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        tokens_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4").tolist()
        )
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in (clean | {42: generate_text(91)}).items()
    }


@pytest.mark.parametrize("keep_rows", [True, False], ids=["odd", "empty"])
def test_filter_stages_preserve_schema(
    spark, odd_documents, frame, tmp_path, keep_rows
):
    docs_df = odd_documents.withColumn("n_chars", F.lit(None).cast("long")).where(
        F.lit(keep_rows)
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    frame("doc_id long, quality int", []).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        input_df = docs_df
        docs_df = materialized(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == input_df.dtypes
    expected_ids = Counter([-(2**63), 0, 3, 4, 5, 6, 7, 8, 11] if keep_rows else [])
    assert (
        Counter(values(docs_df))
        == Counter(values(pack_stage(spark, docs_df, str(tmp_path)).where("start = 0")))
        == expected_ids
    )


def test_readme_example_runs(spark, sample_dir, tmp_path):
    readme = Path(llm.__file__).with_name("README.md").read_text(encoding="utf-8")
    (code,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    exec(
        code.replace("/data/corpus", sample_dir).replace(
            "/data/packed", str(tmp_path / "packed")
        ),
        {"spark": spark},
    )
    assert values(
        spark.read.parquet(str(tmp_path / "packed"))
        .selectExpr("length(ids)")
        .distinct()
    ) == [4 * 2048]
