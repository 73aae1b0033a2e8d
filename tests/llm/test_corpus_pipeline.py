"""The stages from raw documents to packed sequences, on odd and on empty tables."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from skylag.llm import secret_scan


def test_stages_keep_clean_documents(spark, odd_table, tmp_path):
    # A credential made up for the test.
    secret = "password=hunter2hunter2 is not for this quiet page about rivers and the harbour"
    docs = odd_table.unionByName(spark.createDataFrame([(500, secret, "en", "source3", 80)], odd_table.schema))
    stages = dict(corpus_pipeline.STAGES)
    known = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert known.columns == docs.columns
    assert known.count() == docs.filter(F.col("text").rlike(r"\p{L}")).count()
    assert known.filter("lang IS NULL").count() == 0
    single = corpus_pipeline.drop_near_duplicates(spark, known.cache(), "").collect()
    texts = Counter(r["text"] for r in single)
    assert set(texts.values()) == {1}
    # Documents 8 and 20 have one text; two different texts share the id 7.
    assert Counter(r["doc_id"] for r in single)[7] == 2
    assert set(texts) == {r["text"] for r in known.collect()}
    clean = corpus_pipeline.mask_secrets(spark, docs, "").filter("doc_id = 500").first()
    assert clean["text"].startswith(secret_scan.MASK) and clean["n_chars"] == len(clean["text"])
    assert len(stages) == 5


@pytest.mark.parametrize("rows", ["odd", "none"])
def test_whole_run(spark, odd_table, no_documents, tmp_path, rows):
    (odd_table if rows == "odd" else no_documents).write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert bool(packed) == (rows == "odd")
    filled = Counter()
    for row in packed:
        filled[row["sequence_id"]] += row["length"]
    assert all(0 < n <= 4096 for n in filled.values())


def test_near_duplicate_removal_leaves_clashing_columns_alone(spark, odd_table):
    clashing = odd_table.withColumns({"_id": F.lit("mine"), "_text": F.lit(5), "_doc": F.lit(True)})
    kept = corpus_pipeline.drop_near_duplicates(spark, clashing, "")
    assert kept.columns == clashing.columns
    assert {tuple(r) for r in kept.select("_id", "_text", "_doc").distinct().collect()} == {("mine", 5, True)}
