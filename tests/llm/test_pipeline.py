"""The corpus pipeline from documents to packed sequences."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_all_stages_in_a_row(spark, data_root):
    source = f"{data_root}/sf0.001"
    packed = corpus_pipeline.run(spark, source)
    ids = {row.doc_id for row in spark.read.parquet(f"{source}/documents.parquet").select("doc_id").collect()}
    kept = packed.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("tokens")).collect()
    assert len(ids) / 2 < len(kept) < len(ids) and {row.doc_id for row in kept} < ids
    assert all(row.n == row.tokens for row in kept)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
