"""Stages that filter or repeat documents return the caller's columns as they were."""

from pyspark.sql import functions as F

from wattline.llm import mixture, quality_model, simhash

#: Names that the stages could want for values of their own.
CLASHING = ("_id", "number", "digest", "_text_hash", "portion", "_portion", "pass", "weight", "Score", "code", "root", "source_weight")


def test_rows_come_back_whole(spark, texts):
    words = "some words that together make up a text of fair length for this check"
    docs = texts([(i, f"{words} number {i} " * (i % 4 + 1)) for i in range(40)] + [(7, "again an id"), (None, None)])
    for name in CLASHING:
        docs = docs.withColumn(name, F.concat(F.lit(name + " of "), F.coalesce(F.col("doc_id").cast("string"), F.lit("none"))))
    given = {tuple(r) for r in docs.collect()}
    labels = spark.createDataFrame([(i, 1) for i in range(40)], "doc_id long, quality int")
    for result in (simhash.without_near_duplicates(docs), mixture.mixed_documents(docs), quality_model.good_documents(docs, labels)):
        assert result.schema.names == docs.schema.names
        rows = {tuple(r) for r in result.collect()}
        assert rows and rows <= given
