from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_pass_on_documents(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables).cache()
        assert docs.columns == columns and 0 < docs.count() <= before
        before = docs.count()
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert pieces.select("doc_id").distinct().count() == before
    assert corpus_pipeline.STAGES[2][1](spark, docs.where("false"), tables).count() == 0


def test_one_row_stays_of_repeated_rows_and_null_ids(spark, data_dir):
    # Texts made up for this test, long enough for the search for repeated passages.
    texts = [" ".join(f"{word}{k * n % 97}" for k in range(80)) for n, word in enumerate(["river", "stone", "field", "window"], 3)]
    rows = [(7, texts[0])] * 3 + [(8, texts[1]), (None, texts[1]), (None, texts[2]), (None, texts[2]), (None, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.length("text").cast("long"))
    for _, stage in corpus_pipeline.STAGES[1:3]:
        docs = stage(spark, docs, data_dir)
        found = sorted(((r.doc_id or 0, r.text) for r in docs.collect()))
        assert found == sorted([(7, texts[0]), (8, texts[1]), (0, texts[2]), (0, texts[3])])
