import corpus_pipeline
from tabspark.llm.tokens import tokenizer_at


def test_every_stage_takes_effect_and_clean_documents_stay(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    # Made-up rows: a clean text, its edited copy, a text with a benchmark passage, one with an invented address.
    passage = spark.read.parquet(f"{small}/benchmark.parquet").orderBy("item_id").first().text
    clean = " ".join(f"plain{i} word{i * 7}" for i in range(60))
    added = [(10**9, clean), (10**9 + 1, clean + " more"), (10**9 + 2, f"see {passage}"), (10**9 + 3, "write to nobody.12@example.org today"), (10**9 + 4, None), (10**9 + 5, "")]
    docs = docs.unionByName(spark.createDataFrame(added, "doc_id long, text string"), allowMissingColumns=True)
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small)
        assert docs.columns == columns
    texts = {r.doc_id: r.text for r in docs.where(f"doc_id >= {10**9}").collect()}
    assert sorted(texts) == [10**9, 10**9 + 3, 10**9 + 4, 10**9 + 5]
    assert texts[10**9] == clean and "nobody.12" not in texts[10**9 + 3] and texts[10**9 + 3].endswith("@example.org today")


def test_run_returns_the_tokens_of_what_is_left(spark, small):
    out = corpus_pipeline.run(spark, small)
    assert out.columns == ["doc_id", "tokens"]
    assert 0 < out.count() < spark.read.parquet(f"{small}/documents.parquet").count()
    decoded = out.select(tokenizer_at(spark).decode("tokens").cast("string").alias("text"))
    assert decoded.where("text is null").isEmpty()
