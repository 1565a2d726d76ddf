from collections import Counter

import corpus_pipeline


def test_all_stages_run_over_the_documents_table(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    out = corpus_pipeline.run(spark, tiny_dir)
    assert out.columns[:len(docs.columns)] == docs.columns
    rows, texts = out.collect(), dict(docs.select("doc_id", "text").collect())
    assert rows and all(r.text == texts[r.doc_id] for r in rows)
    # Mixing may repeat documents, but no more than three times, and shards hold equal numbers.
    assert max(Counter(r.doc_id for r in rows).values()) <= 3
    shards = Counter(r.shard for r in rows).values()
    assert max(shards) - min(shards) <= 1
