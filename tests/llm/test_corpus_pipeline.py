"""The corpus pipeline on a small folder of tables."""

import corpus_pipeline
from tests.llm.samples import sentence


def test_each_stage_takes_effect(spark, scratch_dir):
    passage = "\n".join(sentence(500 + i, words=20) for i in range(4))
    near = sentence(3, words=80).split()
    near[40] = "other"
    item = sentence(700, words=30)
    texts = [
        *(sentence(i, "xb", 60) for i in range(20)),
        f"{sentence(1)}\n{passage}",
        f"{sentence(2)}\n{passage}",
        sentence(3, words=80),
        " ".join(near),
        f"{sentence(4)} {item}",
        "12 34",
        None,
    ]
    rows = [(i, t, "xb" if i < 20 else "xa", "s", len(t or "")) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    documents = spark.createDataFrame(rows, schema)
    documents.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(
        f"{scratch_dir}/benchmark.parquet"
    )
    result = {r["doc_id"]: r for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    assert sorted(result) == [*range(20), 20, 21, 22]
    assert result[20]["text"] == texts[20]
    assert result[21]["text"] == sentence(2)
    assert result[21]["n_chars"] == len(sentence(2))
    assert all(r["n_tokens"] == len(r["ids"]) // 4 > 0 for r in result.values())
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents.limit(0), scratch_dir).count() == 0
