import random

import corpus_pipeline
from tests.llm.test_toxicity import made_up


def test_each_stage_acts_on_what_the_last_one_kept(spark, documents, tmp_path):
    pick = random.Random(8)
    other = lambda n: " ".join(f"v{pick.randrange(10**6)}" for _ in range(n))
    toxic = [made_up(pick, True) for _ in range(100)]
    passage, copied = other(60), other(80)
    clean = [made_up(pick, False) + " " + other(20) for _ in range(300)]
    special = [copied, copied, copied + " one more", other(30) + " " + passage, passage + " " + other(30), "", None]
    texts = [*toxic, *clean, *special]
    documents(texts).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 100)) for i in range(0, 400, 2)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, str(tmp_path))
        assert name == "packing" or out.columns == docs.columns
        out.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept.append({r.doc_id: r.asDict() for r in docs.collect()})
    first = len(toxic) + len(clean)
    gone = set(range(len(texts))) - set(kept[0])
    assert len(gone & set(range(100))) > 90 and len(gone - set(range(100))) < 10
    assert {first, first + 1} - set(kept[1]) == {first} and first + 2 in kept[1]
    assert first + 1 in kept[2] and first + 2 not in kept[2]
    assert passage in kept[3][first + 3]["text"] and passage not in kept[3][first + 4]["text"]
    assert set(kept[4]) == set(kept[3])
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.count() >= len(kept[3])
