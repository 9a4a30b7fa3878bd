import random

import corpus_pipeline


def test_stages_keep_clean_texts_and_drop_the_rest(documents, spark):
    rng = random.Random(1)
    words = ["the", "of", "house", "river", "walks", "slowly", "under", "green", "été", "and", "then", "morning"] + [f"w{i}" for i in range(400)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n)) + "."
    item = prose(30)
    rows = [(i, prose(120)) for i in range(60)]
    rows += [(100 + i, rows[i][1]) for i in range(10)]
    rows += [(200 + i, "# * " * 100) for i in range(10)] + [(300, None), (301, ""), (None, prose(90))]
    rows += [(400, f"{prose(60)} {item} {prose(60)}"), (401, f"{prose(900)} {item}"), (402, f"{prose(100)} password=made0up1for2test")]
    folder = documents(rows)
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
    kept = {r.doc_id: r for r in docs.collect()}
    assert set(kept) == {*range(60), None, 401, 402}
    assert item[:-1] not in kept[401].text and kept[402].text.endswith(" [secret]")
    assert all(r.n_chars == len(r.text) for r in kept.values())
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.collect()} == set(kept) and "ids" in packed.columns


def test_empty_table(documents, spark):
    folder = documents([])
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_different_texts_stay_whatever_their_doc_id(documents, spark):
    rng = random.Random(2)
    texts = [" ".join(f"w{rng.randint(0, 900)}" for _ in range(80)) for _ in range(8)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (None, texts[2]), (5, texts[2]), (7, texts[3]), (7, texts[4]), (7, texts[4]),
            (3, texts[5]), (2, texts[5])]
    docs = spark.read.parquet(f"{documents(rows)}/documents.parquet")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    want = [(None, texts[0]), (None, texts[1]), (5, texts[2]), (7, texts[3]), (7, texts[4]), (2, texts[5])]
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted((i or 0, t) for i, t in want)
