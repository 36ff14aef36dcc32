"""The stages together: what each removes or changes, and that clean documents stay."""

import corpus_pipeline


def test_stages_on_made_up_documents(spark, sf001, tmp_path):
    stored = spark.read.parquet(f"{sf001}/documents.parquet")
    passage = spark.read.parquet(f"{sf001}/benchmark.parquet").first().text
    plain = [r.text for r in stored.where("lang = 'en' AND length(text) BETWEEN 300 AND 900").orderBy("doc_id").limit(30).collect()]
    copy, secret = " ".join(f"word{i}" for i in range(99)), "password = made0up1for2the3test"
    rows = [(1, "12 34"), (2, None), (3, copy), (4, copy), (5, f"{plain[0]} {passage}"), (6, f"{plain[1]} {secret}")]
    docs = spark.createDataFrame([(i, t, None, None, len(t or "")) for i, t in rows], stored.schema).unionByName(stored.where("doc_id >= 500"))
    docs.write.parquet(str(tmp_path / "start"))
    docs = spark.read.parquet(str(tmp_path / "start"))
    ids = lambda frame: {r.doc_id for r in frame.select("doc_id").where("doc_id < 100").collect()}
    expected = [{3, 4, 5, 6}, {3, 5, 6}, {3, 6}, {3, 6}, {3, 6}]
    for number, ((name, stage), left) in enumerate(zip(corpus_pipeline.STAGES, expected)):
        before = docs
        stage(spark, docs, sf001).write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
        assert ids(docs) == left, name
        if number < 4:
            assert docs.schema.names == before.schema.names
        if number == 3:
            assert docs.where("doc_id = 6").first().text == f"{plain[1]} [SECRET]"


def test_odd_rows_and_missing_labels(spark, sf001):
    """Made-up rows: without labels clean documents stay, and a decision on a row doesn't touch others with its id."""
    stored = spark.read.parquet(f"{sf001}/documents.parquet")
    passage = spark.read.parquet(f"{sf001}/benchmark.parquet").first().text
    copy, clean = " ".join(f"word{i}" for i in range(99)), " ".join(f"other{i}" for i in range(99))
    rows = [(None, copy), (None, copy), (7, copy), (8, clean), (8, passage), (8, None), (9, " 12 ")]
    docs = spark.createDataFrame([(i, t, None, None, 0) for i, t in rows], stored.schema)
    texts = lambda frame: sorted((r.doc_id or 0, r.text) for r in frame.where("text IS NOT NULL").collect())
    stages = dict(corpus_pipeline.STAGES)
    docs = stages["language identification"](spark, docs, sf001)
    assert texts(docs) == sorted([(0, copy), (0, copy), (7, copy), (8, clean), (8, passage)])
    docs = stages["near duplicates"](spark, docs, sf001)
    assert texts(docs) == sorted([(7, copy), (8, clean), (8, passage)])
    docs = stages["benchmark decontamination"](spark, docs, sf001)
    assert texts(docs) == [(7, copy), (8, clean)]
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, stored.limit(0), sf001).count() == 0
