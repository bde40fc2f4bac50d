"""Each stage of the corpus pipeline on made-up documents with null and repeated ids."""

import random

import corpus_pipeline


def prose(words, seed):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(3000)}" for _ in range(words))


def left(rows):
    return sorted(((r.doc_id, r.text) for r in rows.collect()), key=str)


def test_toxic_rows_go_whatever_their_id(spark, docs, tmp_path):
    toxic = lambda i: f"{prose(12, i)} dreadful idiots {prose(5, -i)}"
    rows = [(i, toxic(i) if i % 3 == 0 else prose(19, i)) for i in range(10, 800)]
    spark.createDataFrame([(i, int(i % 3 == 0)) for i, _ in rows], "doc_id bigint, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    odd = [(None, prose(19, 1000)), (5, prose(19, 1001)), (5, prose(19, 1001))]
    table = docs(rows + odd + [(None, toxic(1002)), (5, toxic(1003)), (5, toxic(1003))])
    got = corpus_pipeline.drop_toxic(spark, table, str(tmp_path))
    assert got.columns == table.columns
    assert [r for r in left(got) if r[0] in (None, 5)] == sorted(odd, key=str)


def test_one_copy_stays_whatever_the_ids(spark, docs):
    rows = [(None, "a"), (None, "a"), (5, "b"), (5, "b"), (6, "c"), (6, "c"), (7, "c"), (None, "c"), (8, "d"), (8, "a b")]
    assert left(corpus_pipeline.drop_copies(spark, docs(rows), "")) == sorted(
        [(None, "a"), (5, "b"), (7, "c"), (8, "d"), (8, "a b")], key=str)


def test_one_near_copy_stays_whatever_the_ids(spark, docs):
    a, b, c = (prose(200, i) for i in range(3))
    rows = [(None, a), (None, a + " x"), (5, b), (5, b), (6, b + " x"), (None, b + " y"), (5, c), (None, None), (None, "")]
    got = left(corpus_pipeline.drop_near_copies(spark, docs(rows), ""))
    assert len(got) == 5 and {(5, b), (5, c), (None, None), (None, "")} < set(got)


def test_contaminated_rows_go_whatever_their_id(spark, docs, tmp_path):
    item = prose(40, 1)
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = [(None, prose(30, 2)), (5, prose(30, 3)), (5, prose(30, 3))]
    got = corpus_pipeline.drop_contaminated(spark, docs(clean + [(None, item), (5, item), (5, item)]), str(tmp_path))
    assert left(got) == sorted(clean, key=str)


def test_columns_of_any_name_pass_through(spark):
    rows = spark.createDataFrame([(1, "a", 7, 8), (2, "a", 9, 10)], "doc_id bigint, text string, ROW_KEY int, row_key_ int")
    assert [tuple(r) for r in corpus_pipeline.drop_copies(spark, rows, "").collect()] == [(2, "a", 9, 10)]


def test_no_documents(spark, docs, tmp_path):
    spark.createDataFrame([(1, 1)], "doc_id bigint, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, prose(40, 1))], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs([]), str(tmp_path)).collect() == []


def test_all_rows_are_packed_whatever_their_id(spark, docs):
    rows = [(None, "a"), (None, "a"), (5, "b"), (5, "b")]
    assert corpus_pipeline.pack_sequences(spark, docs(rows), "").count() == 4
