from quarry.llm import exact, queries
from quarry.sources.tables import read_table
from tests.compare import assert_same_rows


def test_matches_sql_on_the_table(spark, sf, duck):
    duck.execute(f"CREATE OR REPLACE VIEW documents AS SELECT * FROM read_parquet('{sf}/documents.parquet')")
    assert_same_rows(queries.exact_copies(spark, sf), duck, queries.EXACT_COPIES_SQL)


def test_keeps_one_row_of_each_text_and_remembers_it(spark, documents):
    index = exact.new_index(spark)
    docs = documents(["a", "b", "a", None, "", "A", (9, "z"), (9, "z"), (None, "n"), (None, "n"), (None, "b")])
    kept = exact.keep_distinct(docs, index, "first")
    assert kept.columns == docs.columns
    got = kept.select("doc_id", "text").collect()
    assert sorted((r.text or "", r.doc_id if r.doc_id is not None else -1) for r in got) == [
        ("", 4), ("A", 5), ("a", 2), ("b", 1), ("n", -1), ("z", 9)]
    later = exact.keep_distinct(documents(["a", "new"]), index, "second")
    assert [r.text for r in later.collect()] == ["new"]
    assert index.rows().count() == 7


def test_a_batch_that_failed_can_run_again(spark, documents):
    index = exact.new_index(spark)
    exact.keep_distinct(documents(["old"]), index, "monday")
    docs = documents(["a", "b", "a", "old"])
    for _ in range(2):  # the first result is never written
        kept = exact.keep_distinct(docs, index, "tuesday")
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, "b"), (2, "a")]
    assert exact.keep_distinct(docs, index, "wednesday").count() == 0
    assert index.rows().count() == 3


def test_empty_table(spark, documents):
    index = exact.new_index(spark)
    none = documents(["x"]).limit(0)
    index.add(none)
    assert exact.judge(none, index).count() == 0
    assert exact.keep_distinct(none, index, "none").count() == 0
