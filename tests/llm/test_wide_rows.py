"""Joins of wide rows with lists of ids against plain joins, and how many rows they shuffle."""

from powerpanel.llm.wide_rows import _marked, having, without


def test_rows_are_those_of_plain_joins(spark):
    rows = spark.createDataFrame([(i % 500, f"text {i}") for i in range(600)] + [(None, "no id")], "doc_id long, text string")
    for wanted in ([3, 3, 77, 499, 1000], [], list(range(500)), [None, 5]):
        ids = spark.createDataFrame([(i,) for i in wanted], "doc_id long")
        for ours, kind in ((having, "left_semi"), (without, "left_anti")):
            assert sorted(map(str, ours(rows, ids, "doc_id").collect())) == sorted(map(str, rows.join(ids, "doc_id", kind).collect()))


def test_few_texts_reach_the_join(spark):
    rows = spark.range(20_000).selectExpr("id as doc_id", "repeat('x', 10) as text")
    ids = spark.range(0, 20_000, 1000).withColumnRenamed("id", "doc_id")
    # What is joined are the rows that the first filter leaves: the twenty wanted ones and perhaps a few by chance.
    assert 20 <= _marked(rows, ids, "doc_id").filter("_maybe").count() < 60
