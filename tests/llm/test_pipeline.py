"""The corpus pipeline over the small tables."""

import random

import corpus_pipeline
from tests.conftest import tables_dir


def test_no_scraps_of_repetitive_documents_are_left(spark):
    """All sentences are made up for the test."""
    rnd = random.Random(4)

    def prose(n):
        return " ".join("the" if rnd.random() < 0.1 else f"{rnd.choice('bdfgk')}{rnd.choice('aeiou')}n{rnd.randint(0, 999)}" for _ in range(n))

    passages = [prose(120) for _ in range(6)]
    sources = [f"{prose(90)}\n{p}\n{prose(90)}" for p in passages]
    mostly = [" ".join([prose(15), passages[i], prose(15), passages[i + 1], prose(40)]) for i in range(5)]
    once, short = f"{prose(200)} {passages[0]} {prose(200)}", f"{prose(20)} {passages[1]} {prose(20)}"
    docs = spark.createDataFrame(list(enumerate([*sources, *mostly, once, short])), "doc_id long, text string")
    left = {r.doc_id: r.text for r in corpus_pipeline.line_dedup(spark, docs, "").collect()}
    assert sorted(left) == [*range(6), 11]
    assert [left[i] for i in range(6)] == sources
    assert passages[0] not in left[11] and len(left[11].split()) > 380


def test_stages_keep_the_columns_and_the_last_packs_all_that_is_left(spark):
    tables = tables_dir("odd")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables)
        assert docs.columns == columns
        assert 0 < docs.count() <= before
    assert corpus_pipeline.run(spark, tables).select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
