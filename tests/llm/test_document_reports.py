"""The reports over a whole table of documents, each column against a plain computation; all texts are made up."""

import collections
import hashlib
import re

import pytest
from pyspark.sql import functions as F

from listpanel.llm import decontaminate, licences, pii, quality, url_filter

TEXTS = {
    1: None,
    2: "",
    3: "Write to ann@example.org or +44 20 7946 0958 from 10.0.0.1, card 4111 1111 1111 1111.",
    4: "one two three " * 30 + "\nsame\nsame\n",
    5: "The MIT License and the Apache License; the MIT license again. " + " ".join(f"w{i}" for i in range(60)),
    6: " ".join(f"q{i}" for i in range(20)) + " tail",
    7: "x" * 200_000,
}
ITEMS = {"b": " ".join(f"Q{i}" for i in range(13)), "a": "q5 Q6", "c": "elsewhere", "d": None}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(ITEMS.items()), "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_personal_data_report(spark, tables):
    got = {r.doc_id: r for r in pii.document_personal_data(spark, tables).collect()}
    assert set(got) == set(TEXTS)
    text = TEXTS[3]
    spans = [(k, text.index(v), len(v)) for k, v in (("email", "ann@example.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+44 20 7946 0958"))]
    assert got[3].base_sha256 == sha(",".join(f"{k}:{a}:{a + n}" for k, a, n in spans))
    assert (got[3].n_email, got[3].n_ip, got[3].n_card, got[3].n_phone) == (1, 1, 1, 1)
    assert all(got[i].base_sha256 == sha("") and got[i].spans == "" for i in (1, 2, 4, 7))


def test_contamination_report(spark, tables):
    got = {r.doc_id: tuple(r)[1:] for r in decontaminate.document_contamination(spark, tables).collect()}
    assert got[6] == (21, 13, 2, sha("a,b"), True)
    assert got[1] == got[2] == (0, 0, 0, sha(""), False)
    assert got[7] == (1, 0, 0, sha(""), False)


def test_quality_report(spark, tables):
    got = {r.doc_id: r for r in quality.document_quality(spark, tables).collect()}
    for i, text in TEXTS.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if line.strip()]
        want = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words) == want
        assert got[i].base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (got[i].base_failed and got[i].kept)


def test_licence_report(spark, tables):
    got = {r.doc_id: r for r in licences.document_licences(spark, tables).collect()}
    r = got[5]
    assert (r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) == (3, 1, 8, "apache,mit", "apache,mit")
    assert (got[1].n_base, got[1].first_word, got[1].labels) == (0, None, "")


def test_reports_of_no_documents(spark, tables, tmp_path):
    empty = str(tmp_path)
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    for report in (pii.document_personal_data, decontaminate.document_contamination, quality.document_quality, licences.document_licences):
        assert report(spark, empty).collect() == []
    pages = spark.createDataFrame([], "page_id long, url string")
    assert url_filter.judge_urls(pages).collect() == []


def test_training_urls_are_those_of_the_lowest_hashes(spark, monkeypatch):
    pages = spark.range(6000).select(F.concat(F.lit("h"), F.col("id") % 3000).alias("host"), F.lit("/x").alias("path"), F.when(F.col("id") % 2 == 0, "allow").otherwise("block").alias("verdict"))
    seen = []

    class Kept:
        def __init__(self, stages):
            pass

        def fit(self, data):
            seen.extend(r.grams for r in data.collect())

    monkeypatch.setattr(url_filter, "Pipeline", Kept)
    url_filter.fit_url_model(pages, max_rows=100)
    want = pages.distinct().orderBy(F.xxhash64("host", "path")).limit(100).select(url_filter.character_grams(F.concat("host", "path"))).collect()
    assert sorted(seen) == sorted(r[0] for r in want)
