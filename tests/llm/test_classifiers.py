"""Trained operators: held-out accuracy on the sample tables, and defined results for odd rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cinesim.llm.line_labels import base_counts, content_decisions, decode, keep_content
from cinesim.llm.quality import FactorisationMachine, features, quality_scores, score_quality
from cinesim.llm.texts import read_labels
from cinesim.llm.toxicity import score_toxicity, toxicity_scores
from cinesim.llm.url_filter import filter_urls, judged_urls


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.mark.parametrize("job, label, least", [(score_quality, "quality", 0.95), (score_toxicity, "toxic", 0.9)])
def test_held_out_accuracy(spark, folder, job, label, least):
    rows = job(spark, folder).where("held_out").join(read_labels(spark, folder), "doc_id")
    right, n = rows.agg(F.avg((F.col("predicted") == F.col(label)).cast("double")), F.count(F.lit(1))).first()
    assert n > 50 and right >= least


def test_good_documents_are_kept(spark, folder):
    rows = keep_content(spark, folder).where("not base_failed").join(read_labels(spark, folder), "doc_id")
    right = {r.quality: r.right for r in rows.groupBy("quality").agg(F.avg((F.col("quality") == F.col("kept").cast("int")).cast("double")).alias("right")).collect()}
    assert right[1] >= 0.97 and right[0] >= 0.9


@pytest.mark.parametrize("operator", [quality_scores, toxicity_scores, content_decisions])
def test_odd_rows_and_no_rows(spark, odd_documents, no_documents, operator):
    labels = spark.createDataFrame([(1, 1, 1), (7, 0, 0), (5, 0, 1), (None, 1, None)], "doc_id long, quality int, toxic int")
    rows = operator(odd_documents, labels).collect()
    assert len(rows) == odd_documents.count()
    assert len({r[1:] for r in rows if r.doc_id == 1}) == 1
    if "score" in rows[0]:
        assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7) for r in rows)
    assert operator(no_documents, labels.limit(0)).collect() == []


def test_pairs_are_summed_in_linear_time():
    import numpy as np

    rng = np.random.default_rng(1)
    ids, x = features("some words # here\nsome words")
    size = int(ids.max()) + 1
    model = FactorisationMachine(0.3, rng.normal(size=size), rng.normal(size=(size, 4)) / 4)
    pairs = sum(model.factors[i] @ model.factors[j] * a * b for k, (i, a) in enumerate(zip(ids, x)) for j, b in zip(ids[k + 1 :], x[k + 1 :]))
    margin = 0.3 + sum(model.weights[i] * a for i, a in zip(ids, x)) + pairs
    assert model.score("some words # here\nsome words") == pytest.approx(1 / (1 + np.exp(-margin)), abs=1e-6)


def test_viterbi_finds_the_best_of_all_labellings():
    from itertools import product

    import numpy as np

    rng = np.random.default_rng(3)
    for n in (1, 2, 7):
        scores, steps = rng.normal(size=n), rng.normal(size=(2, 2))
        value = lambda y: sum(s for s, on in zip(scores, y) if on) + sum(steps[a, b] for a, b in zip(y, y[1:]))
        assert value(decode(scores, steps).tolist()) == pytest.approx(max(map(value, product((0, 1), repeat=n))))


def test_base_counts():
    text = "a b c d e f a b c d e\nñ #1\n\nñ #1\n"
    assert base_counts(text) == (15, 17, 2, 1, 10)
    assert base_counts("") == (0, 0, 0, 0, 0)


def test_url_rules_and_trees(spark, folder):
    urls = ["https://A.Example.NET/en/1", "http://x.net/", "http://x.net", "https://example.com/de/?q=1", "ftp://q.org/fr/a#b", "no url", None, "http://example.org/it"]
    rows = {r.page_id: r for r in judged_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}
    assert [rows[k].rule for k in range(8)] == ["example.net/en/", "net/", None, "example.com/de/", "org/fr/", None, None, None]
    assert [rows[k].verdict for k in (0, 1, 3, 4)] == ["allow", "block", "block", "allow"]
    assert (rows[0].host, rows[0].path, rows[6].host, rows[5].path) == ("a.example.net", "/en/1", "", "")
    ruled = filter_urls(spark, folder).where("rule in ('example.com/de/', 'org/fr/')")
    assert ruled.where((F.col("block_score") >= 0.5) != (F.col("verdict") == "block")).count() <= 0.1 * ruled.count()


def test_frequent_urls_do_not_fill_the_training_sample(spark):
    urls = [f"http://a{i}.net/{i}" for i in range(30) for _ in range(40)] + [f"http://example.net/en/{i}/{i}" for i in range(8)] + ["http://other.com/x"]
    rows = judged_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), sample_rows=20)
    assert rows.where("rule is null").first().block_score > 0
