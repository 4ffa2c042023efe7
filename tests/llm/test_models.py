"""Quality scores, domain rates and URL verdicts: held-out accuracy on the tables, and odd rows made up for the test."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendreport.llm.benchmark_leaks import documents_without_leaks
from trendreport.llm.mixing import document_rates, mixed_documents, mixing_rates
from trendreport.llm.quality_model import document_quality, good_documents, train_quality_model, with_quality
from trendreport.llm.url_model import RULES, judged_urls


def test_quality_is_right_on_documents_kept_from_training(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = document_quality(spark, folder).join(labels, "doc_id").where("held_out AND quality IS NOT NULL").collect()
    assert len(held_out) > 50
    assert sum(r.predicted == r.quality for r in held_out) / len(held_out) > 0.95


def test_every_text_has_a_score(spark):
    labelled = spark.createDataFrame([("good clear words", 1), ("bad bad bad", 0)] * 20, "text string, label int")
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, "good words", "c"), (4, "bad bad " * 50_000, "d")],
                                 "doc_id long, text string, score string")
    got = {r.row.doc_id: r.score for r in with_quality(docs, train_quality_model(labelled)).collect()}
    assert got[4] < 0.1 < 0.9 < got[3] and got[1] == got[2] and 0 <= got[1] <= 1
    assert with_quality(docs, train_quality_model(labelled.limit(0))).where("score = 0.5").count() == 4
    assert with_quality(docs.limit(0), train_quality_model(labelled)).count() == 0


def test_toxic_text_is_mixed_out_and_clean_text_stays(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    mean = {r.toxic: r.rate for r in document_rates(spark, folder).join(labels, "doc_id").where("quality = 1")
            .groupBy("toxic").agg(F.avg("rate").alias("rate")).collect()}
    assert mean[0] > 0.95 and mean[1] < 0.3


@pytest.mark.parametrize("most", [1.0, 8.0])
def test_rates_meet_the_target_shares(spark, most):
    labelled = spark.createDataFrame([("apple pear plum", "fruit"), ("car bus tram", "traffic")] * 30, "text string, domain string")
    docs = spark.createDataFrame([(i, "apple plum pear" if i % 4 else "bus tram car", "x") for i in range(400)] + [(900, None, "y"), (901, "", "z")],
                                 "doc_id long, text string, rate string")
    rated = mixing_rates(docs, labelled, {"fruit": 0.5, "traffic": 0.5} if most > 1 else {"fruit": 0.9, "traffic": 0.1}, most)
    tokens = {r.traffic: r.n for r in rated.groupBy(F.col("row.text").contains("bus").alias("traffic"))
              .agg(F.sum(F.col("rate") * F.col("n_tokens")).alias("n")).collect()}
    assert tokens[True] / (tokens[True] + tokens[False]) == pytest.approx(0.5 if most > 1 else 0.1, abs=0.03)
    assert rated.count() == 402 and rated.where("rate < 0 OR rate IS NULL OR copies > rate + 1").isEmpty()
    assert mixing_rates(docs.limit(0), labelled, {"fruit": 1.0, "traffic": 1.0}).count() == 0


@pytest.mark.parametrize("weights", [{"fruit": 0.7, "traffic": 0.2, "sport": 0.1}, {"fruit": 0.98, "traffic": 0.01, "sport": 0.01}])
def test_rates_are_the_least_squares_solution(spark, weights):
    words = {"fruit": "apple pear plum", "traffic": "car bus tram", "sport": "ball goal team"}
    labelled = spark.createDataFrame([(text, domain) for domain, text in words.items()] * 9, "text string, domain string")
    every = " ".join(words.values()).split()
    texts = [" ".join(every[(i * i + j * (1 + i % 4)) % 9] for j in range(1 + i % 7)) for i in range(80)]
    got = mixing_rates(spark.createDataFrame([(t,) for t in texts], "text string"), labelled, weights).collect()
    n, p, rate = (np.array([r[c] for r in got], float) for c in ("n_tokens", "probabilities", "rate"))
    share = np.array(list(weights.values()))
    present = n @ p
    target = present[0] * share / share[0]
    plain = np.ones(len(n))
    for _ in range(200_000):  # projected gradient steps of a fixed length on the rates themselves
        plain = np.clip(plain - 0.9 * (p @ (((n * plain) @ p - target) / present) + 1e-4 * (plain - 1)), 0, 1)
    assert np.abs(rate - plain).max() < 0.01
    assert not np.allclose(rate, 1)


@pytest.mark.parametrize("n_toxic", [1, 60])
def test_a_corpus_takes_no_toxic_text_and_all_clean_text(spark, tmp_path, n_toxic):
    # Texts and labels are made up for the test. The first 40 of either kind are labelled; one toxic text is under 1%.
    # The last text is toxic by its label alone.
    clean = [(i, f"we walked along the river and had tea number{i}") for i in range(240)]
    toxic = [(1000 + i, f"you are a vile stupid fool number{i}") for i in range(60)]
    labelled_only = [(2000, "we walked along the river and had tea")]
    spark.createDataFrame(clean + toxic + labelled_only, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(d, 1, int(d >= 1000)) for d, _ in clean[:40] + toxic[:40] + labelled_only],
                          "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame(clean + toxic[-n_toxic:] + labelled_only, "doc_id long, text string")
    assert sorted(map(tuple, mixed_documents(spark, docs, str(tmp_path)).collect())) == clean


def test_stages_return_the_columns_they_were_given(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for stage in (good_documents, mixed_documents):
        assert stage(spark, docs, folder).columns == docs.columns


def test_the_longest_rule_wins_and_other_urls_are_judged_by_their_characters(spark):
    urls = {
        "https://Example.COM/en/a?b": ("example.com", "/en/a", "example.com/en/", "block"),
        "http://www.example.com/en/a#b": ("www.example.com", "/en/a", "www.example.com/en/", "allow"),
        "http://m.www.example.com/en/": ("m.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://example.com/en": ("example.com", "/en", "com/", "allow"),
        "http://com": ("com", "", None, None),
        "http://a.net/es/x": ("a.net", "/es/x", "net/es/", "block"),
        "http://notnet/es/x": ("notnet", "/es/x", None, None),
        "no scheme.com/": ("", "", None, None),
        "": ("", "", None, None),
        "x\ny://HOST.org?q=://z/": ("host.org", "", None, None),
        "http://é.com/é?": ("é.com", "/é", "com/", "allow"),
    }
    rows = [(i, url, "clash") for i, url in enumerate([*urls, None])]
    got = {r.page_id: r for r in judged_urls(spark.createDataFrame(rows, "page_id long, url string, run string")).collect()}
    assert len(got) == len(rows)
    for i, want in enumerate([*urls.values(), ("", "", None, None)]):
        r = got[i]
        assert (r.host, r.path, r.rule) == want[:3]
        assert r.verdict == want[3] if want[3] else r.verdict in ("allow", "block")

    known = [(i, f"http://good{i}.com/news/{i}", "") for i in range(50)] + [(i, f"http://zzqx.net/es/zqzq{i}", "") for i in range(50, 100)]
    new = [(200, "http://good.org/news/1", ""), (201, "http://zzqx.example/es/zqzq7", ""), (201, "http://zzqx.example/es/zqzq7", "")]
    got = judged_urls(spark.createDataFrame(known + new, "page_id long, url string, run string"), RULES)
    assert sorted((r.page_id, r.verdict) for r in got.where("page_id >= 200").collect()) == [
        (200, "allow"), (201, "block"), (201, "block")]
    assert judged_urls(got.limit(0).select("page_id", F.lit("").alias("url"))).count() == 0


def test_stages_take_columns_of_any_name(spark, data_dir):
    """Names that the operators use themselves are nothing special in a table of documents."""
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").selectExpr("'x' AS row", "doc_id", "text", "7L AS toxic_id", "'y' AS hit")
    for kept in (good_documents(spark, docs, folder), documents_without_leaks(spark, docs, folder), mixed_documents(spark, docs, folder)):
        assert kept.columns == docs.columns
        assert 0 < kept.where("row = 'x' AND toxic_id = 7 AND hit = 'y'").count() <= docs.count()
