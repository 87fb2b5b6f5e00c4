import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bonusgrid.llm import language, quality, queries, url_filter
from bonusgrid.llm.url_filter import Rule


def test_held_out_quality(spark, medium):
    rows = queries.document_quality(spark, medium).join(
        spark.read.parquet(f"{medium}/labels.parquet"), "doc_id").where("held_out").collect()
    for kind in (0, 1):
        own = [r.predicted == kind for r in rows if r.quality == kind]
        assert sum(own) >= 0.95 * len(own) > 0
    assert all(zlib.crc32(str(r.doc_id).encode()) % 3 == 1 for r in rows)


def test_quality_of_odd_rows(spark, documents, odd_rows):
    labels = spark.createDataFrame([(4, 0), (5, 0), (8, 1), (11, 1), (3, None), (None, 1), (99, 0)], "doc_id long, quality int")
    for known in (labels, labels.where("quality = 1"), labels.where("quality = 7")):
        score = quality.quality_score(spark, quality.train(documents(odd_rows), known))
        rows = documents(odd_rows).select(score(F.col("text")).alias("score")).collect()
        assert len(rows) == len(odd_rows) and all(0 <= r.score <= 1 for r in rows)
    assert documents([]).select(score(F.col("text"))).count() == 0


def test_held_out_languages(spark, medium):
    found = queries.document_languages(spark, medium).join(
        spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert sum(r.lang_pred == r.lang for r in found) >= 0.98 * len(found) > 0


def test_language_of_odd_rows(spark, documents, odd_rows):
    table = documents(odd_rows).withColumn("lang", F.expr("case when doc_id < 7 then 'aa' when doc_id < 12 then 'bb' end"))
    for known in (table, table.where("lang is null")):
        found = language.language(spark, language.train(known))
        rows = table.select("text", found(F.col("text")).alias("found")).collect()
        for r in rows:
            lettered = any(c.isalpha() for c in r.text or "")
            assert lettered or (r.found.nearest is None and r.found.likeness == 0 and not r.found.accepted)
            assert 0 <= r.found.likeness <= 1


# Made-up addresses.
URLS = ["http://Good.org/news/1?x=http://a", "HTTPS://sub.good.org/", "http://good.org", "http://bad.org/ads/9#t",
        "http://notgood.org/news/2", "ftp://u:p@bad.org:80/ads/", "no address", "", None, "://x/y", "http://ok.bad.org/free/1"]


def test_rules_decide_first(spark):
    rules = [Rule("allow", "good.org"), Rule("block", "bad.org"), Rule("allow", "bad.org", "/free/")]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    rows = {r.page_id: r for r in url_filter.judge_urls(pages, rules).select("page.page_id", "host", "path", "rule",
                                                                            "verdict").collect()}
    assert [rows[i].rule for i in range(len(URLS))] == [
        "good.org/", "good.org/", None, "bad.org/", None, None, None, None, None, None, "bad.org/free/"]
    assert [rows[i].host for i in range(7)] == [
        "good.org", "sub.good.org", "good.org", "bad.org", "notgood.org", "u:p@bad.org:80", ""]
    assert rows[0].path == "/news/1" and rows[3].path == "/ads/9" and rows[2].path == "" and rows[9].host == "x"
    assert {r.verdict for r in rows.values()} <= {"allow", "block"}
    assert url_filter.judge_urls(pages.where("page_id < 0"), rules).count() == 0


@pytest.mark.parametrize("both", [True, False])
def test_models_tell_urls_apart(spark, both):
    known = [(f"http://news.org/article/{i}", True) for i in range(60)]
    known += [(f"http://shop.biz/buy-cheap/{i}", False) for i in range(60)] * both
    model = url_filter.train(spark.createDataFrame(known + [(None, True), ("x", None)], "url string, accepted boolean"))
    if both:
        assert model.difference(b"http://news.org/article/977") > model.border > model.difference(b"http://shop.biz/buy-cheap/977")
    else:
        assert model.border == 0


def test_url_models_count_exactly(spark):
    draw = random.Random(5)
    known = [("".join(draw.choices("abcdefghijklmnopqrstuvwxyz0123456789/", k=60)), k % 2 == 0) for k in range(3000)]  # made up
    seen, contexts = Counter(), Counter()
    sequences = lambda url: [(n, text[k - n: k], text[k]) for text in ["\0" * 6 + url + "\0"]
                             for k in range(6, len(text)) for n in range(7)]
    for url, accepted in known:
        for n, before, last in sequences(url):
            seen[accepted, before, last] += 1
            contexts[accepted, before] += 1
    url, rates = known[0][0][:30] + known[1][0][:30], []
    for kind in (False, True):
        rate = 0.0
        for n, before, last in sequences(url):
            likely = 1 / 256 if n == 0 else likely
            likely = (seen[kind, before, last] + 2 * likely) / (contexts[kind, before] + 2)
            rate += math.log(likely) * (n == 6) / (len(url) + 1)
        rates.append(rate)
    model = url_filter.train(spark.createDataFrame(known, "url string, accepted boolean"))
    assert model.difference(url.encode()) == pytest.approx(rates[1] - rates[0], abs=1e-6)
