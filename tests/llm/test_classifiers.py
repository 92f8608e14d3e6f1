"""Held-out accuracy of the quality and language models, licence notices and archive revisits."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from vitalstream.llm.language import identify_languages
from vitalstream.llm.licenses import TEMPLATES, align, closest, find_notice, notices_in, scan_licenses, words_of
from vitalstream.llm.quality import fit_quality, isotonic
from vitalstream.llm.revisits import canonical_url, resolve_revisits


def prose(draw, letters="aeinrst"):
    return "\n".join(" ".join("".join(draw.choices(letters, k=draw.choice([2, 3, 5, 8]))) for _ in range(20)) + "." for _ in range(4))


def test_quality_separates_junk_it_has_not_seen(spark):
    draw = random.Random(1)
    good = [prose(draw) for _ in range(150)]
    junk = [" ".join(w + draw.choice(["%%%", "###"]) for w in prose(draw).split()) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, i % 2) for i, t in enumerate(x for pair in zip(junk, good, strict=True) for x in pair)],
                                 "doc_id long, text string, quality int")
    model = fit_quality(docs, docs.where("doc_id < 200").select("doc_id", "quality"))
    held_out = docs.where("doc_id >= 200").select("quality", (model.score(F.col("text")) >= 0.3).cast("int").alias("good"))
    assert held_out.where("quality = good").count() >= 95
    odd = spark.createDataFrame([(None,), ("",), (" \n ",), ("x " * 50_000,)], "text string")
    assert all(0 <= r.s <= 1 for r in odd.select(model.score(F.col("text")).alias("s")).collect())
    nothing = fit_quality(docs, docs.limit(0))
    assert {r.s for r in odd.select(nothing.score(F.col("text")).alias("s")).collect()} == {0.5}


def test_isotonic_levels_rise_and_keep_the_mean():
    raw, level = isotonic([1, 2, 3, 4], [0, 1, 0, 1], [1, 1, 1, 1])
    assert list(level) == [0, 0.5, 1] and list(raw) == [1, 2.5, 4]


def test_language_from_text_markup_and_host(spark):
    draw = random.Random(2)
    letters = {"aa": "abcde", "bb": "vwxyz"}
    texts = spark.createDataFrame([(i, prose(draw, letters[k]), k) for i, k in enumerate(["aa", "bb"] * 30)], "doc_id long, text string, lang string")
    page = lambda lang, text: f"<html lang='{lang}'><script>abcde</script><p>{text}</p>"
    rows = [(i, f"http://{k}.example/{i}", page(k, prose(draw, letters[k]))) for i, k in enumerate(["aa", "bb"] * 20)]
    rows += [(100, "http://aa.example/x", None), (101, "http://bb.example/y", ""), (102, None, page("aa", "")), (103, "", page("bb", prose(draw, "abcde")))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.lang for r in identify_languages(pages, texts).collect()}
    assert found == {**{i: k for i, k in enumerate(["aa", "bb"] * 20)}, 100: "aa", 101: "bb", 102: "aa", 103: "aa"}
    assert {r.lang for r in identify_languages(pages, texts.limit(0)).collect()} == {None}
    assert identify_languages(pages.limit(0), texts).count() == 0


def test_notices_are_found_when_changed_repeated_or_late(spark):
    filler = "some other words " * 5_000
    texts = {1: filler + TEMPLATES["apache-2.0"], 2: (TEMPLATES["mit"] + "\n") * 3, 3: TEMPLATES["mit-grant"].replace("hereby", "now"),
             4: "the license of a version", 5: None, 6: "", 7: "Version 2.0 the Apache under License licensed"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, license string")
    found = {(r.doc_id, r.license): (round(r.coverage, 2), r.first_word) for r in scan_licenses(docs).collect()}
    assert found == {(1, "apache-2.0"): (1, 15_000), (2, "mit"): (1, 0), (3, "mit-grant"): (0.97, 0)}


@pytest.mark.parametrize("text", ["Released under the MIT Licence.", "Dieses Werk: Released under MIT License.",
                                  "of the license: released under the MIT, released under the MIT, under the terms"])
def test_notices_may_lack_a_fifth_of_their_words(text):
    assert {coverage for coverage, *_ in find_notice(words_of(text), words_of(TEMPLATES["mit"]), 0.8)} == {0.8}
    assert find_notice(words_of(text.replace("under", "by")), words_of(TEMPLATES["mit"]), 0.8) == set()


def test_common_licences_are_told_apart():
    wanted = {name: words_of(text) for name, text in TEMPLATES.items()}
    names = lambda text: {name for name, *_ in notices_in(words_of(text), wanted, 0.8)}
    for name, text in TEMPLATES.items():
        assert names(f"Some words before. {text} And some after.") == {name}
    assert {"gpl-2.0-or-later", "lgpl-3.0", "agpl-3.0", "mpl-2.0", "isc", "cc-by-4.0"} <= set(TEMPLATES)
    assert names("Licensed under CC BY-NC 4.0. Licensed under CC BY 4.0.") == {"cc-by-nc-4.0", "cc-by-4.0"}
    assert names(TEMPLATES["lgpl-3.0-or-later"] + TEMPLATES["gpl-3.0-or-later"].replace("program", "file")) == {"lgpl-3.0-or-later", "gpl-3.0-or-later"}


def test_alignment_rises_in_both():
    assert align(list("xaybzc"), list("abc")) == [(1, 0), (3, 1), (5, 2)]
    assert len(align(list("cab"), list("abc"))) == 2
    assert closest(list("xabxcabcy"), list("abc"), 2) == (3, 5, 8)


@pytest.mark.parametrize("slice_seconds", [10, 86_400])
def test_revisits_refer_to_the_latest_earlier_response(spark, slice_seconds):
    at = lambda s: dt.datetime(2024, 1, 1, 0, 0, s)
    rows = [(1, "http://A.example/p", at(1), 200, {"ETag": "x", "Type": "t", "Date": "1"}), (2, "https://a.example:443/p#f", at(5), 304, {"etag": "W/x", "date": "5"}),
            (3, "http://a.example/p", at(20), 200, {"ETag": "y"}), (4, "http://a.example/p", at(40), 304, {"ETag": "x"}),
            (5, "http://a.example/p", at(41), 304, None), (6, "http://a.example/q", at(50), 304, {}), (7, None, at(3), 304, {}), (8, "http://a.example/p", None, 304, {})]
    found = {r.record_id: (r.refers_to, r.outcome, r.headers) for r in resolve_revisits(
        spark.createDataFrame(rows, "record_id long, url string, time timestamp, status int, headers map<string,string>"), slice_seconds).collect()}
    assert found == {2: (1, "resolved", {"etag": "W/x", "type": "t", "date": "5"}), 4: (3, "changed", None), 5: (3, "resolved", {"etag": "y"}),
                     6: (None, "missing", None), 7: (None, "missing", None), 8: (None, "missing", None)}


def test_captures_without_url_do_not_answer_each_other(spark):
    at = lambda s: dt.datetime(2024, 1, 1, 0, 0, s)
    rows = [(1, None, at(1), 200, {"ETag": "x"}), (2, None, at(2), 304, {"ETag": "x"}), (2, None, at(1), 200, {"ETag": "x"})]
    found = resolve_revisits(spark.createDataFrame(rows, "record_id long, url string, time timestamp, status int, headers map<string,string>"))
    assert [tuple(r) for r in found.collect()] == [(2, None, None, "missing", None)]


def test_canonical_urls(spark):
    urls = {"HTTP://Ex.org": "ex.org/", "https://ex.org:443/A?b=1#c": "ex.org/A?b=1", "http://ex.org:8080/": "ex.org:8080/", "": "/"}
    table = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {r.url: r.c for r in table.select("url", canonical_url(F.col("url")).alias("c")).collect()} == urls


def test_of_header_names_in_several_cases_the_last_counts(spark):
    # maps built in SQL keep the order of their entries
    captures = spark.sql("""SELECT 1L AS record_id, 'http://a/' AS url, timestamp '2026-01-01' AS time, 200 AS status,
                                   map('Set-Cookie', 'x', 'set-cookie', 'y', 'ETag', '1') AS headers
                            UNION ALL SELECT 2, 'http://a/', timestamp '2026-01-02', 304, map('etag', '0', 'ETAG', '1')""")
    found = resolve_revisits(captures).first()
    assert (found.outcome, found.headers) == ("resolved", {"set-cookie": "y", "etag": "1"})


def test_tiny_shares_of_very_many_rows_are_not_empty(spark):
    from vitalstream.llm.common import sampled
    assert spark.range(1000).where(sampled("id", 1.0)).count() == 1000
    assert 400 < spark.range(1000).where(sampled("id", 0.5)).count() < 600
    bound = spark.range(1).select(sampled("id", 1e-9))._jdf.queryExecution().analyzed().toString()
    assert str(round(1e-9 * 2**64) - 1 - 2**63) in bound
