"""Collocations against counting every phrase in plain Python."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from vitalstream.llm import phrases
from vitalstream.llm.phrases import collocations


def plain(rows, least, top, longest=5):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        candidates = [p for p in f if len(p) > 1 and f[p] >= least]
        scored = []
        for p in candidates:
            if any(len(q) > len(p) and f[q] >= f[p] and any(q[i:i + len(p)] == p for i in range(len(q))) for q in candidates):
                continue
            score, cut = min((1000 * f[p] * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(out)


def made_up(count, seed):
    pick = random.Random(seed)
    parts = ["New York", "new", "york", "of the", "a", "b", "a b c", "É", "é", "out of the blue", "x\x00y", "漢 字", ", ", ". ", "\n", "\t", "  ", "!"]
    return [(" ".join(pick.choices(parts, k=pick.randrange(30))), pick.choice(["en", "en", "en", "fr", None])) for _ in range(count)]


def test_equals_plain_counting(spark):
    rows = [*made_up(400, 1), (None, "en"), ("", "fr"), ("a " * 5000, "en"), ("same words here", "fr"), ("same words here", "fr")]
    table = spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "1 as n", "'x' as phrase", "2 as block")
    for least, top in ((2, 2000), (8, 5)):
        found = sorted(map(tuple, collocations(table.repartition(3), least=least, top=top).collect()))
        assert found == plain(rows, least, top)


def test_rare_phrases_let_through_are_dropped(spark, monkeypatch):
    rows = made_up(200, 2)
    monkeypatch.setattr(phrases, "_bitmap", lambda frequent: np.full(phrases._SLOTS // 8, 255, np.uint8))
    table = spark.createDataFrame(rows, "text string, lang string")
    assert sorted(map(tuple, collocations(table, least=8, top=50).collect())) == plain(rows, 8, 50)


def test_next_length_shuffles_nothing(spark):
    relation = phrases.word_occurrences(spark.createDataFrame([("a b. b a b c", "en"), ("a b", "fr")], "text string, lang string"))
    frequent = spark.createDataFrame([("en", "a"), ("en", "b")], "lang string, phrase string")
    longer = phrases._longer(relation, frequent)
    plan = longer._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan
    found = {(row.lang, phrase): n for row in longer.collect() for phrase, n in zip(row.phrases, row.counts, strict=True)}
    assert found == {("en", "a b"): 2, ("en", "b a"): 1}


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
