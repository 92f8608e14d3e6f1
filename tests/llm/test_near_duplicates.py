"""Groups of near-duplicates against the comparison of all pairs."""

import random

import pytest

from vitalstream.llm.components import connected_components
from vitalstream.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups

LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def shingles(text):
    words = (text or "").translate(LOWER).encode().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    word = lambda: "".join(draw.choices("abcdefgh", k=4))
    out = []
    for _ in range(12):
        base = [word() for _ in range(draw.choice([6, 80, 200]))]
        for _ in range(8):
            copy = list(base)
            for _ in range(draw.randint(0, len(base) // 25 + 1)):
                copy[draw.randrange(len(copy))] = word()
            out.append(" ".join(copy))
    out += ["", None, " \t\n", "one", "ONE", "one two", "Éa b c d e", "éa b c d e", "w " * 30_000, "w w w w w"]
    draw.shuffle(out)
    return list(enumerate(out))


@pytest.mark.parametrize("block", [400_000, 500])
def test_groups_match_all_pairs(spark, rows, block):
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), block).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == expected(rows)


def test_null_ids_repeated_rows_and_clashing_columns(spark):
    text = "a b c d e f g"
    docs = spark.createDataFrame([(None, text, 1), (4, text, 2), (4, text, 2), (5, "h i j k l", 3)], "doc_id long, text string, family int")
    assert sorted(r.family for r in drop_near_duplicates(docs).collect()) == [2, 2, 3]


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}}
