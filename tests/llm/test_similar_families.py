"""Near duplicates in families of similar texts, where most documents of a bucket are no duplicates of its centre."""

import random

import plain
import pytest

from eventlens.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups


def families(seed: int) -> list[tuple[int, str]]:
    """Made-up texts: variants of a few templates, half of them with a copy that differs in a few more words."""
    draw = random.Random(seed)
    texts = []

    def changed(words: list[str], n: int) -> list[str]:
        words = list(words)
        for at in draw.sample(range(len(words)), n):
            words[at] = f"new{draw.randrange(10**6)}"
        return words

    for _ in range(8):
        template = [f"w{draw.randrange(5000)}" for _ in range(120)]
        for i in range(150):
            texts.append(variant := changed(template, draw.randint(2, 8)))
            if i % 2:
                texts.append(changed(variant, draw.randint(1, 3)))
    draw.shuffle(texts)
    return [(i, " ".join(words)) for i, words in enumerate(texts)]


@pytest.mark.parametrize("width, percent", [(3, 85), (5, 80)])
def test_links_in_similar_families_are_found(spark, width, percent):
    docs = families(width)
    sets = {i: plain.shingles(text, width) for i, text in docs}
    links = []
    for i, a in sets.items():
        for j, b in sets.items():
            both = len(a & b) if i < j else 0
            if both and 100 * both >= percent * (len(a) + len(b) - both):
                links.append((i, j))
    table = spark.createDataFrame(docs, "doc_id long, text string")
    root = {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(table, width, percent / 100).collect()}
    lost = sum(root[i] != root[j] for i, j in links)
    print("links", len(links), "lost", lost)
    assert len(links) > 400 and lost <= 0.01 * len(links)


def test_no_link_is_lost(spark):
    docs = families(3)
    table = spark.createDataFrame(docs, "doc_id long, text string")
    found = near_duplicate_groups(table, 3, 0.85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == plain.groups(docs, 3, 85)


def test_one_text_of_each_group_is_left(spark):
    docs = families(11)
    table = spark.createDataFrame(docs, "doc_id long, text string")
    left = {r["doc_id"] for r in drop_near_duplicates(table).collect()}
    assert left == {i for i, (_, first) in plain.groups(docs, 5, 80).items() if i == first}
