"""Spelling variants against a comparison of all words."""

import random
from collections import Counter

import pytest

from tradeweave.llm.spelling import letter_runs, near_words, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i:] == b[i + 1 :] or a[i + 1 :] == b[i + 1 :]


def plain_variants(words, letters, least, ratio):
    counts = {w: n for w, n in Counter(w for w in words if w is not None and len(w) >= letters).items() if n >= least}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: v for w, v in best.items() if counts[v] >= ratio * counts[w]}
    rows = []
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        rows.append((w, form.get(w), root, n, len(near[w]), counts.get(form.get(w))))
    return sorted(rows, key=repr)


def vocabulary(seed):
    """Made-up words of few letters, so that many are near, some very long."""
    rng = random.Random(seed)
    stems = ["".join(rng.choice("aébc") for _ in range(rng.randint(2, 9))) for _ in range(120)] + ["z" * 400, "z" * 401, "y" + "z" * 399, "aaa", "aaaa", "aaaaa"]
    return [w for w in stems for _ in range(rng.choice([1, 2, 2, 5, 10, 50]))]


def frame(spark, words):
    return spark.createDataFrame([(w, 1.0, "x") for w in words], "word string, n double, form string").repartition(3)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_variants_equal_a_comparison_of_all_words(spark, seed):
    words = vocabulary(seed) + [None]
    found = spelling_variants(frame(spark, words), "word", least_letters=3, least_count=2, ratio=2)
    assert sorted((tuple(r) for r in found.collect()), key=repr) == plain_variants(words, 3, 2, 2)


def test_split_groups_lose_no_pair(spark):
    counted = spark.createDataFrame(list(Counter(vocabulary(4)).items()), "word string, n long")
    whole = sorted(tuple(r) for r in near_words(counted).collect())
    assert sorted(tuple(r) for r in near_words(counted, group_words=2).collect()) == whole
    assert len(whole) > 20


def test_forms_lead_over_several_steps(spark):
    chain = ["abcdef", "abcdeg", "abcdhg", "abcihg", "abjihg"]
    words = [w for i, w in enumerate(chain) for _ in range(5 * 2**i)]
    found = {r.word: r.root for r in spelling_variants(frame(spark, words), "word", ratio=2).collect()}
    assert found == dict.fromkeys(chain, chain[-1])


def test_no_words(spark):
    assert spelling_variants(frame(spark, []), "word").collect() == []


def test_letter_runs(spark):
    texts = spark.createDataFrame([("Éclair ABCDEFg-hijklm x\n" + "Q" * 5000,), ("",), (None,)], "text string")
    runs = [r[0] for r in texts.select(letter_runs(texts.text)).collect()]
    assert runs == [["Éclair", "abcdefg", "hijklm", "q" * 5000], [], None]
