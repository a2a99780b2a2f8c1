"""Spelling variants against brute force over made-up words."""

from __future__ import annotations

import itertools
import random
import re
import zlib
from collections import Counter

from closebook.llm import spelling
from tests.llm.test_duplicates import lower

RUNS = "[A-Za-zÀ-ÿ]+"


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected_variants(counts: dict[str, int]) -> set[tuple]:
    near = {w: [o for o in counts if o != w and one_apart(w, o)] for w in counts}
    best = {w: min(near[w], key=lambda o: (-counts[o], o)) for w in counts if near[w]}
    form = {w: o for w, o in best.items() if counts[o] >= 5 * counts[w]}
    found = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        found.add((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    return found


def test_variants(spark):
    source = random.Random(4)
    # Made-up words over few letters, so that many are near; one is very long.
    words = {"".join(source.choices("abé", k=source.randint(1, 7))) for _ in range(300)} | {"a" * 5000, "a" * 4999}
    counts = {word: 5 ** source.randint(0, 6) for word in words}
    rows = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(5)
    assert {tuple(r) for r in spelling.spelling_variants(rows).collect()} == expected_variants(counts)


def test_node_numbers(spark):
    """Equal beginnings share a number, also across sorted ranges, and different ones never do."""
    words = sorted({"".join(p) for n in range(1, 5) for p in itertools.product("abc", repeat=n)} | {"z", "zé"})
    rows = spark.createDataFrame([(w,) for w in words], "word string").repartition(7)
    beginnings, numbers = {}, {}
    for row in spelling.number_nodes(rows, "word", "path").collect():
        assert len(row.path) == len(row.word) + 1
        for i, number in enumerate(row.path):
            assert beginnings.setdefault(number, row.word[:i]) == row.word[:i]
            assert numbers.setdefault(row.word[:i], number) == number


def test_word_counts(documents, texts):
    expected = Counter(run for _, text in texts for run in re.findall(RUNS, lower(text)))
    found = {r.word: r.n for r in spelling.word_counts(documents, least_letters=1).collect()}
    assert found == expected


def test_planted_misspellings(documents, texts):
    expected = Counter()
    for doc, text in texts:
        for run in re.findall(RUNS, lower(text)):
            h = zlib.crc32(f"{doc}:{run}".encode())
            if h % 7 == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            if len(run) >= 3:
                expected[run] += 1
    found = {r.word: r.n for r in spelling.word_counts(documents, least_letters=3, typo_rate=7).collect()}
    assert found == expected


def test_signs_and_empty_tables(spark, no_documents):
    # The multiplication sign lies in the range of letters, a letter beyond it and a curly quote do not.
    rows = spark.createDataFrame([(None, "ab×CDāef’gh")], "doc_id long, text string")
    assert {r.word for r in spelling.word_counts(rows, 1).collect()} == {"ab×cd", "ef", "gh"}
    assert spelling.spelling_variants(spelling.word_counts(no_documents)).count() == 0
