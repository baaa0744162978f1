import random
import re

import pytest

from propensity.llm import spelling


def _one_edit(a, b):
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a[k + 1 :] == b[k + 1 :] if len(a) == len(b) else a[k:] == b[k + 1 :]


def _expected(counts, min_length=5, min_count=3):
    words = {w: n for w, n in counts.items() if w and len(w) >= min_length and n >= min_count}
    form, rows = {}, {}
    for w, n in words.items():
        near = sorted((-m, o) for o, m in words.items() if _one_edit(w, o))
        form[w] = near[0][1] if near and -near[0][0] >= 2 * n else None
        rows[w] = n, len(near)
    out = []
    for w, (n, n_near) in rows.items():
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, n, n_near, words.get(form[w])))
    return sorted(out)


@pytest.fixture(scope="module")
def counts():
    """Made-up words over few letters, each with some misspellings; counts have many ties."""
    draw = random.Random(5)
    letters, made = "abcdeéßstn", {"aaaaa": 3, "aaaaaa": 6, "aaaaaaa": 12, "aaaaaaaa": 24, "tiny": 90, "rarely": 2}
    for _ in range(250):
        word = "".join(draw.choice(letters) for _ in range(draw.randrange(4, 12)))
        made[word] = draw.randrange(2, 200)
        for _ in range(3):
            at, new = draw.randrange(len(word)), draw.choice(letters)
            made[draw.choice([word[:at] + word[at + 1 :], word[:at] + new + word[at:], word[:at] + new + word[at + 1 :]])] = draw.choice([2, 3, 5, 50])
    return made


def test_variants_equal_comparing_all_pairs(spark, counts):
    table = spark.createDataFrame([*counts.items(), (None, 9)], "word string, n bigint")
    assert sorted(map(tuple, spelling.spelling_variants(table).collect())) == _expected(counts)


def test_words_one_edit_apart_share_a_signature(counts):
    words = sorted(counts)
    signed = [set() for _ in words]
    for role, found in spelling.signatures(words):
        for own, signature in zip(signed, found.tolist()):
            own.add((role, signature))
    met = {spelling.EQUAL: spelling.EQUAL, spelling.SHORTER: spelling.LONGER, spelling.LONGER: spelling.SHORTER}
    near = [(a, b) for a in range(len(words)) for b in range(a) if _one_edit(words[a], words[b])]
    assert len(near) > 500
    assert all(any((met[role], signature) in signed[b] for role, signature in signed[a]) for a, b in near)


def test_words_are_runs_of_latin_letters(spark, odd_docs, no_docs):
    docs = odd_docs.select("text").unionByName(spark.createDataFrame([("ÉTÉ Été x÷y don't ab1cd ŝi",)], "text string"))
    found = dict(map(tuple, spelling.count_words(docs).collect()))
    assert (found["ÉtÉ"], found["Été"], found["x÷y"], found["don"], found["ab"], found["i"]) == (1, 1, 1, 1, 1, 1)
    assert found["w"] == sum(len(re.findall("w[0-9]", r.text or "")) for r in odd_docs.collect()) and found["word"] == 1
    assert spelling.spelling_variants(spelling.count_words(no_docs)).collect() == []
