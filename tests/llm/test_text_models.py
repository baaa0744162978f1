"""Language, toxicity and quality models on small made-up corpora, and the counts behind the rules."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from propensity.llm import language, quality, rules, toxicity
from propensity.llm.textstats import Page
from tests.llm.conftest import odd_texts

SYLLABLES = {"aa": ["ka", "to", "ri", "mu"], "bb": ["schle", "vor", "gen", "über"], "cc": ["çion", "eau", "lle", "ñe"]}


def prose(lang, seed, n=80):
    draw = random.Random(f"{lang}{seed}")
    word = lambda: "".join(draw.choice(SYLLABLES[lang]) for _ in range(draw.randint(1, 3)))
    return ". ".join(" ".join(word() for _ in range(8)) for _ in range(n // 8)) + "."


def test_language_of_plain_and_mixed_texts(spark, odd_docs, no_docs):
    rows = [(prose(lang, k), lang) for lang in SYLLABLES for k in range(40)]
    model = language.learn_languages(spark.createDataFrame([*rows, (None, "aa"), ("x", None)], "text string, lang string"))
    assert model.languages == ["aa", "bb", "cc"]
    tests = [(prose(lang, k), lang) for lang in SYLLABLES for k in range(100, 120)]
    tests += [(prose("aa", 1, 160) + prose("bb", 1), "aa"), (None, "und"), ("", "und"), ("12 !! 3", "und")]
    found = spark.createDataFrame(tests, "text string, want string").withColumn("got", language.identify(F.col("text"), model))
    found = found.collect()
    assert all(r.got.lang == r.want and 0 <= r.got.share <= 1 for r in found)
    assert all(r.got.share > 0.95 for r in found[:60]) and 0.5 < found[60].got.share < 0.85
    assert odd_docs.select(language.identify(F.col("text"), model)).count() == odd_docs.count()
    nothing = language.learn_languages(no_docs)
    assert {r[0] for r in odd_docs.select(language.identify(F.col("text"), nothing)["lang"]).collect()} == {"und"}


def test_toxicity_finds_disguised_terms_and_respects_exceptions(spark, no_docs):
    # Invented insults; "grolp fish" is harmless.
    draw = random.Random(1)
    docs, labels = [], []
    for k in range(900):
        text, toxic = prose("aa", k), int(k % 6 == 0)
        if toxic:
            text += " " + " ".join(draw.choice(["grolp", "snarfel", "blugging"]) for _ in range(4)) + " " + prose("aa", -k, 16)
        elif k % 6 == 1:
            text += " grolp fish " + prose("aa", -k, 16)
        docs.append((k, text))
        labels.append((k, toxic))
    docs = spark.createDataFrame(docs, "doc_id bigint, text string")
    labels = spark.createDataFrame([*labels, (5000, 1), (5001, None)], "doc_id bigint, toxic int")
    model = toxicity.learn_toxicity(docs, labels)
    clean = prose("aa", 2000)
    assert model.score(f"{clean} snarfel grolp ka snarfel") > 0.5
    assert model.score(f"{clean} SN4RFEL, grоlp! blugg1ng") > 0.5
    assert model.score(f"{clean} grolp fish") < 0.3 and model.score(clean) < 0.3
    assert model.score(None) == model.score("") < 0.3
    assert toxicity.learn_toxicity(docs, labels.limit(0)).score("grolp grolp") < 0.3


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines, again = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in lines
            lines.add(line)
    seen, marks = Counter(zip(words, words[1:], words[2:])), [0] * len(words)
    for k, three in enumerate(zip(words, words[1:], words[2:])):
        if seen[three] > 1:
            marks[k : k + 3] = [1] * 3
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, sum(marks)


def test_counts_match_plain_python():
    texts = [*odd_texts(), "\n\na\na\n a\na", "a a a a", "#x|\n#x|\n", "one\ntwo\none"]
    page = Page(pa.array(texts))
    assert list(zip(*(getattr(page, c).tolist() for c in rules.COUNTS))) == [plain_counts(t) for t in texts]


def test_cascade_verdict_does_not_depend_on_the_order(spark, odd_docs, no_docs):
    junk = [" | ".join(prose("aa", 1).split()), prose("aa", 2).upper(), "*** ".join(prose("aa", 3).split())]
    docs = odd_docs.select("text").unionByName(spark.createDataFrame([(t,) for t in [*junk, prose("bb", 4)]], "text string"))
    verdicts = []
    for order in (rules.RULES, rules.RULES[::-1], rules.order_rules(docs)):
        found = docs.withColumn("r", rules.judge(F.col("text"), order)).collect()
        verdicts.append([r.r.base_failed or r.r.rejected_by is not None for r in found])
    assert verdicts[0] == verdicts[1] == verdicts[2] and verdicts[0][-4:] == [True, True, True, False]
    assert sorted(r.name for r in rules.order_rules(no_docs)) == sorted(r.name for r in rules.RULES)


@pytest.mark.parametrize("n", [4_999, 5_000, 50_000])
def test_verdicts_do_not_change_with_length(n):
    draw = random.Random(n)
    rule = next(r for r in rules.RULES if r.name == "few_distinct_words")
    few, many = (" ".join(f"w{draw.randrange(size)}" for _ in range(n)) for size in (60, 2_000))
    assert rule.rejects(Page(pa.array([few, many]))).tolist() == [True, False]
    assert quality.votes(Page(pa.array([few, many])))[:, 7].tolist() == [True, False]


def test_training_sees_a_text_that_fills_half_the_table_once(spark, monkeypatch):
    def count(batches):
        yield pa.RecordBatch.from_pydict({"weights": [[0.0]], "constant": [float(sum(b.num_rows for b in batches))]})

    monkeypatch.setattr(quality, "_train", count)
    monkeypatch.setattr(quality, "SAMPLE", 1 << 62)
    texts = [prose("aa", k) for k in range(300)] + ["one text over and over"] * 300
    assert quality.learn_quality(spark.createDataFrame([(t,) for t in texts], "text string")).constant == 301


def test_quality_learns_from_votes_alone(spark, odd_docs, no_docs):
    good = [prose(lang, k) for lang in SYLLABLES for k in range(200)]
    poor = [" | ".join(t.split()) for t in good[::20]] + [t.upper().replace(".", "!!") for t in good[1::20]]
    docs = spark.createDataFrame([(t,) for t in good + poor], "text string")
    model = quality.learn_quality(docs)
    score = model.score(pa.array([*(prose("aa", k) for k in range(500, 520)), *(" | ".join(prose("bb", k).split()) for k in range(500, 520))]))
    assert (score[:20] > 0.5).all() and (score[20:] < 0.5).all()
    found = odd_docs.select("text", quality.quality(F.col("text"), model).alias("q")).collect()
    assert all(0 <= r.q <= 1 and (r.text or r.q == 0) for r in found)
    assert quality.learn_quality(no_docs).score(pa.array(["a"]))[0] == pytest.approx(0.5)
