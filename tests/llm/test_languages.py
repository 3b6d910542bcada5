"""Language spans against exhaustive search, and on texts of known language."""

import itertools
import random

import numpy as np
import pytest
import regex

from opskpi.llm import languages

#: Made-up vocabularies; the third one is written in another script.
WORDS = {
    "aa": ["thorn", "whale", "shing", "other", "weight", "the"],
    "bb": ["queso", "ciudad", "llano", "perro", "guerra", "la"],
    "cc": ["слово", "город", "жизнь", "река", "щука", "и"],
}


def text_of(language, words, rng):
    return " ".join(rng.choice(WORDS[language]) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(4)
    rows = [(text_of(x, 40, rng), x) for x in WORDS for _ in range(20)] + [(None, "aa"), ("text", None), ("", "bb")]
    return languages.fit_languages(spark.createDataFrame(rows, "text string, lang string"))


def labelled(spark, model, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    return [r for r in sorted(languages.language_spans(df, model).collect(), key=lambda r: r.doc_id)]


def test_best_sequences_equal_all_sequences():
    r = np.random.default_rng(3)
    sizes = np.array([4, 0, 6, 1, 6])
    scores = r.normal(0, 3, (sizes.sum(), 3)).astype(np.float32)
    got = np.split(languages.best_sequences(scores, sizes, 2.5), np.cumsum(sizes)[:-1])
    for own, part in zip(got, np.split(scores, np.cumsum(sizes)[:-1])):
        worth = lambda path: sum(part[i, x] for i, x in enumerate(path)) - 2.5 * sum(a != b for a, b in zip(path, path[1:]))
        best = max(map(worth, itertools.product(range(3), repeat=len(part))))
        assert len(own) == len(part) and abs(worth(own.tolist()) - best) < 1e-4


def test_words_are_runs_of_one_script():
    text = "Ab cd1é́x, ́ wordслово 3 日本kana カナ \U0001f600z"
    starts, ends, *_ = languages.scored_runs(text, 64)
    words = regex.findall(r"[\p{Latin}́]*\p{Latin}[\p{Latin}́]*|\p{Cyrillic}+|\p{Han}+|\p{Katakana}+", text)
    assert [text[a:b] for a, b in zip(starts, ends)] == words


def test_new_texts_and_mixed_ones(spark, model):
    rng = random.Random(9)
    rows = [(x, text_of(x, 12, rng)) for x in WORDS for _ in range(10)]
    assert [r.lang_pred for r in labelled(spark, model, [t for _, t in rows])] == [x for x, _ in rows]
    first, second = text_of("aa", 30, rng), text_of("bb", 12, rng)
    (mixed,) = labelled(spark, model, [f"{first}\n{second}"])
    assert mixed.lang_pred == "aa" and 0.5 < mixed.score < 1
    assert [tuple(s) for s in mixed.spans] == [(0, len(first), "aa"), (len(first) + 1, len(first) + 1 + len(second), "bb")]


def test_script_rules_out_languages(spark, model):
    (row,) = labelled(spark, model, ["ъъъ"])
    assert row.lang_pred == "cc"
    assert (model.candidates[list(languages.SCRIPTS).index("cyrillic") + 1] == 0).tolist() == [False, False, True]


def test_odd_and_very_long_texts(spark, model):
    long = text_of("bb", 300_000, random.Random(1))
    rows = labelled(spark, model, [None, "", " 12 ...\n\U0001f600", long, "x" * 3_000_000, "日本"])
    assert [(r.lang_pred, r.score, r.spans) for r in rows[:3]] == [("und", 0.0, [])] * 3
    assert rows[3].lang_pred == "bb" and [tuple(s) for s in rows[3].spans] == [(0, len(long), "bb")]
    assert rows[4].lang_pred in WORDS and rows[5].lang_pred in WORDS


def test_nothing_to_learn_or_label(spark, documents, no_documents):
    none = languages.fit_languages(no_documents)
    assert {r.lang_pred for r in languages.language_spans(documents, none).collect()} == {"und"}
    some = languages.fit_languages(documents)
    assert some.languages == ["de", "en"]
    assert languages.language_spans(documents, some).count() == documents.count()
    assert languages.language_spans(no_documents, some).count() == 0
