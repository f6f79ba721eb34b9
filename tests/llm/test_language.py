"""Test language identification: held-out accuracy and rejection of unidentifiable text."""

import random

import pytest

from foldsmith.batches import create_local_dataframe
from foldsmith.llm.language import (
    LanguageTrainer,
    drop_unidentified,
    identify_languages,
)
from tests.llm.corpora import to_multiset, documents

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": ["ka", "mo", "ri", "tu"],
    "bb": ["sch", "ell", "ung", "tu"],
    "cc": ["zy", "éq", "ov", "ka"],
}


def generate_language_text(lang, seed, n_words=30):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4)))
        for _ in range(n_words)
    )


def make_labelled_df(spark, rows):
    return create_local_dataframe(spark, rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_language_text(lang, n), lang)
        for lang, count in zip(SYLLABLES, [900, 60, 60])
        for n in range(count)
    ]
    return LanguageTrainer(sample_size=150).fit(
        make_labelled_df(spark, [*rows, (None, "aa"), ("12", "dd"), ("ka", None)])
    )


def test_identifies_held_out_documents_using_full_text(spark, model):
    texts = [
        generate_language_text("aa", "new"),
        generate_language_text("bb", "new").upper(),
        generate_language_text("aa", "x", 2000)
        + " "
        + generate_language_text("cc", "y", 90_000),
    ]
    predictions_df = identify_languages(documents(spark, list(enumerate(texts))), model)
    assert to_multiset(
        predictions_df.select("doc_id", "lang_pred", "rejected")
    ) == to_multiset(zip(range(3), SYLLABLES, [False] * 3))


def test_rejects_texts_without_letters_or_in_unseen_script(spark, model):
    cyrillic_text = "Это совсем другой язык, которого модель никогда не видела, и она не должна быть в нём уверена"
    docs_df = documents(
        spark,
        [
            (1, None),
            (1, ""),
            (None, "12 ½ 😀 ́"),
            (2, cyrillic_text),
            *[(3, generate_language_text("bb", "z"))] * 2,
        ],
    )
    predictions = identify_languages(docs_df, model).collect()
    assert [(row.lang_pred, row.score) for row in predictions[:3]] == [("und", 0.0)] * 3
    assert predictions[3].lang_pred in SYLLABLES
    assert [row.rejected for row in predictions] == [True] * 4 + [False] * 2
    assert to_multiset(drop_unidentified(docs_df, model)) == to_multiset(
        docs_df.filter("doc_id = 3")
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], "und"), ([("word", None)], "und"), ([("word", "en")], "en")],
)
def test_handles_empty_or_minimal_training_data(spark, rows, expected):
    model = LanguageTrainer(steps=10).fit(make_labelled_df(spark, rows))
    assert (
        identify_languages(documents(spark, [(1, "text")]), model).first().lang_pred
        == expected
    )
    assert identify_languages(documents(spark, []), model).isEmpty()
