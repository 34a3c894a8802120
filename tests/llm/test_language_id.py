import re
from collections import Counter

import numpy as np

from airmerge.llm.language_id import ProfileSpace, fit_languages
from tests.llm.support import (
    assert_clashing_columns_survive,
    generate_prose,
    with_clashing_columns,
)
from tests.support import assert_rows

LABELLED_TEXT_SCHEMA = "lang STRING, text STRING"

# The first two languages use the same letters, so only letter order distinguishes them.
SYLLABLES = {
    "aa": "sta tre pli kno",
    "bb": "ats ert ilp onk",
    "cc": "ка ло ми жу",
    "dd": "山 川 日 月",
}


def test_profile_sums_products_of_rotated_letter_vectors():
    space = ProfileSpace(dimensions=256)
    signs = 1 - 2 * np.unpackbits(space._rotated_letters[0], axis=1).astype(int)

    def encode_ngram(ngram):
        letter_vectors = [
            signs[0 if letter == " " else ord(letter) + 1] for letter in reversed(ngram)
        ]
        return np.prod(
            [np.roll(vector, 8 * i) for i, vector in enumerate(letter_vectors)], axis=0
        )

    expected = sum(map(encode_ngram, [" ab", "ab ", "b c", " c "]))
    assert space.profile(["Ab, 12 c!"]).tolist() == expected.tolist()


def test_predictions_and_scores_match_reference(table):
    space = ProfileSpace(dimensions=256)
    signs = 1 - 2 * np.unpackbits(space._rotated_letters[0], axis=1).astype(int)

    def compute_profile(text):
        cleaned_text = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
        total = np.zeros(256)
        for ngram, count in Counter(
            zip(cleaned_text[2:], cleaned_text[1:], cleaned_text)
        ).items():
            letter_vectors = [
                signs[0 if letter == " " else ord(letter) % 4095 + 1]
                for letter in ngram
            ]
            ngram_vector = np.prod(
                [np.roll(vector, 8 * i) for i, vector in enumerate(letter_vectors)],
                axis=0,
            )
            total += round(count**0.5) * ngram_vector
        return total

    training_rows = [
        (lang, generate_prose(n, 30, syllables))
        for lang, syllables in SYLLABLES.items()
        for n in range(3)
    ]
    prototypes = {
        lang: sum(
            compute_profile(text) for label, text in training_rows if label == lang
        )
        for lang in SYLLABLES
    }

    def predict_language(text):
        unit_profile = compute_profile(text) / np.linalg.norm(compute_profile(text))
        similarities = {
            lang: float(unit_profile @ prototype / np.linalg.norm(prototype))
            for lang, prototype in prototypes.items()
        }
        return (
            text,
            max(similarities, key=similarities.get),
            max(0.0, *similarities.values()),
        )

    mixed_texts = [
        generate_prose(n, 1 + n, " ".join(SYLLABLES.values())).title()
        for n in range(40)
    ]
    model = fit_languages(table(LABELLED_TEXT_SCHEMA, training_rows), space)
    assert_rows(
        model.identify(table("text STRING", zip(mixed_texts))),
        list(map(predict_language, mixed_texts)),
    )


def test_identifies_language_of_unseen_texts(table):
    def make_labelled_df(seeds, n_words):
        rows = [
            (lang, generate_prose(n, n_words, SYLLABLES[lang]))
            for lang in SYLLABLES
            for n in seeds
        ]
        return table(LABELLED_TEXT_SCHEMA, rows)

    model = fit_languages(make_labelled_df(range(10), 50))
    rows = model.identify(make_labelled_df(range(10, 40), 6)).collect()
    assert all(row.lang == row.lang_pred and 0.2 < row.score <= 1 for row in rows)
    assert (
        fit_languages(make_labelled_df(range(10), 50).repartition(5)).prototypes
        == model.prototypes
    ).all()


def test_edge_case_rows(table):
    training_rows = [
        ("y", "same words"),
        ("x", "same words"),
        (None, "other"),
        ("z", None),
        ("z", "12"),
    ]
    model = fit_languages(table(LABELLED_TEXT_SCHEMA, training_rows * 2))
    assert model.languages == ["x", "y"]
    texts = [None, "", "12 ½ — 😀", "Same", "Same", "1 " * 200_000 + "words"]
    docs = with_clashing_columns(
        table("text STRING", [(text,) for text in texts]), "score"
    )
    rows = model.identify(docs).collect()
    assert_clashing_columns_survive(rows)
    assert [row.lang_pred for row in rows] == ["und"] * 3 + ["x"] * 3
    assert [row.score > 0 for row in rows] == [False] * 3 + [True] * 3


def test_empty_input(table):
    model = fit_languages(table(LABELLED_TEXT_SCHEMA, []))
    assert model.identify(table(LABELLED_TEXT_SCHEMA, [])).count() == 0
    assert model.identify(table(LABELLED_TEXT_SCHEMA, [(None, "word")])).first()[
        2:
    ] == ("und", 0.0)
