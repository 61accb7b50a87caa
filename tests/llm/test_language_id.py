import re
from collections import Counter

import pytest

from skytally.llm.language_id import (
    LanguageProfiles,
    identify_languages,
    fit_language_profiles,
)
from tests.llm.corpora import make_corpus, generate_text, table

SCHEMA = "lang string, text string"
PROFILE_SIZE = 60
SYLLABLES = {"aa": "ta ne ri so lu", "bb": "sch ün ge ta Öl", "cc": "да не 𐐀 ко ри"}
TRAINING = [
    (lang, generate_text(n, 80, parts))
    for lang, parts in SYLLABLES.items()
    for n in range(5)
]


def reference_profile(text):
    words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    ngrams = Counter(
        w[i : i + n] for w in words for n in (1, 2, 3) for i in range(len(w) - n + 1)
    )
    del ngrams[" "]
    return sorted(ngrams, key=lambda ngram: (-ngrams[ngram], ngram))[:PROFILE_SIZE]


def reference_nearest_language(text, profiles_by_lang):
    doc_profile = reference_profile(text)
    distance, lang = min(
        (
            sum(
                abs(profile.index(g) - rank) if g in profile else PROFILE_SIZE
                for rank, g in enumerate(doc_profile)
            ),
            lang,
        )
        for lang, profile in profiles_by_lang.items()
    )
    return lang, pytest.approx(1 - distance / (len(doc_profile) * PROFILE_SIZE))


@pytest.fixture(scope="module")
def profiles(spark):
    invalid_rows = [(None, "zzz " * 999), ("aa", None), ("dd", "12 34")]
    return fit_language_profiles(
        table(spark, SCHEMA, TRAINING + invalid_rows), PROFILE_SIZE
    )


def test_profiles_rank_ngrams_across_all_training_text(profiles):
    texts = {
        lang: " ".join(text for label, text in TRAINING if label == lang)
        for lang in SYLLABLES
    }
    assert profiles.ranked == {
        lang: reference_profile(text) for lang, text in texts.items()
    }


def test_held_out_predictions_match_labels_and_brute_force_scores(spark, profiles):
    cases = [
        (lang, generate_text(n, n, parts))
        for lang, parts in SYLLABLES.items()
        for n in (9, 60_000)
    ]
    docs = make_corpus(spark, enumerate(text for _, text in cases))
    actual = [row[1:] for row in sorted(identify_languages(docs, profiles).collect())]
    assert actual == [
        reference_nearest_language(text, profiles.ranked) for _, text in cases
    ]
    assert [lang for lang, _ in actual] == [lang for lang, _ in cases]


def test_texts_without_letters_are_undetermined_and_ties_pick_first_language(
    spark, profiles
):
    docs = make_corpus(
        spark, [(1, None), (2, ""), (None, "12 … ́"), (3, "xq"), (3, "xq")]
    )
    assert [tuple(row) for row in identify_languages(docs, profiles).collect()] == [
        (1, "und", 0),
        (2, "und", 0),
        (None, "und", 0),
        (3, "aa", 0),
        (3, "aa", 0),
    ]


def test_handles_empty_tables(spark, profiles):
    empty_profiles = fit_language_profiles(table(spark, SCHEMA, []))
    assert empty_profiles == LanguageProfiles({})
    assert (
        identify_languages(make_corpus(spark, [(1, "word")]), empty_profiles)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(make_corpus(spark, []), profiles).collect() == []


def test_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError):
        fit_language_profiles(table(spark, SCHEMA, TRAINING), max_languages=2)
