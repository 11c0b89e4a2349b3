"""Tests for cross-parsing against a greedy reference parser, and for detection of synthetic languages."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from millwright.llm.language import count_phrases, fit_languages, suffix_automaton
from tests.helpers import rows
from tests.llm.corpora import make_docs_df, with_clashing_columns

SYLLABLES = {
    "aa": "ka to mi ra su".split(),
    "bb": "ak ot im ar us".split(),
    "cc": "да не то ми ра".split(),
}


def random_language_text(lang, seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


@settings(deadline=None)
@given(
    st.text("abc", min_size=1, max_size=40),
    st.lists(st.text("abcd", max_size=60), min_size=1),
)
def test_phrase_counts_match_greedy_longest_match_parse(reference, texts):
    def count_greedy_phrases(text):
        match_length = sum(text[: end + 1] in reference for end in range(len(text)))
        return 1 + count_greedy_phrases(text[max(match_length, 1) :]) if text else 0

    actual = count_phrases(
        [suffix_automaton(reference.encode())], [text.encode() for text in texts]
    )
    assert list(actual[:, 0]) == list(map(count_greedy_phrases, texts))


def test_predicts_language_of_unseen_documents_from_full_text(spark):
    langs = ["aa"] * 60 + ["bb"] * 6 + ["cc"] * 6
    texts = [random_language_text(lang, seed, 60) for seed, lang in enumerate(langs)]
    model = fit_languages(
        with_clashing_columns(
            make_docs_df(spark, [*texts, "zzz", None], langs=[*langs, None, "dd"])
        )
    )
    cases = [
        (random_language_text(lang, 100 + seed, 6).upper(), lang)
        for lang in SYLLABLES
        for seed in range(20)
    ]
    cases += [
        (None, "und"),
        ("", "und"),
        ("12 — 🙂\x00", "und"),
        (
            random_language_text("aa", 1, 900) + random_language_text("bb", 1, 90_000),
            "bb",
        ),
    ]
    predictions = rows(
        model.predict(
            with_clashing_columns(make_docs_df(spark, [text for text, _ in cases]))
        )
    )
    assert model.languages == list(SYLLABLES)
    assert [lang for _, lang, _ in predictions] == [lang for _, lang in cases]
    assert all(0 <= score <= 1 for _, _, score in predictions)
    duplicates_df = make_docs_df(spark, [texts[0]] * 3, ids=[None, 1, 1])
    assert rows(model.predict(duplicates_df), "doc_id", "lang_pred") == [
        (None, "aa"),
        (1, "aa"),
        (1, "aa"),
    ]


def test_handles_ties_and_empty_input(spark):
    tied_model = fit_languages(
        make_docs_df(spark, ["same", "same"], langs=["yy", "xx"])
    )
    assert rows(tied_model.predict(make_docs_df(spark, ["same"])), "lang_pred") == [
        ("xx",)
    ]
    assert rows(tied_model.predict(make_docs_df(spark, []))) == []
    assert rows(
        fit_languages(make_docs_df(spark, [])).predict(make_docs_df(spark, ["text"]))
    ) == [(0, "und", 0.0)]
