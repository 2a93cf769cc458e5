import random
import string
import zlib

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from metricframe.llm.arrays import to_flat_bytes
from metricframe.llm.automaton import Lanes, PhraseCounter
from metricframe.llm.jobs import document_languages
from metricframe.llm.language import LanguageModel
from metricframe.llm.tables import MAX_LABELS, read_corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, generate_text


def count_greedy_phrases(text: bytes, sample: bytes) -> int:
    n_phrases = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        n_phrases, start = n_phrases + 1, end
    return n_phrases


@given(
    st.text("abc", max_size=60).map(str.encode),
    st.text("abcd", max_size=60).map(str.encode),
)
def test_phrase_count_matches_greedy_parse(sample, text):
    assert PhraseCounter(sample).count(
        Lanes.of(*to_flat_bytes(pa.array([text])))
    ).tolist() == [count_greedy_phrases(text, sample)]


def test_phrase_count_matches_greedy_parse_on_long_texts():
    sample = (generate_text("sample", 2000) + "ab" * 150 + "c" * 700).encode()
    texts = [
        generate_text(n, 50 * n, language).encode()
        for n in range(20)
        for language in SYLLABLES
    ]
    texts += [
        sample[100:6000],
        sample * 3,
        b"ab" * 3000,
        b"c" * 5000,
        b"",
        sample[:256],
        sample[:257],
        b"x" * 512,
    ]
    counts = PhraseCounter(sample).count(Lanes.of(*to_flat_bytes(pa.array(texts))))
    assert counts.tolist() == [count_greedy_phrases(text, sample) for text in texts]


@pytest.fixture
def model(table):
    # Imbalanced training set: one language has 40x the text of the others, mostly duplicates.
    rows = [
        (n, generate_text(n, 300, language), language)
        for language in SYLLABLES
        for n in range(3)
    ]
    rows += [(n, generate_text(min(n, 30), 300), "en") for n in range(120)] + [
        (0, None, "xx"),
        (0, generate_text(0, 9), None),
    ]
    return LanguageModel.fit(table("documents", rows))


def predict_languages(model, documents_df):
    return [
        row[1]
        for row in sorted(
            documents_df.select("doc_id", model.identify(F.col("text"))).collect()
        )
    ]


def test_identifies_unseen_texts_regardless_of_case_and_punctuation(model, documents):
    texts = {
        generate_text(f"new {n}", 20, language): language
        for language in SYLLABLES
        for n in range(20)
    }
    texts |= {
        text.title().replace(" ", " ### 12 "): language
        for text, language in texts.items()
    }
    assert model.languages == ("de", "en", "fr")
    assert [
        prediction.lang_pred
        for prediction in predict_languages(model, documents(texts))
    ] == list(texts.values())


def test_scores_known_languages_high_and_unknown_language_or_gibberish_low(
    model, documents
):
    rng = random.Random(0)
    syllables = ["kä", "ssa", "inen", "ll", "uu", "ta", "ko", "yy", "mi", "an"]
    unknown_language = [
        " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n))
        for n in range(10, 500, 10)
    ]
    gibberish = [
        "".join(rng.choices(string.ascii_lowercase + "    ", k=n))
        for n in range(50, 2500, 50)
    ]
    unseen = [
        generate_text(f"unseen {n}", n, language)
        for language in SYLLABLES
        for n in range(10, 500, 10)
    ]
    scores = [
        prediction.score
        for prediction in predict_languages(
            model, documents([*unseen, *unknown_language, *gibberish])
        )
    ]
    assert min(scores[: len(unseen)]) > 0.9 and max(scores[len(unseen) :]) < 0.3


def test_long_text_is_not_truncated(model, documents):
    [prediction] = predict_languages(
        model,
        documents(
            [generate_text(1, 150_000, "fr") + " " + generate_text(2, 300_000, "de")]
        ),
    )
    assert prediction.lang_pred == "de"


def test_only_texts_without_letters_are_undetermined(model, documents):
    for text, prediction in zip(
        EDGE_CASE_TEXTS, predict_languages(model, documents(EDGE_CASE_TEXTS))
    ):
        assert (prediction.lang_pred == "und") == (
            not any(character.isalpha() for character in text or "")
        )
        assert 0 <= prediction.score <= 1


def test_unknown_script_tie_resolves_to_first_language(table, documents):
    model = LanguageModel.fit(table("documents", [(0, "abab", "b"), (1, "cdcd", "a")]))
    assert predict_languages(model, documents(["яя"]))[0][:2] == ("a", 0.5)


def test_sample_is_bounded_and_independent_of_partitioning(table):
    labelled_df = table(
        "documents", [(n, generate_text(n, 100), "en") for n in range(300)]
    )
    model = LanguageModel.fit(
        labelled_df, chars_per_language=1000, texts_per_language=10
    )
    assert 900 < len(model.samples[0]) <= 1010
    assert LanguageModel.fit(labelled_df.repartition(5), 1000, 10) == model


def test_rejects_too_many_languages(table):
    with pytest.raises(ValueError, match="more than"):
        LanguageModel.fit(
            table("documents", [(n, "word", str(n)) for n in range(MAX_LABELS + 1)])
        )


def test_held_out_labels_are_excluded_from_training(spark, corpus_dir):
    held_out = [zlib.crc32(str(n).encode()) % 5 == 0 for n in range(40)]
    languages = ["fr" if is_held_out else "en" for is_held_out in held_out]
    rows = [
        (n, generate_text(n, 30, language), language)
        for n, language in enumerate(languages)
    ]
    actual = sorted(document_languages(spark, corpus_dir(documents=rows)).collect())
    assert [(row.held_out, row.lang_pred) for row in actual] == [
        (is_held_out, "en") for is_held_out in held_out
    ]


def test_handles_empty_and_unlabelled_corpus(spark, corpus_dir):
    assert document_languages(spark, corpus_dir()).count() == 0
    assert (
        document_languages(spark, corpus_dir(documents=[(1, "word")])).first().lang_pred
        == "und"
    )


def test_held_out_accuracy(spark, sample_dir):
    predictions_df = document_languages(spark, sample_dir).join(
        read_corpus(spark, sample_dir, "documents"), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(lang_pred = lang))")
        .first()[0]
        >= 0.95
    )
