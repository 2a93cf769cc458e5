from collections import Counter

import pytest

import corpus_pipeline
from metricframe.llm.tables import read_corpus
from metricframe.sources.scratch import materialize_to_parquet
from tests.llm.corpus import EDGE_CASE_TEXTS, replace_words, generate_text

pytestmark = pytest.mark.usefixtures("piece_model")


def test_each_stage_processes_previous_stage_output(spark, table, corpus_dir):
    languages = ["en"] * 100 + ["de"] * 10 + ["fr"] * 10
    clean_rows = [
        (n, generate_text(n, 150, language), language)
        for n, language in enumerate(languages)
    ]
    unidentifiable_rows = [
        (200, None, "en"),
        (201, "", None),
        (202, "123 456", "de"),
        (203, "日本語のテキスト", None),
    ]
    exact_duplicate = (300, clean_rows[1][1].upper(), None)
    near_duplicate = (301, replace_words(clean_rows[2][1], [70]), "en")
    long_row = (302, generate_text("long", 200_000), None)
    null_id_row = (None, generate_text("no id", 150), "en")
    documents_df = table(
        "documents",
        [
            *clean_rows,
            *clean_rows[:5],
            *unidentifiable_rows,
            exact_duplicate,
            near_duplicate,
            long_row,
            null_id_row,
        ],
    )
    input_dir = corpus_dir(labels=[(n, 1, 0) for n in range(0, 120, 2)])

    columns, ids_by_stage = documents_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert documents_df.columns == columns
        documents_df = materialize_to_parquet(stage(spark, documents_df, input_dir))
        ids_by_stage[name] = [
            row.doc_id
            for row in documents_df.select("doc_id").orderBy("doc_id").collect()
        ]

    assert ids_by_stage["language_id"] == [
        None,
        *sorted([*range(120), *range(5)]),
        300,
        301,
        302,
    ]
    assert ids_by_stage["exact_dedup"] == [0, *range(2, 120), 300, 301, 302]
    assert ids_by_stage["near_dedup"] == [0, *range(2, 120), 300, 302]
    assert set(ids_by_stage["mixing"]) < set(ids_by_stage["near_dedup"])
    assert (
        sum(n < 100 for n in ids_by_stage["mixing"]) < 30
        and sum(100 <= n < 120 for n in ids_by_stage["mixing"]) > 14
    )
    assert ids_by_stage["sentencepiece"] == ids_by_stage["mixing"]


@pytest.mark.parametrize(
    "name, odd_ids",
    [
        ("exact_dedup", [*range(101, 110)]),
        ("near_dedup", [100, *range(104, 110)]),
        ("mixing", [*range(100, 110)]),
        ("sentencepiece", [None, *sorted([*range(100, 110)] * 2)]),
    ],
)
def test_downstream_stage_handles_edge_cases_in_isolation(
    spark, table, corpus_dir, name, odd_ids
):
    edge_cases = [(100 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    documents_df = table(
        "documents",
        [
            (0, generate_text(0, 60), "en"),
            *edge_cases,
            *edge_cases,
            (None, generate_text("no id", 60), "en"),
        ],
    )
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, documents_df, corpus_dir(labels=[(0, 1, 0)])
    )
    assert name == "sentencepiece" or result_df.columns == documents_df.columns
    assert Counter(row.doc_id for row in result_df.collect()) == Counter([0, *odd_ids])


def test_unweighted_language_keeps_its_share(spark, table, corpus_dir):
    documents_df = table(
        "documents",
        [
            (n, generate_text(n, 150, "en" if n % 3 else "fr"), "en" if n % 3 else "it")
            for n in range(60)
        ],
    )
    assert (
        corpus_pipeline.mix_domains(
            spark, documents_df, corpus_dir(labels=[(n, 1, 0) for n in range(60)])
        ).count()
        == 60
    )


def test_scarce_low_quality_domain_does_not_downsample_corpus(spark, table, corpus_dir):
    # The last document is synthetic low-quality text.
    documents_df = table(
        "documents",
        [
            *((n, generate_text(n, 150), "en") for n in range(100)),
            (100, "$$$ ### " * 40, "en"),
        ],
    )
    input_dir = corpus_dir(labels=[(n, int(n < 100), 0) for n in range(101)])
    assert corpus_pipeline.mix_domains(spark, documents_df, input_dir).count() == 101


def test_empty_input(spark, corpus_dir):
    assert corpus_pipeline.run(spark, corpus_dir()).count() == 0


def test_output_decodes_to_distinct_input_documents(spark, sample_dir, library):
    texts = dict(
        read_corpus(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    actual = corpus_pipeline.run(spark, sample_dir).collect()
    assert (
        len(texts) / 5
        < len(actual)
        == len({texts[row.doc_id].lower() for row in actual})
        < len(texts)
    )
    assert all(
        row.is_lossless and library.decode(row.ids) == texts[row.doc_id]
        for row in actual
    )
