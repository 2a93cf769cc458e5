"""Pipeline that turns raw documents into the token ids of a deduplicated, domain-mixed training corpus.

Each stage takes the session, the previous stage's output, and the input directory. All stages but the
last preserve the input schema, including extra columns. Empty input produces empty output.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricframe.llm.exact_dedup import find_exact_duplicates
from metricframe.llm.jobs import (
    LOW_QUALITY,
    MIX_WEIGHTS,
    domain_labels,
    load_piece_model,
)
from metricframe.llm.language import LanguageModel, has_letter
from metricframe.llm.mixing import (
    classify_domains,
    resample_corpus,
    fit_rates,
    fill_missing_weights,
)
from metricframe.llm.near_dedup import find_near_duplicates
from metricframe.llm.tables import deduplicate_by_id, read_corpus, filter_by_ids
from metricframe.sources.scratch import materialize_to_parquet

MIN_LANGUAGE_SCORE = 0.65


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or score below `MIN_LANGUAGE_SCORE` in every language.

    This removes gibberish and languages the model was not trained on. The model is fit on the documents' own `lang`
    column; if no document has one, every text with a letter is kept. Rows are scored independently, regardless of id.
    """
    model = LanguageModel.fit(docs)
    text = F.col("text")
    return docs.filter(
        model.identify(text)["score"] >= MIN_LANGUAGE_SCORE
        if model.languages
        else has_letter(text)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are equal ignoring ASCII case, keeping the row with the largest `doc_id`.

    Null text is treated as empty. From this stage on, rows are deduplicated by `doc_id` and null ids are dropped.
    """
    docs = deduplicate_by_id(docs)
    return filter_by_ids(
        docs, find_exact_duplicates(docs, with_sizes=False).filter("kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each cluster of near-duplicates.

    Null text is treated as empty. Rows are deduplicated by `doc_id` and null ids are dropped.
    """
    docs = deduplicate_by_id(docs)
    return filter_by_ids(
        docs, find_near_duplicates(docs, with_sizes=False).filter("kept")
    )


def mix_domains(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    weights: Mapping[str, float] = MIX_WEIGHTS,
) -> DataFrame:
    """Downsample domains that exceed their target share in `weights`. No document is repeated.

    The result is the largest mix that satisfies the weights. The `LOW_QUALITY` weight is an upper bound, not a
    target, and a domain without a weight keeps its current share. The domain classifier is trained on the input
    directory's `labels`; if no document is labeled, all are kept. A null or empty text belongs to all domains
    equally. Rows are deduplicated by `doc_id` and null ids are dropped.
    """
    docs = deduplicate_by_id(docs)
    memberships = classify_domains(
        docs, domain_labels(docs, read_corpus(spark, sf_dir, "labels"))
    )
    rates = fit_rates(
        memberships,
        fill_missing_weights(memberships, weights),
        max_rate=1,
        at_most=[LOW_QUALITY],
    )
    return resample_corpus(docs, rates)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into `doc_id`, `n_tokens`, `ids` and a round-trip check. Null text is treated as empty."""
    return docs.select(
        "doc_id", "text", load_piece_model().round_trip(F.col("text")).alias("trip")
    ).selectExpr(
        "doc_id",
        "bigint(size(trip.ids)) AS n_tokens",
        "trip.ids",
        "trip.decoded = coalesce(text, '') AS is_lossless",
    )


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_domains),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the input directory's `documents`, materializing each stage's output to Parquet."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs
