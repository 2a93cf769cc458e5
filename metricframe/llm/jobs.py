"""Jobs that apply each corpus operator to the tables in an input directory and return a compact result per row."""

import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricframe.llm.exact_dedup import find_exact_duplicates
from metricframe.llm.language import LanguageModel
from metricframe.llm.merkle import Manifest, build_manifest
from metricframe.llm.mixing import classify_domains, fit_rates, fill_missing_weights
from metricframe.llm.near_dedup import find_near_duplicates
from metricframe.llm.pieces import PieceModel
from metricframe.llm.pii import LABELLED_SCHEMA, PiiModel
from metricframe.llm.pii_patterns import PATTERN_KINDS
from metricframe.llm.quality import QualityModel
from metricframe.llm.repair import repair_conversations
from metricframe.llm.repeats import remove_repeats
from metricframe.llm.similarity import SimilarityConfig
from metricframe.llm.tables import read_corpus, filter_by_ids
from metricframe.llm.threads import build_threads
from metricframe.llm.url_rules import ALLOW, BLOCK, apply_url_rules, build_rule_table
from metricframe.llm.warc import read_archive, write_archive
from metricframe.sources.scratch import create_scratch_dir

PIECE_MODEL = "piece_bpe_32k.model"
LOW_QUALITY = "low_quality"

# Target share of tokens for each domain in the training mix.
MIX_WEIGHTS: Mapping[str, float] = {
    "en": 0.45,
    "de": 0.18,
    "fr": 0.18,
    "es": 0.14,
    LOW_QUALITY: 0.05,
}

# Default crawl rules, as (verdict, host and path prefix) pairs.
URL_RULES = (
    (BLOCK, "net/"),
    (ALLOW, "example.net/en/"),
    (BLOCK, "example.com/de/"),
    (ALLOW, "org/fr/"),
)


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict the language of every document.

    A fifth of the documents, selected by the CRC-32 of their id, are excluded from training and flagged
    `held_out`, so that accuracy can be measured on them.
    """
    documents = read_corpus(spark, input_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    prediction = LanguageModel.fit(documents.filter(~held_out)).identify(F.col("text"))
    predictions = documents.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    )
    return predictions.select("doc_id", "held_out", "guess.*")


def repeated_passages(
    spark: SparkSession, input_dir: str, window: int = 50
) -> DataFrame:
    """Report how much of each document duplicates earlier documents, with a digest of the remaining text."""
    return remove_repeats(
        read_corpus(spark, input_dir, "documents"), window
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def exact_copies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case, and keep the largest id in each group."""
    return find_exact_duplicates(read_corpus(spark, input_dir, "documents"))


def mixing_rates(
    spark: SparkSession,
    input_dir: str,
    max_rate: float = 4.0,
    weights: Mapping[str, float] = MIX_WEIGHTS,
) -> DataFrame:
    """Fit per-document sampling rates so that each domain's share of tokens matches its weight.

    A learned domain without a weight keeps its share of the corpus.
    """
    documents = read_corpus(spark, input_dir, "documents")
    memberships = classify_domains(
        documents, domain_labels(documents, read_corpus(spark, input_dir, "labels"))
    )
    top_domain_expr = "array_max(transform(map_entries(posterior), entry -> struct(entry.value, entry.key)))"
    return fit_rates(
        memberships, fill_missing_weights(memberships, weights), max_rate=max_rate
    ).selectExpr(
        "doc_id",
        "n_tokens",
        f"{top_domain_expr}.key AS domain",
        "map_entries(posterior) AS posterior",
        "rate",
        "n_copies",
    )


def piece_digests(
    spark: SparkSession, input_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return the token count and digests of both results."""
    round_trip = load_piece_model(model_path).round_trip(F.col("text"))
    return (
        read_corpus(spark, input_dir, "documents")
        .select("doc_id", round_trip.alias("trip"))
        .selectExpr(
            "doc_id",
            "bigint(size(trip.ids)) AS n_tokens",
            "sha2(array_join(CAST(trip.ids AS array<string>), ','), 256) AS ids_sha256",
            "sha2(trip.decoded, 256) AS decoded_sha256",
        )
    )


def document_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score and classify every document's quality, using those labelled good and non-toxic as the reference corpus."""
    documents = read_corpus(spark, input_dir, "documents")
    reference_labels = read_corpus(spark, input_dir, "labels").filter(
        "quality = 1 AND toxic = 0"
    )
    return QualityModel.fit(
        filter_by_ids(documents, reference_labels), documents
    ).judge(documents)


def reply_threads(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format conversations as chats in reply order, resolving and stripping quoted text."""
    return build_threads(read_corpus(spark, input_dir, "conversations"))


def archive_pages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to a WARC archive and return the records read back from it."""
    archive_dir = output_dir or create_scratch_dir(spark, "archive")
    write_archive(read_corpus(spark, input_dir, "pages"), archive_dir)
    return read_archive(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_copies(
    spark: SparkSession,
    input_dir: str,
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Assign every document to a near-duplicate cluster, and keep the smallest id in each cluster."""
    return find_near_duplicates(read_corpus(spark, input_dir, "documents"), similarity)


def url_verdicts(
    spark: SparkSession, input_dir: str, rules_path: str | None = None
) -> DataFrame:
    """Allow or block every page's URL, using `URL_RULES` or a Parquet table of `host`, `path` and `verdict`."""
    rules = (
        spark.read.parquet(rules_path)
        if rules_path
        else build_rule_table(spark, URL_RULES)
    )
    return apply_url_rules(read_corpus(spark, input_dir, "pages"), rules)


def conversation_repairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the structural errors in every conversation, and report the edits and cost of its minimum-cost repair."""
    return repair_conversations(read_corpus(spark, input_dir, "conversations")).report()


def personal_data(spark: SparkSession, input_dir: str, labelled_path: str) -> DataFrame:
    """Detect PII in every document, using a tagger trained on a Parquet table of `text` and `spans`."""
    model = PiiModel.fit(spark.read.schema(LABELLED_SCHEMA).parquet(labelled_path))
    return personal_data_report(read_corpus(spark, input_dir, "documents"), model)


def document_manifest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return every document's leaf in the corpus Merkle tree, with its inclusion proof and the `root`.

    If `output_dir` is given, the manifest is saved there for `audit_documents`.
    """
    manifest = build_manifest(read_corpus(spark, input_dir, "documents"))
    if output_dir:
        manifest.save(output_dir)
    return manifest.entries.withColumn("root", F.lit(manifest.root))


def audit_documents(
    spark: SparkSession,
    input_dir: str,
    manifest_dir: str,
    trusted_root: str | None = None,
) -> DataFrame:
    """Compare the documents with a saved manifest, and return a `doc_id` and `problem` for each mismatch.

    A row is `added` if its id is not in the manifest, and `changed` if its proof fails. An id is `missing` if one
    of its entries has no matching row and no changed row replaces it. An intact corpus returns no rows.
    """
    manifest = Manifest.load(spark, manifest_dir, trusted_root)
    documents = read_corpus(spark, input_dir, "documents")
    unverified = manifest.verify(documents).filter("NOT verified")
    problems = unverified.selectExpr(
        "id AS doc_id", "if(leaf IS NULL, 'added', 'changed') AS problem"
    ).union(manifest.missing(documents).selectExpr("id", "'missing'"))
    return problems.groupBy("doc_id").agg(F.min("problem").alias("problem"))


def personal_data_report(documents: DataFrame, model: PiiModel) -> DataFrame:
    """Return each row's `doc_id`, match count per pattern, digest of those matches, and all `spans` as `kind:start:end`.

    Duplicate rows are each reported, and other columns are ignored, whatever their names.
    """

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    all_spans = F.col("found")
    pattern_spans = F.filter("found", lambda span: span.by_pattern)
    count_exprs = (
        f"bigint(size(filter(found, s -> s.by_pattern AND s.kind = '{kind}'))) AS n_{kind}"
        for kind in PATTERN_KINDS
    )
    return documents.select("doc_id", model.find(F.col("text")).alias("found")).select(
        "doc_id",
        *map(F.expr, count_exprs),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(all_spans).alias("spans"),
    )


def domain_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the `domain` of each labelled document: its language if its quality is good, else `low_quality`."""
    domain = F.when(F.col("quality") == 1, F.col("lang")).when(
        F.col("quality") == 0, LOW_QUALITY
    )
    return labels.join(documents.select("doc_id", "lang"), "doc_id").select(
        "doc_id", domain.alias("domain")
    )


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load the tokenizer model from `path`, defaulting to `PIECE_MODEL` in the `$TOKENIZER_DIR` directory."""
    return PieceModel.load(
        path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )
