import numpy as np
import pytest
from pyspark.errors import AnalysisException

from metricframe.llm import exact_dedup
from metricframe.llm.exact_dedup import (
    DedupSnapshot,
    deduplicate_batch,
    find_exact_duplicates,
)
from metricframe.llm.fuse_filter import FuseFilter
from metricframe.llm.jobs import exact_copies
from metricframe.llm.jobs_sql import EXACT_COPIES
from metricframe.operators.skew import MAX_BROADCAST_BYTES
from metricframe.session import session_settings
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tests.plans import get_operator_input_columns, written_plans


@pytest.mark.parametrize("n_keys", [0, 1, 2, 3, 17, 1000, 11_500])
def test_fuse_filter_has_no_false_negatives(n_keys):
    keys = np.arange(n_keys)
    assert FuseFilter.build(np.tile(keys, 2)).may_contain(keys).all()


def test_fuse_filter_is_compact_with_low_false_positive_rate():
    fuse_filter = FuseFilter.build(np.arange(200_000))
    assert len(fuse_filter.slots) < 1.2 * 200_000
    assert fuse_filter.may_contain(-np.arange(1, 200_000)).mean() == pytest.approx(
        1 / 256, rel=0.2
    )


def collect_keep_ids(df):
    return dict(df.select("doc_id", "keep_id").collect())


def test_deduplicates_batches_against_all_snapshots(spark, table, tmp_path):
    first, second = (DedupSnapshot(spark, str(tmp_path / name)) for name in "ab")
    assert collect_keep_ids(
        deduplicate_batch(table("documents", [(1, "A"), (2, "a"), (3, "b")]), [], first)
    ) == {1: 2, 2: 2, 3: 3}
    assert collect_keep_ids(
        deduplicate_batch(table("documents", [(4, "B"), (5, "c")]), [first], second)
    ) == {4: 3, 5: 5}
    batch = table("documents", [(6, "a"), (7, "C"), (8, "c"), (9, "d"), (10, "D")])
    assert collect_keep_ids(deduplicate_batch(batch, [first, second])) == {
        6: 2,
        7: 5,
        8: 5,
        9: 10,
        10: 10,
    }
    assert spark.read.parquet(f"{second.path}/entries").count() == 1
    assert (
        first.screen(
            spark.range(5000).selectExpr("id AS doc_id", "id AS digest")
        ).count()
        < 50
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        deduplicate_batch(batch, [], first)


def test_resolves_hash_collisions_by_comparing_content(documents, monkeypatch):
    monkeypatch.setattr(exact_dedup, "DIGEST_DIGITS", 1)
    assert collect_keep_ids(
        find_exact_duplicates(documents([str(n % 50) for n in range(60)]))
    ) == {n: n + 50 if n < 10 else n for n in range(60)}


@pytest.mark.parametrize(
    "n_batches, fixtures", [(1, []), (3, ["no_broadcast", "tiny_groups"])]
)
def test_edge_case_texts_and_hot_key_match_reference_sql(
    request, table, corpus_dir, n_batches, fixtures
):
    for name in fixtures:
        request.getfixturevalue(name)
    long_text = generate_text("long", 300_000)
    texts = [
        long_text,
        *EDGE_CASE_TEXTS,
        "É",
        "Straße",
        "STRAßE",
        "STRASSE",
        "a ",
        *["Hot", "hOT", "cold"] * 30,
        *EDGE_CASE_TEXTS,
    ]
    rows = list(enumerate([*texts, long_text.upper(), long_text + "."], start=-20))
    actual_df = find_exact_duplicates(
        table("documents", [*rows, *rows[:30], (None, "hot")]), n_batches
    )
    assert_same_rows(
        actual_df.toArrow(), run_sql(corpus_dir(documents=rows), EXACT_COPIES)
    )


def test_empty_input_returns_no_rows(documents):
    assert find_exact_duplicates(documents([])).count() == 0


def test_job_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        exact_copies(spark, sample_dir).toArrow(), run_sql(sample_dir, EXACT_COPIES)
    )


def test_small_batch_reads_only_matching_snapshot_partition(
    spark, documents, tmp_path, monkeypatch
):
    snapshot = DedupSnapshot(spark, str(tmp_path / "large"))
    files_read = []
    original_entries_near = DedupSnapshot.entries_near
    deduplicate_batch(documents([f"text {n}" for n in range(500)]), seal_as=snapshot)

    def spy_entries_near(self, digests):
        entries = original_entries_near(self, digests)
        files_read.extend(entries.inputFiles())
        return entries

    monkeypatch.setattr(DedupSnapshot, "entries_near", spy_entries_near)
    assert collect_keep_ids(deduplicate_batch(documents(["TEXT 77"]), [snapshot])) == {
        0: 77
    }
    assert (len(files_read), len(list(tmp_path.glob("large/entries/*/*.parquet")))) == (
        1,
        exact_dedup.MIN_FOLDERS,
    )


def test_snapshot_write_does_not_shuffle_text_when_new_ids_exceed_broadcast_limit(
    spark, tmp_path
):
    text_expr = "array_join(transform(sequence(1, 100), n -> sha2(concat(id % 1990, ' ', n), 256)), ' ') AS text"
    batch = spark.range(2000).selectExpr("id AS doc_id", text_expr)
    snapshot = DedupSnapshot(spark, str(tmp_path / "sealed"))
    with session_settings(
        spark,
        {MAX_BROADCAST_BYTES[0]: "1000", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        with written_plans() as plans:
            deduplicate_batch(batch, seal_as=snapshot)
    shuffled_columns = get_operator_input_columns("Exchange", *plans)
    assert "doc_id" in shuffled_columns and not shuffled_columns & {"text", "content"}
    assert collect_keep_ids(
        deduplicate_batch(batch.filter("doc_id IN (3, 50)"), [snapshot])
    ) == {3: 1993, 50: 50}
