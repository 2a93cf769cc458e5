"""Corpus table schemas, and helpers for reading, deduplicating, filtering and sampling their rows."""

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from metricframe.operators.skew import LookupTable, broadcast_if_small
from metricframe.sources.scratch import materialize_to_parquet
from metricframe.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

MAX_LABELS = 256
_OVERSAMPLING_FACTOR = 2


def read_corpus(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read `<input_dir>/<table_name>.parquet` with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(input_dir, table_name)
    )


def sanitise_text(text_col: Column | str = "text") -> Column:
    """Convert the text to valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(text_col), F.lit(""))


def uniform(*columns: Column | str) -> Column:
    """Hash the columns' values to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def deduplicate_by_id(df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Return one row per non-null id, keeping the row with the smallest hash among duplicates.

    Only the id column and the rows with duplicate ids are shuffled.
    """
    df = df.filter(F.col(id_col).isNotNull())
    duplicate_ids_df = df.groupBy(id_col).count().filter("count > 1").select(id_col)
    if duplicate_ids_df.count() == 0:
        return df
    duplicate_ids_df = broadcast_if_small(duplicate_ids_df)
    row_struct = F.struct(*_columns(df))
    deduplicated_df = (
        df.join(duplicate_ids_df, id_col, "left_semi")
        .groupBy(id_col)
        .agg(F.min_by(row_struct, uniform(F.to_json(row_struct))).alias("row"))
    )
    return deduplicated_df.select("row.*").unionByName(
        df.join(duplicate_ids_df, id_col, "left_anti")
    )


def filter_by_ids(documents_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is in `ids_df`. Texts are shuffled only if the ids are too many to broadcast."""
    filtered_df = documents_df.join(
        broadcast_if_small(ids_df.select("doc_id")), "doc_id", "left_semi"
    )
    return filtered_df.select(*_columns(documents_df))


def with_group_sizes(df: DataFrame, group_col: str, size_col: str) -> DataFrame:
    """Add each row's group size as `size_col`. Each group must have exactly one `kept` row; singletons need no lookup."""
    df = materialize_to_parquet(df)
    dropped_counts = LookupTable(
        df.filter("NOT kept").groupBy(group_col).count(), [group_col]
    )
    return dropped_counts.attach(df, how="left").selectExpr(
        *df.columns, f"1 + coalesce(count, 0) AS {size_col}"
    )


def sample_per_label(
    df: DataFrame, label_col: str, rows_per_label: int, max_labels: int = MAX_LABELS
) -> DataFrame:
    """Return a stratified training sample of up to `rows_per_label` distinct rows per non-null label, selected by hash.

    Rows are downsampled before ranking, so no task processes much more than the sample itself.
    To keep the sample bounded, raises ValueError if there are more than `max_labels` labels.
    """
    sample_key = uniform(*df.columns)
    df = df.filter(F.col(label_col).isNotNull())
    label_counts = dict(
        df.groupBy(label_col)
        .agg(F.approx_count_distinct(sample_key))
        .orderBy(label_col)
        .take(max_labels + 1)
    )
    if len(label_counts) > max_labels:
        raise ValueError(f"{label_col} has more than {max_labels} values")
    if not label_counts:
        return df.limit(0)
    label_count = F.create_map(
        *(F.lit(value) for item in label_counts.items() for value in item)
    )[F.col(label_col)]
    downsampled_df = df.filter(
        sample_key * label_count < _OVERSAMPLING_FACTOR * rows_per_label + 16
    ).distinct()
    rank = F.row_number().over(Window.partitionBy(label_col).orderBy(sample_key))
    return (
        downsampled_df.withColumn("_rank", rank)
        .filter(F.col("_rank") <= rows_per_label)
        .drop("_rank")
    )


def collect_sample(df: DataFrame, n_rows: int) -> list[Row]:
    """Collect up to `n_rows` distinct rows, selected and ordered by hash.

    Unlike a sort followed by a limit, the data sent to the driver does not grow with the number of partitions.
    """
    sample_df = sample_per_label(
        df.withColumn("_label", F.lit("all")), "_label", n_rows
    ).drop("_label")
    hashed_rows = sample_df.select(
        F.xxhash64(*df.columns), F.struct(*df.columns)
    ).collect()
    return [row for _, row in sorted(hashed_rows, key=lambda pair: pair[0])]


def _columns(df: DataFrame) -> list[Column]:
    return [F.col(f"`{name.replace('`', '``')}`") for name in df.columns]
