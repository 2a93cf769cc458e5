import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from metricframe.llm.jobs import load_piece_model
from metricframe.llm.tables import SCHEMAS
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES


@pytest.fixture
def arrow_table(spark):
    """Return a factory that builds an Arrow corpus table from tuples, padding missing trailing fields with nulls."""

    def make_table(table_name, rows):
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        return pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )

    return make_table


@pytest.fixture
def table(spark, arrow_table):
    """Return a factory for three-partition corpus DataFrames with extra columns that collide with internal names."""
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    return (
        lambda table_name, rows: spark.createDataFrame(arrow_table(table_name, rows))
        .coalesce(3)
        .withColumns(extra_columns)
    )


@pytest.fixture
def documents(table):
    """Return a factory that builds a documents DataFrame from texts, with IDs starting at 0."""
    return lambda texts: table("documents", enumerate(texts))


@pytest.fixture
def corpus_dir(tmp_path, arrow_table):
    """Return a function that writes a corpus input directory. Unspecified tables are written empty."""

    def write_corpus(**rows_by_table):
        for name in SCHEMAS:
            pq.write_table(
                arrow_table(name, rows_by_table.get(name, [])),
                tmp_path / f"{name}.parquet",
            )
        return str(tmp_path)

    return write_corpus


@pytest.fixture
def no_python(monkeypatch, spark):
    """Fail the test if any Python code is sent to the executors."""

    def fail_on_serialization(*_):
        raise AssertionError("Python code was sent to the executors")

    monkeypatch.setattr(
        "pyspark.core.rdd._prepare_for_python_RDD", fail_on_serialization
    )


@pytest.fixture(scope="session")
def piece_model():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip(
            "set TOKENIZER_DIR to the folder that holds the SentencePiece model"
        )
    return load_piece_model()


@pytest.fixture(scope="session")
def library(piece_model):
    """Return the reference `SentencePieceProcessor` for `piece_model`."""
    return sentencepiece.SentencePieceProcessor(model_proto=piece_model.serialized)
