"""Helpers for inspecting the physical plans of the DataFrames a job writes."""

import re
from contextlib import contextmanager
from unittest import mock

from pyspark.sql import DataFrameWriter


def explain_plan(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def written_plans():
    """Capture the physical plan of every Parquet write inside the `with` block."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **options):
        plans.append(explain_plan(writer._df))
        original_parquet(writer, *args, **options)

    with mock.patch.object(DataFrameWriter, "parquet", parquet_spy):
        yield plans


def get_operator_input_columns(operator, *plans):
    """Return the input column names of all operators of the given type."""
    inputs = re.findall(
        rf"^\(\d+\) {operator}\b.*\nInput \[\d+\]: (.*)", "\n".join(plans), re.M
    )
    return set(re.findall(r"(\w+)#\d+", " ".join(inputs)))


def get_shuffle_partition_counts(key, *plans):
    """Return the partition counts of all hash shuffles whose first partitioning column is `key`."""
    return {
        int(n)
        for n in re.findall(
            rf"Arguments: hashpartitioning\({key}#.*, (\d+)\), ", "\n".join(plans)
        )
    }
