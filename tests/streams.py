"""Helpers for feeding test data to streaming jobs."""

from itertools import count

import pyarrow.parquet as pq

from metricframe.sources.tables import read_table_stream
from metricframe.streaming.lifecycle import AVAILABLE_NOW_TRIGGER
from tests.fleet import MIDNIGHT, to_arrow_table

TICK_EXPR = f"timestamp - {MIDNIGHT}"


class Inbox:
    def __init__(self, spark, parent_dir, name):
        self._name = name
        self._folder = parent_dir / f"{name}.parquet"
        self._folder.mkdir()
        self._numbers = count()
        self.stream = read_table_stream(spark, str(parent_dir), name)

    def put(self, *rows):
        staging_path = self._folder / ".arriving"
        pq.write_table(to_arrow_table(self._name, list(rows)), staging_path)
        staging_path.rename(self._folder / f"{next(self._numbers)}.parquet")

    def feed(self, start_query, *rows):
        """Write the rows and process them as one micro-batch, restarting the query from its checkpoint."""
        self.put(*rows)
        run_until_caught_up(start_query)


def run_until_caught_up(start_query):
    start_query(trigger=AVAILABLE_NOW_TRIGGER).awaitTermination()


def crash(*_):
    raise OSError("lost the cluster")
