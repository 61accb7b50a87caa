"""A fake data source for tests, with the options and schema of Spark's Kafka connector.

The bootstrap servers option is treated as a directory holding one JSON Lines file per topic.
Records are assigned to partitions round-robin.
"""

import json
import sys
from datetime import UTC, datetime
from pathlib import Path

from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamWriter,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

PARTITIONS = (3, 0, 1)


def register(spark: SparkSession) -> str:
    """Register the data source with the session and return its format name."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(FakeKafka)
    return FakeKafka.name()


class FakeKafka(DataSource):
    def schema(self):
        return (
            "key binary, value binary, topic string, partition int, offset bigint, "
            "timestamp timestamp, headers array<struct<key: string, value: binary>>"
        )

    def _log(self, topic_option):
        return (
            Path(self.options["kafka.bootstrap.servers"]) / self.options[topic_option]
        )

    def reader(self, schema):
        return _BatchReader(self._log("subscribe"))

    def simpleStreamReader(self, schema):
        return _StreamReader(self._log("subscribe"), self.options["startingOffsets"])

    def writer(self, schema, overwrite):
        return _Writer(self._log("topic"))

    def streamWriter(self, schema, overwrite):
        return _Writer(self._log("topic"))


def _read_records(log):
    records = []
    for index, line in enumerate(log.read_text().splitlines()):
        value, headers = json.loads(line)
        headers = [
            {"key": key, "value": text.encode()} for key, text in headers
        ] or None
        offset, slot = divmod(index, len(PARTITIONS))
        sent_at = datetime.fromtimestamp(index, UTC)
        records.append(
            (None, value.encode(), log.name, PARTITIONS[slot], offset, sent_at, headers)
        )
    return records


class _BatchReader(DataSourceReader):
    def __init__(self, log):
        self.log = log

    def read(self, partition):
        return iter(_read_records(self.log))


class _StreamReader(SimpleDataSourceStreamReader):
    def __init__(self, log, start):
        self.log, self.start = log, start

    def initialOffset(self):
        return {"offset": len(_read_records(self.log)) if self.start == "latest" else 0}

    def read(self, start):
        records = _read_records(self.log)
        return iter(records[start["offset"] :]), {"offset": len(records)}

    def readBetweenOffsets(self, start, end):
        return iter(_read_records(self.log)[start["offset"] : end["offset"]])


class _Writer(DataSourceWriter, DataSourceStreamWriter):
    def __init__(self, log):
        self.log = log

    def write(self, iterator):
        for row in iterator:
            headers = [(header.key, header.value.decode()) for header in row.headers]
            with self.log.open("a") as log_file:
                log_file.write(json.dumps([row.value, headers]) + "\n")
        return WriterCommitMessage()

    def commit(self, *args):
        pass
