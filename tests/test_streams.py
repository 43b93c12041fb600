"""Stream jobs, stopped and restarted between batches, against plain SQL."""

import datetime as dt
from types import SimpleNamespace

import pytest
from loadstar.sources.topic import read_topic


def test_topic_is_read_from_its_start(spark):
    class Reader:
        """Stands in for the stream reader and keeps what it is asked for."""

        def __init__(self):
            self.options = {}

        def format(self, name):
            self.options["format"] = name
            return self

        def option(self, name, value):
            self.options[name] = value
            return self

        def load(self):
            return spark.createDataFrame([], "partition int, offset long, timestamp timestamp, key binary, value binary")

    reader = Reader()
    read_topic(SimpleNamespace(readStream=reader), "b1:9092,b2:9092", "mall_log", "reports")
    assert reader.options == {"format": "kafka", "kafka.bootstrap.servers": "b1:9092,b2:9092", "subscribe": "mall_log",
                              "startingOffsets": "earliest", "kafka.group.id": "reports"}
