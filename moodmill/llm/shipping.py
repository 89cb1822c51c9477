"""Broadcast a model of bounded size to executors that do not have this package installed."""

from dataclasses import fields

from pyspark.sql import SparkSession


class BroadcastDataclass:
    """Wrapper that broadcasts a dataclass's fields and serializes its class with the tasks."""

    def __init__(self, spark: SparkSession, record):
        self._kind = type(record)
        values = {field.name: getattr(record, field.name) for field in fields(record)}
        self._fields = spark.sparkContext.broadcast(values)

    @property
    def value(self):
        return self._kind(**self._fields.value)

    def destroy(self) -> None:
        """Destroy the broadcast. Call only after all dependent results are materialized."""
        self._fields.destroy()
