"""Persistence for fitted models, so that later jobs can score new dates with them."""

import json
from dataclasses import asdict
from typing import Self

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit


class JsonPersistable:
    """Mixin that persists a dataclass of plain values as a single JSON line on any Spark-supported filesystem."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new folder. An existing model is never overwritten."""
        spark.range(1, numPartitions=1).select(
            lit(json.dumps(asdict(self)))
        ).write.text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(**json.loads(spark.read.text(path).first().value))
