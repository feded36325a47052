"""Read and write tables outside the lake through any Spark data source."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

FORMAT_SETTING = "spark.quotemill.export.format"
OPTION_PREFIX = "spark.quotemill.export.option."
SECRET_PREFIX = "QUOTEMILL_EXPORT_"


@dataclass(frozen=True)
class ExternalTable:
    """A data source format and its options. Options may contain credentials, so they are excluded from ``repr``."""

    format: str
    options: Mapping[str, str] = field(repr=False)

    @classmethod
    def from_settings(
        cls, settings: Mapping[str, str], environment: Mapping[str, str] | None = None
    ) -> "ExternalTable":
        """Build the export target from Spark settings.

        ``spark.quotemill.export.format`` sets the data source and ``spark.quotemill.export.option.<name>`` sets its
        options. Options can also be set with ``QUOTEMILL_EXPORT_<NAME>`` environment variables, which keeps passwords
        out of command lines and event logs.
        """
        if FORMAT_SETTING not in settings:
            raise ValueError(
                f"set {FORMAT_SETTING} to the data source of the export target"
            )
        options = _extract_prefixed_options(OPTION_PREFIX, settings)
        options.update(
            (name.lower(), value)
            for name, value in _extract_prefixed_options(
                SECRET_PREFIX, environment or {}
            ).items()
        )
        return cls(settings[FORMAT_SETTING], options)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` directly from the executors. File and JDBC sources create the table if it does not exist."""
        df.write.format(self.format).options(**self.options).mode("append").save()

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.format(self.format).options(**self.options).load()


def _extract_prefixed_options(
    prefix: str, settings: Mapping[str, str]
) -> dict[str, str]:
    return {
        name.removeprefix(prefix): value
        for name, value in settings.items()
        if name.startswith(prefix)
    }
