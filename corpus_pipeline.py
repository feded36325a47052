"""Pipeline that converts raw documents into packed training sequences."""

import argparse

from pyspark.sql import DataFrame, SparkSession

from quotemill.llm import stages
from quotemill.session import build_session

STAGES = [
    ("language_id", stages.keep_clear_languages),
    ("near_dedup", stages.drop_near_duplicates),
    ("secret_scan", stages.mask_secrets),
    ("source_mixing", stages.mix_sources),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in dataset directory ``sf_dir`` and return each chunk's sequence assignment."""
    return stages.run_stages(spark, sf_dir, STAGES)


def write_sequences(
    spark: SparkSession, data_dir: str, output: str, work_dir: str | None = None
) -> None:
    """Run the pipeline and write the packed sequences with their token IDs to a new Parquet table at ``output``.

    After a failure, rerunning with the same ``work_dir`` skips the completed stages.
    """
    docs_df = stages.run_stages(spark, data_dir, STAGES[:-1], work_dir)
    stages.assemble_sequences(spark, docs_df, data_dir).write.parquet(output)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("--data", required=True, help="folder with the documents table")
    parser.add_argument("--output", required=True, help="new folder for the sequences")
    parser.add_argument(
        "--work", help="folder for the stages' results; name it again to resume a run"
    )
    arguments = parser.parse_args()
    with build_session() as session:
        write_sequences(session, arguments.data, arguments.output, arguments.work)
