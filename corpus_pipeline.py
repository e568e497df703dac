"""Five-stage pipeline that turns raw documents into a packed training sequence layout.

Each stage takes the Spark session, the previous stage's output documents, and the data directory.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from viewtide.llm.corpus import read_table
from viewtide.llm.decontamination import drop_contaminated
from viewtide.llm.packing import assemble_sequences, pack_pieces
from viewtide.llm.queries import TOKENIZER, sequence_layout
from viewtide.llm.repetition import drop_repetitive
from viewtide.llm.secret_scan import redact_secrets
from viewtide.llm.simhash import SimHashConfig, drop_near_duplicates
from viewtide.llm.tokens import tokenize_into_chunks, get_tokenizer_path
from viewtide.session import create_session, materialize_with_cleanup, working_area


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or too repetitive."""
    return drop_repetitive(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the lowest ID in each group."""
    return drop_near_duplicates(docs, SimHashConfig(shingle_words=3, max_distance=3))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of at least 5% benchmark text."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact each credential with a placeholder naming its type."""
    return redact_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a sequence."""
    return sequence_layout(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    return _run_stages(STAGES, spark, sf_dir)


def write_sequences(spark: SparkSession, sf_dir: str, path: str) -> None:
    """Like :func:`run`, but write the sequences' token IDs to a new ``path`` instead of returning their layout."""
    with working_area(spark):
        chunks_df = tokenize_into_chunks(
            _run_stages(STAGES[:-1], spark, sf_dir), get_tokenizer_path(TOKENIZER)
        )
        assemble_sequences(pack_pieces(chunks_df)).write.parquet(path)


def _run_stages(stages: list, spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each result as Parquet so executor loss only affects part of one stage.

    Intermediate results are deleted at the end because they contain text that later stages drop or redact.
    """

    def apply_stages() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        for _, stage in stages[:-1]:
            docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
        return stages[-1][1](spark, docs, sf_dir)

    return materialize_with_cleanup(spark, apply_stages)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="the folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the sequences"
    )
    arguments = parser.parse_args()
    write_sequences(create_session(), arguments.data, arguments.output)
