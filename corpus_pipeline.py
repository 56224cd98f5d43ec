"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the corpus directory. Its result is
materialized as a Parquet table, so losing an executor only reruns that executor's tasks.

Every stage processes texts of any length without truncation and returns empty output for empty
input. All but the last preserve their input columns, including extra columns with any name.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctua.llm.corpus import TRAINING_MIXTURE, Corpus, training_vocabulary
from punctua.llm.frames import stored
from punctua.llm.jaccard_join import drop_near_duplicates
from punctua.llm.line_dedup import deduplicate_lines
from punctua.llm.mixing import shuffled_mix
from punctua.llm.packing import pack_documents, sequence_pieces
from punctua.llm.quality_rules import clean_documents
from punctua.session import build_session


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that fail the quality rules.

    Null and empty texts are dropped. Only the text is checked, so duplicates get the same result.
    """
    return _recompute_n_chars(clean_documents(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate three-line spans, keeping the first, and drop documents that this empties.

    Null and empty texts pass through unchanged. Null ids sort first. Rows with the same id and
    text count as one document and are not deduplicated against each other.
    """
    return _recompute_n_chars(deduplicate_lines(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% five-word shingle overlap).

    Rows with a null id or no words are never clustered and are always kept. Rows with the same id
    count as one document and are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, then shuffle them.

    Null is treated as its own source. Null and empty texts do not count toward a source's size but
    are sampled at its rate, which is 0 if the source has no words. Duplicate rows all count, and
    rows with the same id get the same random draw.
    """
    return shuffled_mix(docs, TRAINING_MIXTURE)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning one row per piece with token ids and a checksum.

    A null or empty text yields only the end-of-document token. Duplicate rows are all packed,
    including those with a null id.
    """
    pieces = sequence_pieces(pack_documents(docs, training_vocabulary()))
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of the corpus in ``sf_dir``."""
    df = Corpus(spark, sf_dir).documents()
    for _, stage in STAGES:
        df = stored(stage(spark, df, sf_dir))
    return df


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the pipeline from the command line and write the result as Parquet."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the pieces of the sequences")
    args = parser.parse_args(argv)
    run(spark or build_session("corpus-pipeline"), args.corpus).write.parquet(
        args.output
    )


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


if __name__ == "__main__":
    main()
