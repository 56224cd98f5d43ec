"""Queries that run each operator on the full tables of a corpus, with production parameters."""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from punctua.llm import warc
from punctua.llm.corpus import TRAINING_MIXTURE, Corpus, training_vocabulary
from punctua.llm.frames import stored
from punctua.llm.html_text import extract_main_text
from punctua.llm.jaccard_join import SimilarityConfig, similarity_components
from punctua.llm.line_dedup import remove_repeated_windows
from punctua.llm.mixing import explode_copies, plan_mix, word_count
from punctua.llm.packing import pack_documents, sequence_pieces
from punctua.llm.quality_rules import judge_documents
from punctua.llm.token_store import write_token_store
from punctua.llm.tokens import ID_TYPE
from punctua.llm.url_filter import ALLOW, BLOCK, classify_urls, mine_block_rules
from punctua.sources.literals import create_literal_df
from punctua.sources.workspace import new_scratch_path

NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(shingle_words=4, threshold=0.85)

# Manually curated URL rules, as (host, path, verdict).
LISTED_URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)

# Reference SQL for cross-checking two of the operators against DuckDB.
LINE_DEDUP_SQL = files(__package__).joinpath("sql/line_dedup.sql").read_text("utf-8")
JACCARD_JOIN_SQL = (
    files(__package__).joinpath("sql/jaccard_join.sql").read_text("utf-8")
)


def run_quality_rules(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the quality metrics, pass/fail flag and cleaned text of each document."""
    documents = Corpus(spark, corpus_dir).documents().select("doc_id", "text")
    return judge_documents(documents).drop("text")


def run_packing(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return each piece with its checksum."""
    sequences = pack_documents(
        Corpus(spark, corpus_dir).documents(), training_vocabulary()
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return sequence_pieces(sequences).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def run_html_extraction(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(Corpus(spark, corpus_dir).pages())
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def run_token_store(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all documents to a token store, read them back and return per-document metadata."""
    documents = Corpus(spark, corpus_dir).documents()
    store_dir = new_scratch_path(spark, "tokens")
    tokens_df = write_token_store(documents, training_vocabulary(), store_dir).read(
        spark
    )
    n_tokens = (F.length("ids") / ID_TYPE.itemsize).cast("bigint").alias("n_tokens")
    return tokens_df.select(
        "doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32")
    )


def run_jaccard_join(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.85 on four-word shingles."""
    return similarity_components(
        Corpus(spark, corpus_dir).documents(), NEAR_DUPLICATE_SIMILARITY
    )


def run_url_filter(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Classify page URLs with manual rules and rules mined from low-quality or toxic pages."""
    corpus = Corpus(spark, corpus_dir)
    pages = corpus.pages().select("page_id", "url")
    is_bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    labels = corpus.labels().select(
        F.col("doc_id").alias("page_id"), is_bad.alias("bad")
    )
    schema = StructType.fromDDL("host string, path string, verdict string")
    manual_rules = create_literal_df(spark, schema, LISTED_URL_RULES)
    return classify_urls(
        pages, manual_rules, mine_block_rules(pages.join(labels, "page_id"))
    ).drop("url")


def run_source_mixing(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Apply the training mixture and count the words sampled per row, including duplicate rows."""
    documents = Corpus(spark, corpus_dir).documents()
    row_id = F.monotonically_increasing_id().alias("number")
    word_counts = stored(
        documents.select(row_id, "doc_id", "source", word_count().alias("size"))
    )
    copies = explode_copies(
        plan_mix(word_counts, TRAINING_MIXTURE, F.col("size")), keep_unused=True
    )
    return (
        copies.groupBy("number", "doc_id", "size", "source_size", "target")
        .agg(
            (F.count("copy") * F.col("size")).alias("taken"),
            F.count("copy").alias("copies"),
        )
        .drop("number")
    )


def run_line_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Deduplicate three-line spans across the corpus, keeping the first occurrence."""
    documents = Corpus(spark, corpus_dir).documents().select("doc_id", "text")
    return remove_repeated_windows(documents).drop("removed_spans")


def run_warc_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads and read back each page's metadata."""
    archive_dir = new_scratch_path(spark, "archive")
    warc.write_archive(Corpus(spark, corpus_dir).pages(), archive_dir)
    records = warc.record_table(warc.chunk_table(spark, archive_dir))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
