"""Reader for a corpus: a folder of Parquet tables with documents, raw pages and labels."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from punctua.llm.mixing import Mixture
from punctua.llm.tokens import Vocabulary

TOKENIZER_FILE = "byte_bpe_50k.json"
TRAINING_MIXTURE = Mixture(weights=(3, 1, 2), total=1.5, max_repeats=2)


def training_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the vocabulary used to tokenize training data. The end-of-document token id is 0."""
    return Vocabulary.from_file(TOKENIZER_FILE, tokenizer_dir, end_id=0)


@dataclass(frozen=True)
class Corpus:
    """Reads corpus tables from ``<folder>/<name>.parquet``."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return self._read("documents")

    def pages(self) -> DataFrame:
        """Read the pages table: ``page_id``, ``url`` and ``html``."""
        return self._read("pages")

    def labels(self) -> DataFrame:
        """Read the ``quality`` and ``toxic`` labels (0 or 1) for a subset of ``doc_id`` values."""
        return self._read("labels")

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}.parquet")
