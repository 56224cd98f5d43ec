"""DataFrame builders and synthetic text generators for the corpus operator tests."""

import random
import re

from pyspark.sql.types import StructType

from punctua.sources.literals import create_literal_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Synthetic edge cases for word splitting, line splitting and tokenization.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "word",
    "\n\nA line.\r\n\r\nA line.\r\n",
    "  two  spaces   and\ttabs \n and a trailing one ",
    "no\u00a0 break\u2003 em\u3000 wide\u0085 next \u00a0 \u2028 x",
    "it's we'll they've 's ' s don't",
    "日本語の文章です。 句読点も あります。",
    "emoji 👩‍👩‍👧 and e\u0301 and \x00 nul \x1c file \x7f",
    "before <|endoftext|> after  <|endoftext|><|endoftext|> ",
    "x" * 5000,
    "ÄÖÜ İ ß Straße STRASSE",
]


def table(spark, schema, rows=()):
    return create_literal_df(spark, StructType.fromDDL(schema), rows)


def documents(spark, texts):
    return table(spark, DOCUMENT_SCHEMA, enumerate(texts))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, count):
    return [
        "".join(rng.choices("abcdefghijklmnoé", k=rng.randint(2, 9)))
        for _ in range(count)
    ]


def random_sentence(rng: random.Random, n_words=12):
    return " ".join(random_words(rng, n_words)).capitalize() + "."


def plan_uses_python(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|Arrow", plan))
