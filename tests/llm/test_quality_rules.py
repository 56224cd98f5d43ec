import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from punctua.llm.quality_rules import QualityRules, clean_documents, judge_documents
from punctua.llm.queries import run_quality_rules
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    random_sentence,
    table,
    split_words,
)
from tests.support.compare import records, collect_sorted_tuples

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
PROSE = "The ferry left at dawn and reached the island before the shops had opened."


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    tokens = ["a", "b", "B", "é#", "longer-than-eight", "\n", "\n", " ", "\t"]
    texts = [" ".join(rng.choices(tokens, k=rng.randint(0, 150))) for _ in range(200)]
    texts += [*EDGE_CASE_TEXTS, "\n".join(random_sentence(rng) for _ in range(20_000))]
    actual = collect_sorted_tuples(
        judge_documents(documents(spark, texts)), "doc_id", *METRIC_COLUMNS
    )
    assert actual == [
        (doc_id, *reference_metrics(text)) for doc_id, text in enumerate(texts)
    ]


def test_base_thresholds_are_inclusive(spark):
    repeated_text = "a b c d e x a b c d e"
    filler = [f"w{i}" for i in range(39)]
    texts = [" ".join(words) + " end." for words in (filler[:8], filler[:9])]
    texts += [
        " ".join([repeated_text, *words]) + " end."
        for words in (filler[:37], filler[:38])
    ]
    actual = collect_sorted_tuples(
        judge_documents(documents(spark, texts)), "n_words", "base_failed", "kept"
    )
    assert actual == [
        (9, True, False),
        (10, False, True),
        (49, True, False),
        (50, False, True),
    ]


def test_reports_first_violated_rule_for_each_line(spark):
    # Synthetic navigation, boilerplate and spam lines.
    cases = {
        "Home | News | Sport | Weather": "navigation",
        "Start » Produkte » Schuhe": "navigation",
        "Back to top": "navigation",
        "© 2020 Nobody. All rights reserved.": "boilerplate",
        "This site uses cookies.": "boilerplate",
        "A heading without an end": "punctuation",
        "buy$$$ now### cheap*** stuff%%%.": "punctuation",
        "WOW!! SO!! VERY!! GOOD!!": "punctuation",
        "Fine. But then it trails off for much longer than it ran": "punctuation",
        "": None,
        "Yes.": None,
        '"Is it far?"': None,
        "It costs $5 & tax.": None,
        "これは文です。": None,
        f"{PROSE} See page 4": None,
        f"{PROSE * 4} Its privacy policy was strict.": None,
    }
    violated_rule = QualityRules().broken_by(F.col("text")).alias("rule")
    assert (
        dict(collect_sorted_tuples(documents(spark, cases), "text", violated_rule))
        == cases
    )


def test_filters_lines_and_drops_document_only_above_removal_threshold(spark):
    menu = "Home | News | Sport | Weather"
    texts = [
        f"{menu}\n{PROSE}\n\n  Yes. \nAll rights reserved.",
        f"{PROSE}\n{'x' * 74}",
    ]
    texts.append(f"{PROSE}\n{'x' * 75}")
    below_limit, at_limit, above_limit = records(
        judge_documents(documents(spark, texts)).orderBy("doc_id")
    )
    assert below_limit["clean_text"] == f"{PROSE}\n\n  Yes. "
    assert (below_limit["n_navigation_lines"], below_limit["n_boilerplate_lines"]) == (
        1,
        1,
    )
    assert [row["kept"] for row in (below_limit, at_limit, above_limit)] == [
        True,
        True,
        False,
    ]
    assert at_limit["lost_share"] == 0.5


def test_cleaning_preserves_duplicate_rows_and_columns_with_colliding_names(spark):
    schema = (
        "doc_id bigint, text string, kept string, `clean.text` int, ROW int, lines int"
    )
    row = (None, f"Menu\n{PROSE}", "mine", 1, 2, 3)
    docs_df = table(spark, schema, [row, row, (1, None, None, None, None, None)])
    assert collect_sorted_tuples(clean_documents(docs_df)) == 2 * [
        (None, PROSE, "mine", 1, 2, 3)
    ]
    assert collect_sorted_tuples(judge_documents(docs_df), "kept", "lines") == [
        (False, None),
        (True, 3),
        (True, 3),
    ]


@pytest.mark.parametrize("operator", [judge_documents, clean_documents])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(table(spark, DOCUMENT_SCHEMA)).collect() == []


def test_quality_filter_agrees_with_corpus_labels(spark, medium_recording):
    labels_df = spark.read.parquet(f"{medium_recording}/labels.parquet")
    labelled_df = run_quality_rules(spark, medium_recording).join(labels_df, "doc_id")
    counts = Counter(
        collect_sorted_tuples(
            labelled_df.filter(~F.col("base_failed")), "quality", "kept"
        )
    )
    assert counts[1, False] <= 0.01 * counts[1, True]
    assert counts[0, True] <= 0.1 * counts[0, False]
