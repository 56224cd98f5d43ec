import random

import duckdb
import pytest

from punctua.llm.line_dedup import remove_repeated_windows
from punctua.llm.queries import LINE_DEDUP_SQL, run_line_dedup
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    plan_uses_python,
    table,
)
from tests.support.compare import records, collect_sorted_tuples


def reference_deduplicate(texts, window_size):
    seen = set()
    for text in texts:
        lines = (text or "").split("\n")
        content_lines = [
            (i, line.strip(" \t\x0b\x0c\r")) for i, line in enumerate(lines)
        ]
        content_lines, removed_indices = [
            pair for pair in content_lines if pair[1]
        ], set()
        for start in range(len(content_lines) - window_size + 1):
            line_indices, window = zip(*content_lines[start : start + window_size])
            if window in seen:
                removed_indices.update(range(line_indices[0], line_indices[-1] + 1))
            seen.add(window)
        yield text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )


@pytest.mark.parametrize("size", [1, 3])
def test_line_dedup_matches_brute_force(spark, size):
    rng = random.Random(size)
    lines = [*"abcdefghij", " a", "b\r", "", "  "]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 14))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "\n".join(str(rng.randrange(30)) for _ in range(50_000)),
    ]
    result = remove_repeated_windows(documents(spark, texts).repartition(5), size)
    assert collect_sorted_tuples(result, "doc_id", "text") == list(
        enumerate(reference_deduplicate(texts, size))
    )
    assert not plan_uses_python(result)


def test_merges_overlapping_windows_and_keeps_first_occurrence(spark):
    texts = [
        "a\nb\nc\nd",
        "x\na\nb\n\nc\nd\ny\na\nb\nc",
        "a\nb\nz\nc\nd",
        "b\nc\nd",
        "p\nq\nr\n" * 3,
    ]
    result = records(remove_repeated_windows(documents(spark, texts)).orderBy("doc_id"))
    assert [row["text"] for row in result] == [
        texts[0],
        "x\ny",
        texts[2],
        "",
        "p\nq\nr\n",
    ]
    assert [tuple(span.values()) for span in result[1]["removed_spans"]] == [
        (1, 5),
        (7, 9),
    ]
    assert (result[1]["n_lines"], result[1]["n_removed_lines"]) == (10, 8)


def test_handles_null_keys_duplicate_keys_and_conflicting_columns(spark):
    passage = "a\nb\nc"
    rows = [
        (None, passage, 1, 1),
        (None, passage, 2, 2),
        (5, passage, 3, 3),
        (5, "d\ne\nf", 4, 4),
    ]
    result = remove_repeated_windows(
        table(spark, f"{DOCUMENT_SCHEMA}, lines int, N_LINES int", rows)
    )
    assert collect_sorted_tuples(result, "lines", "text", "n_lines") == [
        (1, passage, 3),
        (2, passage, 3),
        (3, "", 3),
        (4, "d\ne\nf", 3),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_windows(table(spark, DOCUMENT_SCHEMA)).collect() == []


def test_query_matches_reference_sql(spark, corpus):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{corpus}/documents.parquet'"
        )
        expected = sorted(connection.sql(LINE_DEDUP_SQL).fetchall())
    assert any(n_removed for *_, n_removed in expected)
    assert collect_sorted_tuples(run_line_dedup(spark, corpus)) == expected
