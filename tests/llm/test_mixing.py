from collections import Counter

import pytest
from pyspark.sql import functions as F

from punctua.llm.mixing import Mixture, mix_sources, plan_mix
from punctua.llm.queries import run_source_mixing
from tests.llm.support import plan_uses_python, table, split_words
from tests.support.compare import records, collect_sorted_tuples

SOURCED_DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def plan_targets(spark, sizes, mixture):
    rows = [
        (doc_id, "w " * size, source)
        for doc_id, (source, size) in enumerate(sizes.items())
    ]
    return dict(
        collect_sorted_tuples(
            plan_mix(table(spark, SOURCED_DOCUMENT_SCHEMA, rows), mixture),
            "source",
            "target",
        )
    )


def test_weights_cycle_over_sources_in_code_point_order_with_nulls_last(spark):
    sizes = dict.fromkeys([None, "é", "a", "B", "a10"], 120)
    targets = plan_targets(spark, sizes, Mixture((3, 1, 2), total=1, max_repeats=9))
    assert targets == {"B": 180, "a": 60, "a10": 120, "é": 180, None: 60}


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # Source a is capped at 20 of the 450 words, raising b's target from 150 to 215 (cap: 180).
    targets = plan_targets(
        spark, {"a": 10, "b": 90, "c": 200}, Mixture((1,), total=1.5, max_repeats=2)
    )
    assert targets == {"a": 20, "b": 180, "c": 250}


def test_unlisted_sources_get_zero_target_even_if_total_is_unreachable(spark):
    mixture = Mixture({"a": 1, None: 1, "empty": 5}, total=3, max_repeats=2)
    targets = plan_targets(
        spark, {"a": 10, None: 5, "other": 100_000, "empty": 0}, mixture
    )
    assert targets == {"a": 20, None: 10, "other": 0, "empty": 0}


def test_copy_counts_match_sampling_rate_regardless_of_partitioning(spark):
    source = F.when(F.col("id") % 3 == 0, "rare").otherwise("hot").alias("source")
    docs_df = spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.lit("w").alias("text"), source
    )
    mixture = Mixture({"rare": 3, "hot": 1})
    mixed_df = mix_sources(docs_df, mixture)
    assert not plan_uses_python(mixed_df)
    actual = collect_sorted_tuples(mixed_df, "source", "doc_id", "copy")
    assert actual == collect_sorted_tuples(
        mix_sources(docs_df.repartition(3), mixture), "source", "doc_id", "copy"
    )

    copies = Counter((source, doc_id) for source, doc_id, _ in actual)
    assert {n for (source, _), n in copies.items() if source == "rare"} == {2, 3}
    assert {n for (source, _), n in copies.items() if source == "hot"} == {1}
    totals = Counter(source for source, *_ in actual)
    assert totals == pytest.approx({"rare": 22_500, "hot": 7_500}, rel=0.03)


def test_handles_nulls_duplicate_rows_and_column_name_collisions(spark):
    rows = [
        (None, "a b", None, 7, 8, 9),
        (None, "a b", None, 7, 8, 9),
        (1, None, None, 1, 2, 3),
    ]
    docs_df = table(
        spark, f"{SOURCED_DOCUMENT_SCHEMA}, rate int, copies int, copy int", rows
    )
    mixed_df = mix_sources(docs_df, Mixture((1,), total=2))
    assert mixed_df.columns == docs_df.columns
    assert Counter(collect_sorted_tuples(mixed_df, "rate", "copies", "copy")) == {
        (7, 8, 0): 2,
        (7, 8, 1): 2,
        (1, 2, 0): 1,
        (1, 2, 1): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        mix_sources(table(spark, SOURCED_DOCUMENT_SCHEMA), Mixture((1, 2))).collect()
        == []
    )


@pytest.mark.parametrize("weights", [(), {"a": -1}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        Mixture(weights)


def test_query_reports_every_document(spark, corpus, corpus_rows):
    docs_by_id = {row["doc_id"]: row for row in corpus_rows("documents")}
    result = records(run_source_mixing(spark, corpus))
    assert {row["doc_id"]: row["size"] for row in result} == {
        doc_id: len(split_words(row["text"])) for doc_id, row in docs_by_id.items()
    }
    targets = {docs_by_id[row["doc_id"]]["source"]: row["target"] for row in result}
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(row["size"] for row in result)
    )
    for row in result:
        assert row["taken"] == row["copies"] * row["size"] <= 2 * row["size"]
        assert abs(row["copies"] - row["target"] / row["source_size"]) < 1


def test_query_reports_duplicate_rows_separately(spark, tmp_path):
    rows = [(1, "a b c", "web"), (1, "a b c", "web"), (2, "a b", "web")]
    table(spark, SOURCED_DOCUMENT_SCHEMA, rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = collect_sorted_tuples(
        run_source_mixing(spark, str(tmp_path)), "doc_id", "size", "taken"
    )
    assert [(doc_id, size) for doc_id, size, _ in result] == [(1, 3), (1, 3), (2, 2)]
    assert all(size <= sampled_words <= 2 * size for _, size, sampled_words in result)
