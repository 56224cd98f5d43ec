import random
import re
import string
from fractions import Fraction
from itertools import combinations

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from punctua.llm import jaccard_join as join_module
from punctua.llm.frames import stored
from punctua.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_join,
    similarity_components,
)
from punctua.llm.partenum import PartEnum
from punctua.llm.queries import JACCARD_JOIN_SQL, run_jaccard_join
from punctua.llm.words import Hashes, mix64
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    table,
    split_words,
)
from tests.support.compare import collect_sorted_tuples

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, width):
    words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_links(shingle_sets, threshold):
    return {
        (id_a, id_b): len(set_a & set_b) / len(set_a | set_b)
        for (id_a, set_a), (id_b, set_b) in combinations(enumerate(shingle_sets), 2)
        if set_a and len(set_a & set_b) >= Fraction(str(threshold)) * len(set_a | set_b)
    }


def reference_components(n_nodes, edges):
    labels = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = [low if label == high else label for label in labels]
    return labels


@pytest.fixture(scope="module")
def texts():
    """Build varied-length near-duplicates, a dense cluster, a chain and texts sharing a prefix."""
    rng = random.Random(8)

    def apply_random_edits(words, n_edits):
        words = list(words)
        for _ in range(n_edits):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 1))
        return words

    word_lists = []
    for length in (1, 3, 5, 8, 12, 20, 26, 39, 60, 90, 130, 400):
        base = random_words(rng, length)
        word_lists += [
            base,
            base + random_words(rng, 1),
            base + random_words(rng, length // 6),
        ]
        word_lists += [
            apply_random_edits(base, rng.randint(0, 1 + length // 30)) for _ in range(6)
        ]
    cluster_base, chain_words, shared_prefix = (
        random_words(rng, n) for n in (120, 400, 50)
    )
    word_lists += [
        apply_random_edits(cluster_base, rng.randint(0, 4)) for _ in range(120)
    ]
    word_lists += [chain_words[start : start + 100] for start in range(0, 300, 6)]
    word_lists += [
        shared_prefix + random_words(rng, rng.randint(1, 60)) for _ in range(60)
    ]
    texts = (
        [" ".join(words) for words in word_lists]
        + 2 * EDGE_CASE_TEXTS
        + ["WORD", "äöü İ ß straße strasse"]
    )
    rng.shuffle(texts)
    return texts


@settings(max_examples=400, deadline=None)
@given(
    st.integers(1, 300),
    st.sampled_from([Fraction(1, 2), Fraction(4, 5), Fraction(17, 20), Fraction(1)]),
    st.integers(2, 4),
    st.randoms(),
)
def test_signature_overlap_exceeds_slack_at_threshold(n_shared, threshold, cells, rng):
    n_different = int(n_shared / threshold) - n_shared
    elements = mix64(np.arange(n_shared + n_different) + rng.getrandbits(40))
    offset = rng.randint(0, n_different)
    pair = elements[: n_shared + offset], elements[offset:]
    hashed_sets = Hashes(
        np.concatenate(pair), np.array([len(hashes) for hashes in pair])
    )
    set_ids, bands, slack, signatures = PartEnum(threshold, cells).sign(hashed_sets)

    shared_band = max(bands[set_ids == 0].min(), bands[set_ids == 1].min())
    entries = np.split(signatures.values, signatures.bounds()[1:-1])
    first, second = np.flatnonzero(bands == shared_band)
    assert len(np.intersect1d(entries[first], entries[second])) > max(
        slack[[first, second]]
    )


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(4, 0.85),
        SimilarityConfig(5, 0.8, 3000),
        SimilarityConfig(1, 0.5, 10_000),
    ],
)
def test_components_match_brute_force(spark, texts, similarity):
    shingle_sets = [shingles(text, similarity.shingle_words) for text in texts]
    labels = reference_components(
        len(texts), brute_force_links(shingle_sets, similarity.threshold)
    )
    result = similarity_components(documents(spark, texts).repartition(4), similarity)
    assert collect_sorted_tuples(result) == [
        (i, len(shingle_sets[i]), labels[i]) for i in range(len(texts))
    ]


def test_finds_all_similar_pairs_of_distinct_sets(spark, texts):
    shingle_sets = [shingles(text, 4) for text in texts]
    representatives = [
        shingle_sets.index(s) if s else i for i, s in enumerate(shingle_sets)
    ]
    expected = [
        (id_a, id_b, jaccard)
        for (id_a, id_b), jaccard in brute_force_links(shingle_sets, 0.85).items()
        if representatives[id_a] == id_a and representatives[id_b] == id_b
    ]
    members, links = jaccard_join(
        documents(spark, texts), SimilarityConfig(4, 0.85, 5000)
    )
    assert collect_sorted_tuples(members, "doc_id", "representative") == list(
        enumerate(representatives)
    )
    assert collect_sorted_tuples(links) == expected


def test_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(20)]
    texts = [" ".join(words), " ".join(words[:17]), " ".join(words[4:])]
    _, links = jaccard_join(documents(spark, texts), SimilarityConfig(1, 0.85))
    assert collect_sorted_tuples(links) == [(0, 1, 0.85)]


def test_shared_boilerplate_generates_few_candidates(spark, monkeypatch):
    rng = random.Random(9)
    boilerplate = random_words(rng, 60)
    texts = [
        " ".join(boilerplate + random_words(rng, rng.randint(90, 200)))
        for _ in range(1000)
    ]
    monkeypatch.setattr(
        join_module, "_checked_links", lambda candidates, *_: candidates
    )
    assert jaccard_join(documents(spark, texts)).links.count() < 50


def test_dedup_preserves_null_keys_repeated_rows_and_conflicting_columns(spark):
    rows = [
        (1, "a", 0),
        (1, "a", 0),
        (2, "A", 1),
        (2, "b", 2),
        (3, "b", 3),
        (None, "a", 4),
    ]
    rows += [(4, None, 5), (5, None, 6)]
    result = drop_near_duplicates(
        table(spark, f"{DOCUMENT_SCHEMA}, component_id int", rows)
    )
    assert collect_sorted_tuples(result) == [
        (1, "a", 0),
        (1, "a", 0),
        (4, None, 5),
        (5, None, 6),
        (None, "a", 4),
    ]


def test_empty_input_returns_no_components(spark):
    assert similarity_components(table(spark, DOCUMENT_SCHEMA)).collect() == []


def test_query_matches_reference_sql(spark, corpus):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{corpus}/documents.parquet'"
        )
        expected = sorted(connection.sql(JACCARD_JOIN_SQL).fetchall())
    assert any(doc_id != component_id for doc_id, _, component_id in expected)
    assert collect_sorted_tuples(run_jaccard_join(spark, corpus)) == expected


def test_text_column_is_not_broadcast_even_for_small_files(spark, monkeypatch, capsys):
    def explain_and_store(df):
        df.explain("formatted")
        return stored(df)

    monkeypatch.setattr(join_module, "stored", explain_and_store)
    shared_prefix = " ".join(random_words(random.Random(4), 200))
    links = jaccard_join(
        stored(documents(spark, [f"{shared_prefix} {n}" for n in range(5)]))
    ).links
    assert links.count() == 10
    broadcast_inputs = re.findall(
        r"BroadcastExchange\nInput .*", capsys.readouterr().out
    )
    assert broadcast_inputs and not any(
        "text#" in columns for columns in broadcast_inputs
    )
