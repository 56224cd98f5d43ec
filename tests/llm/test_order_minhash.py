import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from punctua.llm.order_minhash import OrderMinHash, with_fingerprints
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    random_sentence,
    table,
)
from tests.support.compare import collect_sorted_tuples

LOW_VARIANCE_MINHASH = OrderMinHash(n_hashes=1024)


def estimate_similarities(spark, pairs, minhash=LOW_VARIANCE_MINHASH):
    pairs_df = table(
        spark, "n int, a string, b string", [(n, *pair) for n, pair in enumerate(pairs)]
    )
    similarity = minhash.likeness(
        minhash.fingerprint("a"), minhash.fingerprint("b")
    ).alias("likeness")
    return [value for _, value in collect_sorted_tuples(pairs_df, "n", similarity)]


def simulate_collision_probability(text_a, text_b, minhash, trials=4000):
    """Estimate the collision probability by randomly permuting occurrence-indexed k-mers."""

    def iter_indexed_kmers(text):
        padded = f"{chr(0) * (minhash.k - 1)}{text}{chr(0) * (minhash.k - 1)}"
        counts = Counter()
        for start in range(len(padded) - minhash.k + 1):
            kmer = padded[start : start + minhash.k]
            counts[kmer] += 1
            yield kmer, counts[kmer]

    kmer_lists = list(iter_indexed_kmers(text_a)), list(iter_indexed_kmers(text_b))
    kmer_ids = {
        kmer: i for i, kmer in enumerate(sorted({*kmer_lists[0], *kmer_lists[1]}))
    }
    ranks = np.random.default_rng(0).random((trials, len(kmer_ids)))
    signatures = []
    for kmers in kmer_lists:
        min_indices = np.argsort(ranks[:, [kmer_ids[kmer] for kmer in kmers]])[
            :, : minhash.picks
        ]
        signatures.append(
            [[kmers[i][0] for i in sorted(indices)] for indices in min_indices]
        )
    return np.mean([a == b for a, b in zip(*signatures)])


@pytest.mark.parametrize("picks", [2, 3])
def test_similarity_matches_simulated_collision_probability(spark, picks):
    rng = random.Random(5)
    minhash = OrderMinHash(k=4, picks=picks, n_hashes=1024)
    a, b, c = (random_sentence(rng, 15) for _ in range(3))
    pairs = [(a + b, b + a), (a + b, a + c), (a, a * 3), (a, c), ("ab" * 40, "ab" * 30)]
    expected = [simulate_collision_probability(*pair, minhash) for pair in pairs]
    assert estimate_similarities(spark, pairs, minhash) == pytest.approx(
        expected, abs=0.06
    )


def test_similarity_decreases_with_edit_count(spark):
    rng = random.Random(6)
    text = random_sentence(rng, 400)

    def apply_random_edits(n_edits):
        positions = set(rng.sample(range(len(text)), n_edits))
        return "".join("#" if i in positions else char for i, char in enumerate(text))

    scores = estimate_similarities(
        spark, [(text, apply_random_edits(n)) for n in (0, 5, 25, 100, 600)]
    )
    assert scores[0] == 1 and scores[-1] < 0.02
    assert scores == sorted(set(scores), reverse=True)


def test_similarity_is_sensitive_to_order_and_suffix_of_long_text(spark):
    rng = random.Random(7)
    parts = [random_sentence(rng, 400) for _ in range(40)]
    text = "".join(parts)
    pairs = [
        (text, "".join(reversed(parts))),
        (text, "".join(parts[:20]) + random_sentence(rng, 8000)),
    ]
    # Reversed: two sampled k-mers keep their order only if both are in the same part (1 in 40).
    # Second half replaced: the texts share a third of all k-mers.
    assert estimate_similarities(spark, pairs) == pytest.approx(
        [1 / 40, 1 / 9], abs=0.03
    )


def test_edge_case_fingerprints_are_distinct_except_null_and_empty(spark):
    docs_df = (
        documents(spark, EDGE_CASE_TEXTS * 2)
        .withColumn("fingerprint", F.lit(0))
        .repartition(3)
    )
    actual = [
        value
        for _, value in collect_sorted_tuples(
            with_fingerprints(docs_df), "doc_id", "fingerprint"
        )
    ]
    assert actual[: len(EDGE_CASE_TEXTS)] == actual[len(EDGE_CASE_TEXTS) :]
    assert actual[0] == actual[1]
    assert len(set(actual)) == len(EDGE_CASE_TEXTS) - 1
    assert set(map(len, actual)) == {256}


def test_empty_input_returns_no_rows(spark):
    assert with_fingerprints(table(spark, DOCUMENT_SCHEMA)).collect() == []
