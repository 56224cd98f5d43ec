"""Mix sources to target weights by upsampling and downsampling their documents.

A single aggregation gives each source's size, which determines its sampling rate. Each document's
copy count is derived from that rate and a hash, so no source needs to be collected or sorted.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctua.llm.frames import stored, unwrap_rows, wrap_rows
from punctua.llm.words import WORD
from punctua.operators.ordered import with_running_totals

_FRACTION_BITS = 53


@dataclass(frozen=True)
class Mixture:
    """Configuration for a data mixture.

    ``weights`` maps sources to weights; ``None`` is the null source, and unlisted sources get 0.
    A sequence is instead assigned round-robin to the sources in code point order, nulls last.
    The target size is ``total`` times the corpus size, with each source capped at ``max_repeats``
    times its own size. Any excess over a cap is redistributed by weight among the other sources.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total: float = 1.0
    max_repeats: float = 4.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.total, self.max_repeats) < 0:
            raise ValueError(
                "a mixture needs weights, and none of its numbers may be negative"
            )


def word_count(text: str = "text") -> Column:
    """Count words, the default measure of document size. A null text counts as 0."""
    return F.zeroifnull(F.regexp_count(text, F.lit(WORD))).cast("bigint")


def mix_sources(
    documents: DataFrame,
    mixture: Mixture,
    size: Column | None = None,
    key: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Replicate each row by its copy count from ``plan_mix``, adding a ``copy`` index."""
    plan = _compute_copy_counts(documents, mixture, size, key, source)
    return unwrap_rows(explode_copies(plan), "copy")


def shuffled_mix(
    documents: DataFrame,
    mixture: Mixture,
    size: Column | None = None,
    key: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Like ``mix_sources``, but add no columns and shuffle rows to interleave sources and copies."""
    copies = explode_copies(_compute_copy_counts(documents, mixture, size, key, source))
    with_shuffle_key = copies.select("row", F.xxhash64("draw", "copy").alias("place"))
    return unwrap_rows(
        with_shuffle_key.hint("rebalance", "place").sortWithinPartitions("place")
    )


def plan_mix(
    documents: DataFrame,
    mixture: Mixture,
    size: Column | None = None,
    key: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Add per-row ``size`` and ``copies``, and per-source ``source_size``, ``target`` and ``rate``.

    Each document gets ``floor(rate)`` copies, plus one with probability ``rate - floor(rate)``.
    Sampling uses a hash of ``key`` and the seed, so it is deterministic across reruns and retries.

    A null size counts as 0, and null is treated as its own source. A source of size 0 has rate 0.
    Duplicate rows all count; rows with the same key, including null, get the same random draw.
    Other columns pass through, unless an output column of the same name overwrites them.
    """
    plan = _compute_copy_counts(documents, mixture, size, key, source)
    return unwrap_rows(plan, "size", "source_size", "target", "rate", "copies")


def explode_copies(plan: DataFrame, keep_unused: bool = False) -> DataFrame:
    """Explode each row into ``copies`` rows with a zero-based ``copy`` index.

    If ``keep_unused`` is true, rows with no copies are kept with a null ``copy``.
    """
    copy_indices = F.when(
        F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1)
    )
    return plan.withColumn(
        "copy", (F.explode_outer if keep_unused else F.explode)(copy_indices)
    )


def _compute_copy_counts(
    documents: DataFrame, mixture: Mixture, size: Column | None, key: str, source: str
) -> DataFrame:
    random_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(mixture.seed), key), 64 - _FRACTION_BITS
    )
    wrapped = wrap_rows(
        documents,
        source=F.col(source),
        size=word_count() if size is None else F.zeroifnull(size).cast("bigint"),
        draw=random_bits / float(2**_FRACTION_BITS),
    )
    source_sizes = stored(
        wrapped.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    rates = _with_sampling_rates(
        stored(_with_source_weights(source_sizes, mixture.weights)), mixture
    )
    rates = rates.withColumnRenamed("source", "rated_source")
    base_copies = F.floor("rate")
    return wrapped.join(
        rates, F.col("source").eqNullSafe(F.col("rated_source"))
    ).withColumn(
        "copies",
        base_copies + (F.col("draw") < F.col("rate") - base_copies).cast("bigint"),
    )


def _with_source_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    ranked = with_running_totals(
        sources, [], [F.asc_nulls_last("source")], sums={"n": F.lit(1)}
    )
    weight_index = (F.col("n_before") % len(weights)).cast("int")
    weight = F.lit([float(weight) for weight in weights])[weight_index]
    return ranked.select("source", "source_size", weight.alias("weight"))


def _with_sampling_rates(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Add ``target`` and ``rate``, redistributing any excess until no source exceeds its cap."""
    size = F.col("source_size")
    weight = F.col("weight")
    cap = size * float(mixture.max_repeats)
    size_per_weight = 0.0
    while True:
        is_capped = cap <= size_per_weight * weight
        remaining_budget = F.sum(size) * mixture.total - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        uncapped_weight = F.sum(F.when(~is_capped, weight))
        (next_size_per_weight,) = sources.agg(
            F.try_divide(remaining_budget, uncapped_weight)
        ).first()
        if next_size_per_weight is None or next_size_per_weight <= size_per_weight:
            break
        size_per_weight = next_size_per_weight
    target = F.least(cap, size_per_weight * weight)
    rate = F.coalesce(F.try_divide(target, size), F.lit(0.0))
    return sources.select("source", size, target.alias("target"), rate.alias("rate"))
