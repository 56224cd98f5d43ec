"""Classify URLs with an allow/block list, falling back to association rules mined from labels.

FP-growth finds frequent token itemsets among bad URLs. Itemsets that meet the support and
confidence thresholds become rules, stored in an inverted index keyed by each rule's rarest token.
A URL is then compared only with the rules indexed by its own tokens.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice
from math import ceil
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctua.functions import ColumnOrName
from punctua.llm.frames import stored, unwrap_rows, wrap_rows

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class RuleMiningConfig:
    """Thresholds for mining rules from itemsets of up to ``max_rule_tokens`` tokens.

    The bad URLs containing an itemset must number at least ``min_count``, and make up at least
    ``min_support`` of all labelled URLs and ``min_confidence`` of those containing the itemset.

    Spark's FP-growth enumerates frequent itemsets of every length, which is exponential in a URL's
    token count. URLs with more than ``basket_tokens`` frequent tokens are therefore mined level by
    level, up to the maximum rule length. ``basket_tokens`` only splits the work between the two
    algorithms and never affects the resulting rules.
    """

    min_support: float = 0.0005
    min_count: int = 10
    min_confidence: float = 0.8
    max_rule_tokens: int = 3
    basket_tokens: int = 12


def url_host(url: ColumnOrName) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase A-Z."""
    return F.translate(_part(url, r"://([^/?#]*)"), ascii_uppercase, ascii_lowercase)


def url_path(url: ColumnOrName) -> Column:
    """Extract the path, up to ``?`` or ``#``. Without ``://``, both host and path are empty."""
    return _part(url, r"://[^/?#]*([^?#]*)")


def url_tokens(url: ColumnOrName) -> Column:
    """Return a URL's distinct lowercase alphabetic tokens, prefixed with their URL component."""

    def tokenize(part: str, value: Column) -> Column:
        words = F.regexp_extract_all(F.lower(value), F.lit(r"\p{L}+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{part}:"), word))

    query = _part(url, r"://[^?#]*\?([^#]*)")
    parts = {"host": url_host(url), "path": url_path(url), "query": query}
    return F.array_distinct(
        F.concat(*(tokenize(part, value) for part, value in parts.items()))
    )


def mine_block_rules(
    labelled: DataFrame,
    config: RuleMiningConfig = RuleMiningConfig(),
    url_col: str = "url",
    label_col: str = "bad",
) -> DataFrame:
    """Mine association rules that predict ``label_col``.

    Returns sorted ``tokens``, ``index_token``, ``support`` and ``confidence``. A rule is pruned if
    a proper subset of its tokens forms a rule with equal or higher confidence. Rows with a null
    label are ignored, null URLs have no tokens, and duplicate rows are all counted. Other columns
    are ignored. The result is empty if no rows are labelled bad.
    """
    is_bad = F.col(label_col).cast("boolean").alias("bad")
    examples = stored(
        labelled.select(url_tokens(url_col).alias("url_tokens"), is_bad)
        .filter(F.col("bad").isNotNull())
        .withColumn("example", F.monotonically_increasing_id())
    )
    n_examples = examples.count()
    min_count = max(config.min_count, config.min_support * n_examples, 1)
    counts = F.count_if("bad").alias("n_bad"), F.count("*").alias("n_urls")
    has_min_support = F.col("n_bad") >= min_count
    confidence = F.col("n_bad") / F.col("n_urls")

    postings = examples.select("example", "bad", F.explode("url_tokens").alias("token"))
    frequent_tokens = stored(
        postings.groupBy("token").agg(*counts).filter(has_min_support)
    )
    # A token found only in bad URLs already has confidence 1, so extending it cannot help.
    extendable_tokens = frequent_tokens.filter(F.col("n_bad") < F.col("n_urls"))
    baskets = stored(
        stored(postings.filter("bad").join(extendable_tokens, "token", "left_semi"))
        .groupBy("example")
        .agg(_sorted_tokens())
    )
    candidates = stored(
        _candidate_itemsets(baskets, min_count, config)
        .union(frequent_tokens.select(F.array("token")))
        .withColumn("token", F.explode("tokens"))
        .join(frequent_tokens, "token")
        .groupBy("tokens")
        .agg(F.min(F.struct("n_urls", "token"))["token"].alias("index_token"))
    )
    rules = stored(
        _match_token_rules(examples, candidates)
        .groupBy("tokens", "index_token")
        .agg(*counts)
        .filter(has_min_support & (confidence >= config.min_confidence))
        .withColumns({"support": F.col("n_bad") / n_examples, "confidence": confidence})
        .drop("n_bad", "n_urls")
    )
    supersets = rules.select(
        F.col("tokens").alias("url_tokens"), F.col("confidence").alias("own")
    )
    pairs = _match_token_rules(supersets, rules).filter(
        F.col("tokens") != F.col("url_tokens")
    )
    redundant = (
        pairs.filter(F.col("confidence") >= F.col("own"))
        .select("url_tokens")
        .toDF("tokens")
    )
    return stored(rules.join(redundant, "tokens", "left_anti"))


def classify_urls(
    pages: DataFrame, listed_rules: DataFrame, mined_rules: DataFrame, url: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule`` and ``confidence`` columns.

    A listed rule has a ``host``, a ``path`` and a ``verdict``. It matches URLs on that host or its
    subdomains by path prefix. The longest match wins, and block takes precedence on ties. If no
    listed rule matches, a URL is blocked when it matches a mined rule. The matching mined rule with
    the highest confidence is reported.

    A URL that is null or lacks ``://`` matches nothing and is allowed. Identical URLs get the same
    verdict. Other columns pass through, except that output columns overwrite any with the same
    name.
    """
    rows = wrap_rows(
        pages, url=F.coalesce(url, F.lit("")), host=url_host(url), path=url_path(url)
    )
    urls = stored(rows.drop("row").distinct())
    best_mined_rule = F.max(F.struct("confidence", "support", "tokens")).alias("mined")
    mined = _match_token_rules(
        urls.withColumn("url_tokens", url_tokens("url")), mined_rules
    )
    # Join on digests: unlike URLs they do not compress, so Spark cannot underestimate table size.
    digest = F.unhex(F.sha2("url", 256))
    matches = stored(
        _match_longest_listed_rule(urls, listed_rules)
        .join(mined.groupBy("url").agg(best_mined_rule), "url", "full")
        .select(digest.alias("digest"), "listed", "mined")
    )
    mined_verdict = F.when(F.col("mined").isNull(), ALLOW).otherwise(BLOCK)
    results = {
        "rule": F.col("listed.rule"),
        "verdict": F.coalesce("listed.verdict", mined_verdict),
        "mined_rule": F.col("mined.tokens"),
        "confidence": F.col("mined.confidence"),
    }
    joined = (
        rows.withColumn("digest", digest)
        .join(matches, "digest", "left")
        .withColumns(results)
    )
    return unwrap_rows(joined, "host", "path", *results)


def _part(url: ColumnOrName, pattern: str) -> Column:
    return F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))


def _sorted_tokens() -> Column:
    return F.sort_array(F.collect_list("token")).alias("items")


def _candidate_itemsets(
    baskets: DataFrame, min_count: float, config: RuleMiningConfig
) -> DataFrame:
    """Return a superset of the frequent itemsets with up to ``max_rule_tokens`` tokens.

    An itemset in ``min_count`` baskets must reach half that count in either the short or the long
    baskets, so each group is mined at half the threshold.
    """
    half_count = ceil(min_count / 2)
    is_short = F.array_size("items") <= config.basket_tokens
    itemsets = _frequent_itemsets(baskets.filter(is_short), half_count)
    itemsets = itemsets.filter(F.array_size("tokens") <= config.max_rule_tokens)
    levels = islice(
        _grow_itemsets(baskets.filter(~is_short), half_count), config.max_rule_tokens
    )
    return reduce(DataFrame.union, levels, itemsets)


def _grow_itemsets(baskets: DataFrame, min_count: int) -> Iterator[DataFrame]:
    """Yield the frequent itemsets of size 1, then size 2, and so on.

    As in FP-growth, a prefix is extended only with later tokens that frequently co-occur with it.
    Identical baskets are deduplicated and weighted by their count.
    """
    distinct = baskets.groupBy("items").agg(
        F.min("example").alias("example"), F.count("*").alias("weight")
    )
    empty_prefix = F.array().cast("array<string>").alias("prefix")
    frontier = distinct.select(
        "example", "weight", empty_prefix, F.explode("items").alias("token")
    )
    extended = F.array_append("prefix", F.col("token"))
    suffix = F.slice("items", F.col("place") + 2, F.array_size("items"))
    while True:
        counts = frontier.groupBy("prefix", "token").agg(
            F.sum("weight").alias("n_baskets")
        )
        frequent = stored(counts.filter(F.col("n_baskets") >= min_count))
        if frequent.isEmpty():
            return
        yield frequent.select(extended.alias("tokens"))
        frontier = (
            stored(frontier.join(frequent, ["prefix", "token"], "left_semi"))
            .groupBy("example", "weight", "prefix")
            .agg(_sorted_tokens())
            .select("*", F.posexplode("items").alias("place", "token"))
            .select(
                "example",
                "weight",
                extended.alias("prefix"),
                F.explode(suffix).alias("token"),
            )
        )


def _frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    n_baskets = baskets.count()
    itemsets = baskets.limit(0)
    if n_baskets >= min_count:
        # Subtract 0.5 so that rounding cannot drop an itemset that is exactly at the threshold.
        fp_growth = FPGrowth(itemsCol="items", minSupport=(min_count - 0.5) / n_baskets)
        itemsets = fp_growth.fit(baskets).freqItemsets
    return itemsets.select(F.sort_array("items").alias("tokens"))


def _match_token_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row of ``urls`` to the rules whose ``tokens`` are a subset of ``url_tokens``."""
    candidates = urls.withColumn("index_token", F.explode("url_tokens")).join(
        rules, "index_token"
    )
    return candidates.filter(F.array_size(F.array_except("tokens", "url_tokens")) == 0)


def _match_longest_listed_rule(urls: DataFrame, listed_rules: DataFrame) -> DataFrame:
    """Return the longest listed rule for each matched URL. The rule list can be of any size."""
    n_labels = F.array_size(F.split("host", r"\."))
    (max_depth,) = listed_rules.agg(F.max(n_labels)).first()
    depths = F.sequence(F.lit(1), F.least(n_labels, F.lit(max_depth or 1)))
    domain = F.call_function(
        "substring_index", F.col("host"), F.lit("."), -F.col("depth")
    )
    domains = urls.withColumn("depth", F.explode(depths)).withColumn("host", domain)

    rules = listed_rules.select("host", F.col("path").alias("prefix"), "verdict")
    rule = F.concat("host", "prefix")
    precedence = F.struct(F.length(rule), "verdict", rule.alias("rule"))
    matches = domains.join(rules, "host").filter(
        F.col("path").startswith(F.col("prefix"))
    )
    return matches.groupBy("url").agg(F.max(precedence).alias("listed"))
