"""Rule-based quality filtering: remove non-prose lines, then apply document-level checks.

Filtering lines first retains good articles that include a menu or cookie notice, while pages made
up mostly of such lines are dropped. The job runs in a single scan with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctua.llm.batches import spans
from punctua.llm.frames import unwrap_rows, wrap_rows
from punctua.llm.words import WHITE_SPACE, mix64, window_hashes, word_hashes

REPEAT_WINDOW_WORDS = 5
RULE_NAMES = ("navigation", "boilerplate", "punctuation")

# Site navigation labels in English, German, French and Spanish, matched against whole lines.
NAVIGATION_LABELS = (
    "home",
    "menu",
    "next page",
    "previous page",
    "back to top",
    "skip to content",
    "read more",
    "log in",
    "sign in",
    "sign up",
    "contact us",
    "share this",
    "startseite",
    "nach oben",
    "weiterlesen",
    "anmelden",
    "accueil",
    "page suivante",
    "lire la suite",
    "se connecter",
    "inicio",
    "volver arriba",
    "leer más",
    "iniciar sesión",
)

# Phrases that indicate a boilerplate notice or placeholder text, in the same languages.
BOILERPLATE_PHRASES = (
    "©",
    "all rights reserved",
    "privacy policy",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "terms of use",
    "terms of service",
    "enable javascript",
    "our newsletter",
    "lorem ipsum",
    "alle rechte vorbehalten",
    "datenschutzerklärung",
    "verwendet cookies",
    "tous droits réservés",
    "politique de confidentialité",
    "utilise des cookies",
    "todos los derechos reservados",
    "política de privacidad",
    "utiliza cookies",
)

_SYMBOL = r"[#*$%&|<>]"
_NOISE = r"[#*$%&|<>{}~^=\\]|[!?](?=[!?])"
_MENU_SEPARATOR = r"\s[|»›•·>/]\s"
_UP_TO_LAST_SENTENCE_END = (
    r"""(?s)^.*(?:[.!?…:;]["'”’»)\]]*(?=\s|$)|[。！？؟।][」』”）]*)"""
)

_WORD_METRICS_SCHEMA = "n_words bigint, word_chars bigint, n_repeat_words bigint"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for line-level and document-level quality checks."""

    # A line with multiple separators is a menu if its average item length is at most this.
    menu_item_chars: int = 24
    # Longer lines are not treated as boilerplate, even if they contain a boilerplate phrase.
    notice_chars: int = 240
    max_noise_percent: int = 8
    # Minimum percentage of a line's characters that must be in complete sentences.
    min_finished_percent: int = 50
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES

    min_words: int = 10
    max_repeat_percent: int = 20
    max_lost_percent: int = 50

    def broken_by(self, line: Column) -> Column:
        """Return the first rule in ``RULE_NAMES`` that a trimmed line violates, or null."""
        length = F.length(line).cast("bigint")
        lower_line = F.lower(line)
        n_items = F.regexp_count(line, F.lit(_MENU_SEPARATOR)) + 1
        is_menu = n_items >= F.greatest(F.lit(3), length / self.menu_item_chars)
        is_nav_label = (length <= self.notice_chars) & lower_line.isin(
            *self.navigation_labels
        )
        phrases = F.lit(list(self.boilerplate_phrases)).cast("array<string>")
        is_boilerplate = (length <= self.notice_chars) & F.exists(
            F.array(lower_line),
            lambda text: F.exists(phrases, lambda phrase: text.contains(phrase)),
        )
        noise_chars = F.regexp_count(line, F.lit(_NOISE))
        is_noisy = noise_chars > F.greatest(
            F.lit(2), length * self.max_noise_percent / 100
        )
        sentence_chars = F.length(F.regexp_extract(line, _UP_TO_LAST_SENTENCE_END, 0))
        is_fragment = sentence_chars < length * self.min_finished_percent / 100
        return (
            F.when(is_nav_label | is_menu, "navigation")
            .when(is_boilerplate, "boilerplate")
            .when(is_noisy | is_fragment, "punctuation")
        )


def judge_documents(
    documents: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> DataFrame:
    """Add quality metrics, cleaned text and a pass/fail flag to every row of ``documents``.

    - ``n_words``, ``word_chars``: words in the original text and their total length in code points.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once in the document.
    - ``base_failed``: whether the original text is too short or too repetitive to be worth cleaning.
    - ``n_navigation_lines``, ``n_boilerplate_lines``, ``n_punctuation_lines``: lines removed.
    - ``clean_text``: the remaining lines, unmodified and including blank lines.
    - ``lost_share``: fraction of characters removed, measured on trimmed lines.
    - ``kept``: true if ``base_failed`` is false and ``lost_share`` is within the threshold.

    Null or empty text is left unchanged, with all metrics 0 and ``kept`` false. Rows are evaluated
    independently and regardless of length, so duplicate rows get the same result. Other columns
    pass through, but any that share a name with an output column are overwritten.
    """
    word_metrics_udf = F.arrow_udf(_compute_word_metrics, _WORD_METRICS_SCHEMA)
    lines = F.split(F.col(text), "\n")
    classified_lines = F.zip_with(
        lines,
        F.transform(lines, lambda line: F.btrim(line, F.lit(WHITE_SPACE))),
        lambda line, trimmed: F.struct(
            line.alias("text"),
            F.length(trimmed).alias("chars"),
            rules.broken_by(trimmed).alias("rule"),
        ),
    )
    # The explode blocks predicate pushdown, which would re-evaluate every line for the filter.
    annotated_df = wrap_rows(
        documents,
        lines=F.explode(F.array(classified_lines)),
        words=word_metrics_udf.asNondeterministic()(text),
        n_symbols=_count_or_zero(F.regexp_count(text, F.lit(_SYMBOL))),
    )

    n_words = F.col("words.n_words")
    n_repeat_words = F.col("words.n_repeat_words")
    nonblank_lines = F.filter("lines", lambda line: line.chars > 0)["text"]
    removed_lines = F.filter("lines", lambda line: line.rule.isNotNull())
    removed_ratio = F.coalesce(
        F.try_divide(_total_chars(removed_lines), _total_chars(F.col("lines"))),
        F.lit(0.0),
    )
    is_repetitive = 100 * n_repeat_words > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    output_columns = {
        "n_words": n_words,
        "word_chars": F.col("words.word_chars"),
        "n_symbols": F.col("n_symbols"),
        "n_dup_lines": _count_or_zero(
            F.array_size(nonblank_lines)
            - F.array_size(F.array_distinct(nonblank_lines))
        ),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (removed_ratio <= rules.max_lost_percent / 100),
        **{f"n_{rule}_lines": _count_violating_lines(rule) for rule in RULE_NAMES},
        "lost_share": removed_ratio,
        "clean_text": F.array_join(
            F.filter("lines", lambda line: line.rule.isNull()).text, "\n"
        ),
    }
    return unwrap_rows(annotated_df.withColumns(output_columns), *output_columns)


def clean_documents(
    documents: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> DataFrame:
    """Return the rows that pass ``judge_documents``, with cleaned text and no other changes."""
    wrapped_df = documents.select(
        F.struct("*").alias("document"), F.col(text).alias("text")
    )
    passed_df = judge_documents(wrapped_df, rules).filter("kept")
    cleaned_document = F.col("document").withField(text, F.col("clean_text"))
    return passed_df.select(cleaned_document.alias("document")).select("document.*")


def _count_or_zero(count: Column) -> Column:
    return F.zeroifnull(count).cast("bigint")


def _total_chars(lines: Column) -> Column:
    return F.aggregate(lines, F.lit(0), lambda acc, line: acc + line.chars)


def _count_violating_lines(rule: str) -> Column:
    return _count_or_zero(
        F.array_size(F.filter("lines", lambda line: line.rule == rule))
    )


def _compute_word_metrics(texts: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _compute_slice_word_metrics(texts[span].fill_null(""))
            for span in spans(texts)
        ]
    )


def _compute_slice_word_metrics(texts: pa.Array) -> pa.StructArray:
    words = word_hashes(texts)
    doc_indices = words.owners()
    ngram_starts = np.flatnonzero(words.remaining() >= REPEAT_WINDOW_WORDS)
    salts = mix64(np.arange(len(texts)))
    ngram_hashes = (
        window_hashes(words, REPEAT_WINDOW_WORDS)[ngram_starts]
        ^ salts[doc_indices[ngram_starts]]
    )
    _, ngram_ids, ngram_counts = np.unique(
        ngram_hashes, return_inverse=True, return_counts=True
    )
    is_repeated = np.zeros(len(doc_indices), bool)
    is_repeated[
        ngram_starts[ngram_counts[ngram_ids] > 1, None] + np.arange(REPEAT_WINDOW_WORDS)
    ] = True

    texts_without_whitespace = pc.binary_join(
        pc.ascii_split_whitespace(texts), pa.scalar("", texts.type)
    )
    metrics = {
        "n_words": words.counts,
        "word_chars": pc.utf8_length(texts_without_whitespace).cast(pa.int64()),
        "n_repeat_words": np.bincount(doc_indices[is_repeated], minlength=len(texts)),
    }
    return pa.RecordBatch.from_pydict(metrics).to_struct_array()
