"""Deduplicate passages across a corpus using sliding windows of lines.

Only window hashes are compared across documents, and they are partially aggregated before each
shuffle, so a passage can be arbitrarily common. Texts are shuffled once, to join the removal spans.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctua.llm.frames import stored, unwrap_rows, wrap_rows
from punctua.llm.words import WHITE_SPACE, WORD

WINDOW_LINES = 3

# Windows are keyed by two hashes; a single 64-bit hash would collide at a few billion windows.
_HASH_COLUMNS = ("first_hash", "second_hash")
_SPANS_SCHEMA = "array<struct<first_line: int, last_line: int>>"


def remove_repeated_windows(
    documents: DataFrame,
    window_lines: int = WINDOW_LINES,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove lines that duplicate an earlier window of lines, keeping every row of ``documents``.

    A window is ``window_lines`` consecutive non-blank lines, each trimmed before comparison. The
    first occurrence, ordered by ``key`` and then position, is kept. Later occurrences, including
    those in the same document, are removed along with any blank lines inside them. In addition to
    the updated ``text``, the result has ``n_lines`` (before removal), ``n_removed_lines`` and
    ``removed_spans`` (merged ranges of zero-based, inclusive line numbers).

    A null text stays null and has no lines. A text shorter than one window is unchanged, and a
    fully duplicated text becomes empty. Null keys sort first. Different texts with the same key are
    ordered by hash; rows with the same key and text count as one document and get the same result.
    Other columns pass through, unless an output column of the same name overwrites them.
    """
    deduplicated = _strip_duplicate_windows(documents, window_lines, key, text)
    return unwrap_rows(deduplicated, "n_lines", "n_removed_lines", "removed_spans")


def deduplicate_lines(
    documents: DataFrame,
    window_lines: int = WINDOW_LINES,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Like ``remove_repeated_windows``, but add no columns and drop rows with all words removed."""
    deduplicated = _strip_duplicate_windows(documents, window_lines, key, text)
    return unwrap_rows(
        deduplicated.filter(
            (F.col("n_removed_lines") == 0) | F.col("row")[text].rlike(WORD)
        )
    )


def _strip_duplicate_windows(
    documents: DataFrame, window_lines: int, key: str, text: str
) -> DataFrame:
    if window_lines < 1:
        raise ValueError("a window needs at least one line")
    document_key = F.struct(
        F.col(key).alias("key"), F.xxhash64(text).alias("text_hash")
    )
    wrapped = wrap_rows(documents, document=document_key)
    original_text = F.col("row")[text]

    windows = stored(
        _hash_line_windows(
            wrapped.select("document", original_text.alias("text")), window_lines
        )
    )
    position = F.struct("document", "first_line")
    duplicate_windows = stored(
        windows.groupBy(*_HASH_COLUMNS)
        .agg(F.min(position).alias("first_place"), F.count("*").alias("times"))
        .filter(F.col("times") > 1)
    )
    duplicate_spans = (
        windows.join(duplicate_windows, list(_HASH_COLUMNS))
        .filter(position != F.col("first_place"))
        .groupBy("document")
        .agg(
            F.sort_array(F.collect_set(F.struct("first_line", "last_line"))).alias(
                "windows"
            )
        )
        .select("document", _merge_windows(F.col("windows")).alias("spans"))
    )

    joined = wrapped.join(duplicate_spans, "document", "left").select(
        "row",
        F.split(original_text, "\n").alias("lines"),
        F.coalesce("spans", F.array().cast(_SPANS_SCHEMA)).alias("removed_spans"),
    )
    lines = F.col("lines")
    removed_spans = F.col("removed_spans")
    n_removed = F.aggregate(
        removed_spans,
        F.lit(0),
        lambda acc, span: acc + span.last_line - span.first_line + 1,
    )
    output_columns = {
        "row": F.col("row").withField(
            text, F.array_join(_lines_outside_spans(lines, removed_spans), "\n")
        ),
        "n_lines": F.zeroifnull(F.array_size(lines)).cast("bigint"),
        "n_removed_lines": n_removed.cast("bigint"),
    }
    return joined.withColumns(output_columns)


def _hash_line_windows(documents: DataFrame, window_lines: int) -> DataFrame:
    """Return one row per window of each document, with its hashes and first and last line numbers."""

    def hash_line(line: Column, line_number: Column) -> Column:
        hashes = (F.xxhash64(F.lit(name), line).alias(name) for name in _HASH_COLUMNS)
        return F.when(line != "", F.struct(line_number.alias("number"), *hashes))

    def hash_window(_: Column, start: Column) -> Column:
        lines = [F.col("lines")[start + offset] for offset in range(window_lines)]
        hashes = (
            F.xxhash64(*(line[name] for line in lines)).alias(name)
            for name in _HASH_COLUMNS
        )
        bounds = lines[0].number.alias("first_line"), lines[-1].number.alias(
            "last_line"
        )
        return F.struct(*hashes, *bounds)

    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE))
    )
    n_windows = F.greatest(F.array_size("lines") - window_lines + 1, F.lit(0))
    return documents.select(
        "document", F.array_compact(F.transform(trimmed, hash_line)).alias("lines")
    ).select(
        "document", F.inline(F.transform(F.slice("lines", 1, n_windows), hash_window))
    )


def _merge_windows(windows: Column) -> Column:
    """Merge overlapping or adjacent windows into spans. ``windows`` must be sorted."""

    def has_gap(left: Column, right: Column) -> Column:
        return F.coalesce(right.first_line > left.last_line + 1, F.lit(True))

    span_starts = F.filter(
        windows, lambda window, i: has_gap(F.get(windows, i - 1), window)
    )
    span_ends = F.filter(
        windows, lambda window, i: has_gap(window, F.get(windows, i + 1))
    )
    return F.arrays_zip(span_starts.first_line, span_ends.last_line).cast(_SPANS_SCHEMA)


def _lines_outside_spans(lines: Column, spans: Column) -> Column:
    """Return the lines not covered by any span. ``spans`` must be sorted."""
    lower_bounds = F.concat(F.array(F.lit(-1)), spans.last_line)
    upper_bounds = F.concat(spans.first_line, F.array(F.array_size(lines)))
    return F.flatten(
        F.zip_with(
            lower_bounds,
            upper_bounds,
            lambda lo, hi: F.slice(lines, lo + 2, hi - lo - 1),
        )
    )
