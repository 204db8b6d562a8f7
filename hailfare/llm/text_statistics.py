"""Document-level text statistics, computed independently for each row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailfare.llm.expressions import let, text_or_empty, split_words

REPEAT_WINDOW = 8


def compute_text_statistics(docs: DataFrame, *keep_cols: str) -> DataFrame:
    """Return ``keep_cols`` plus the following counts for ``text``, all 0 if it is null or empty.

    ``n_words`` and ``word_chars``: words and their total length. ``n_symbols``: characters in
    ``#*$%&|<>``. ``n_capitals`` and ``n_non_letters``: uppercase and non-letter characters in
    words. ``n_lines``: non-blank lines. ``n_dup_lines``: non-blank lines that duplicate an earlier
    line. ``n_repeat_words``: words covered by an 8-gram that occurs more than once in the text.
    """
    text = text_or_empty()
    parsed = docs.select(
        *keep_cols,
        split_words(text).alias("words"),
        F.filter(
            F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
        ).alias("lines"),
        # This strips most of a typical text, so the regexes below scan much less input.
        F.regexp_replace(text, r"[a-z\x20\x09-\x0D]+", "").alias("unusual"),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("unusual", F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": let(F.col("words"), _count_repeated_words),
        "n_lines": F.size("lines"),
        "n_capitals": F.regexp_count("unusual", F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count("unusual", F.lit(r"[^\p{L}\p{M}]")),
    }
    return parsed.select(
        *keep_cols, *(count.cast("long").alias(name) for name, count in counts.items())
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams, skipping the exact comparison if all hashes are distinct."""
    n_windows = F.size(words) - REPEAT_WINDOW + 1
    starts = F.sequence(F.lit(1), n_windows)
    hashes = F.slice(_ngram_hashes(words, REPEAT_WINDOW), 1, n_windows)

    def build_window(start: Column) -> Column:
        text = F.concat_ws(" ", F.slice(words, start, REPEAT_WINDOW))
        return F.struct(text.alias("text"), start.alias("start"))

    repeated_starts = let(
        F.sort_array(F.transform(starts, build_window)), _duplicate_window_starts
    )
    has_no_repeats = (n_windows < 2) | (F.size(F.array_distinct(hashes)) == n_windows)
    return F.when(has_no_repeats, 0).otherwise(
        let(F.sort_array(repeated_starts), _count_covered_words)
    )


def _ngram_hashes(words: Column, length: int) -> Column:
    """Hash the n-gram at each word from its halves' hashes. ``length`` must be a power of two."""
    if length == 1:
        return F.transform(words, lambda word: F.xxhash64(word))
    half = length // 2

    def combine_halves(hashes: Column) -> Column:
        right_hashes = F.slice(hashes, half + 1, F.size(hashes))
        return F.zip_with(
            hashes, right_hashes, lambda a, b: F.shiftleft(a, half).bitwiseXOR(b)
        )

    return let(_ngram_hashes(words, half), combine_halves)


def _duplicate_window_starts(ordered: Column) -> Column:
    def is_duplicate(window: Column, index: Column) -> Column:
        prev_window = F.get(ordered, index - 1)
        next_window = F.get(ordered, index + 1)
        return (window["text"] == prev_window["text"]) | (
            window["text"] == next_window["text"]
        )

    return F.filter(ordered, is_duplicate)["start"]


def _count_covered_words(starts: Column) -> Column:
    def count_non_overlapping(start: Column, index: Column) -> Column:
        return F.least(F.get(starts, index + 1) - start, F.lit(REPEAT_WINDOW))

    return F.aggregate(
        F.transform(starts, count_non_overlapping), F.lit(0), lambda acc, n: acc + n
    )
