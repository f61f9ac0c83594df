"""Text quality statistics as native Spark expressions, with no shuffle and no Python UDFs."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    concat_ws,
    get,
    inline,
    least,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOLS_PATTERN = r"[#*$%&|<>]+"
CAPITALS_PATTERN = r"\p{Lu}+"
# Must be a power of two, because window hashes are built by repeated doubling.
WINDOW_WORDS = 8

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_echoed_words",
    "n_capitals",
)


def with_statistics(documents: DataFrame) -> DataFrame:
    """Add ``COUNT_COLUMNS`` computed over the full ``text``, replacing columns of the same names.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Blank lines
    are ignored, and ``n_dup_lines`` counts lines equal to an earlier one. ``n_repeat_words`` counts
    words inside any 8-gram that occurs more than once, and ``n_echoed_words`` counts words equal
    to the previous word. All counts are zero for a null text.
    """
    text = coalesce("text", lit(""))
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_counts(words: Column, lines: Column) -> Column:
        values = (
            size(words),
            length(concat_ws("", words)),
            _count_matching_chars(text, SYMBOLS_PATTERN),
            _count_duplicates(lines),
            _count_words_in_repeated_windows(words),
            size(lines),
            size(F.filter(words, lambda word, i: word == get(words, i - 1))),
            _count_matching_chars(text, CAPITALS_PATTERN),
        )
        fields = zip(COUNT_COLUMNS, values, strict=True)
        return struct(*(value.cast("long").alias(name) for name, value in fields))

    statistics = _let(
        regexp_extract_all(text, lit(WORD_PATTERN), 0),
        lambda words: _let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )
    # A generator runs once per row, whereas a projection would be copied into each later filter.
    return documents.drop(*COUNT_COLUMNS).select("*", inline(array(statistics)))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, even if ``body`` uses it for every element of an array."""
    return transform(array(value), body)[0]


def _count_matching_chars(text: Column, pattern: str) -> Column:
    return length(concat_ws("", regexp_extract_all(text, lit(pattern), 0)))


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count words in repeated windows, comparing strings only in the few texts whose hashes repeat."""
    hashes = _windows(transform(words, lambda word: xxhash64(word)), xxhash64)
    phrases = _windows(words, lambda left, right: concat_ws(" ", left, right))
    return (
        when(size(words) <= WINDOW_WORDS, 0)
        .when(_let(hashes, _count_duplicates) == 0, 0)
        .otherwise(_let(_find_duplicate_positions(phrases), _count_covered_words))
    )


def _windows(
    tokens: Column, combine: Callable[[Column, Column], Column], width: int = 1
) -> Column:
    """Return one value per sliding window, combining adjacent windows to double the width."""
    if width == WINDOW_WORDS:
        return tokens

    def double_width(windows: Column) -> Column:
        count = size(windows) - width
        halves = F.slice(windows, 1, count), F.slice(windows, 1 + width, count)
        return zip_with(*halves, lambda left, right: combine(left, right))

    return _windows(_let(tokens, double_width), combine, 2 * width)


def _find_duplicate_positions(phrases: Column) -> Column:
    """Return the sorted positions of duplicate phrases, found by comparing sorted neighbours."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            before = get(sorted_entries, i - 1)
            after = get(sorted_entries, i + 1)
            return (entry["phrase"] == before["phrase"]) | (
                entry["phrase"] == after["phrase"]
            )

        return F.filter(sorted_entries, is_duplicate)

    entries = transform(
        phrases, lambda phrase, i: struct(phrase.alias("phrase"), i.alias("start"))
    )
    return sort_array(_let(sort_array(entries), keep_duplicates)["start"])


def _count_covered_words(starts: Column) -> Column:
    def non_overlapping_length(start: Column, i: Column) -> Column:
        return least(get(starts, i + 1) - start, lit(WINDOW_WORDS))

    return aggregate(
        transform(starts, non_overlapping_length), lit(0), lambda acc, x: acc + x
    )
