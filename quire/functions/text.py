"""Column expressions for whitespace, words, chunk windows and snippets.

Two whitespace definitions are in play:

* cleaning collapses only the six ASCII whitespace characters (tab, newline,
  vertical tab, form feed, carriage return, space);
* word splitting and stripping use the full Unicode set below, which is the
  set Python's ``str.split()`` treats as whitespace.  U+200B (zero-width
  space) is *not* in it, so it stays inside a word.

Everything here is a JVM-side expression: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quire import config

# Unicode whitespace: U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680,
# U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
UNICODE_SPACE_CLASS = (
    r"[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)

# The six ASCII whitespace characters matched by Java's \s.
ASCII_SPACE_RUN = r"[\t\n\x{0b}\f\r ]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_whitespace(c: Column | str) -> Column:
    """Collapse runs of ASCII whitespace to one space and trim; null stays null."""
    return F.trim(F.regexp_replace(_col(c), ASCII_SPACE_RUN, " "))


def words(c: Column | str) -> Column:
    """Array of maximal runs outside Unicode whitespace; empty for null text.

    Splitting on whitespace runs (matched possessively) and dropping the
    empty strings at the ends gives the same words as extracting the
    non-space runs, about a third faster.
    """
    return F.coalesce(
        F.array_remove(F.split(_col(c), UNICODE_SPACE_CLASS + "++"), ""),
        F.array().cast("array<string>"),
    )


def strip_unicode(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; null stays null."""
    return F.regexp_replace(
        _col(c), "^" + UNICODE_SPACE_CLASS + "+|" + UNICODE_SPACE_CLASS + "+$", ""
    )


def is_blank(c: Column | str) -> Column:
    """True for null text or text made only of Unicode whitespace."""
    return F.coalesce(strip_unicode(c) == F.lit(""), F.lit(True))


def chunk_count(n_words: Column | str, size: int = config.CHUNK_SIZE,
                overlap: int = config.CHUNK_OVERLAP) -> Column:
    """Number of windows for a text of ``n_words`` words (0 for no words)."""
    _check_window(size, overlap)
    n = _col(n_words).cast("bigint")
    step = size - overlap
    return (
        F.when(n <= 0, F.lit(0).cast("bigint"))
        .otherwise(1 + F.ceil(F.greatest(n - size, F.lit(0)) / F.lit(step)))
        .cast("bigint")
    )


def window_starts(n_words: Column | str, size: int = config.CHUNK_SIZE,
                  overlap: int = config.CHUNK_OVERLAP) -> Column:
    """0-based start positions of the windows; windows stop at the first one
    that reaches the last word, so ``n`` words give ``chunk_count`` starts."""
    _check_window(size, overlap)
    n = _col(n_words).cast("int")
    return F.when(n <= 0, F.array().cast("array<int>")).otherwise(
        F.sequence(F.lit(0), F.greatest(n - overlap - 1, F.lit(0)), F.lit(size - overlap))
    )


def sliding_window_chunks(word_array: Column | str, size: int = config.CHUNK_SIZE,
                          overlap: int = config.CHUNK_OVERLAP) -> Column:
    """Windows of ``size`` words that overlap by ``overlap`` words, each joined
    by one space.  Takes an array of words; callers project the word array in
    its own column first so it is not recomputed for every window."""
    arr = _col(word_array)
    starts = window_starts(F.size(arr), size, overlap)
    return F.transform(starts, lambda s: F.array_join(F.slice(arr, s + 1, size), " "))


def normalize_space(c: Column | str) -> Column:
    """Words joined by single spaces; empty for null or blank text."""
    return F.array_join(words(c), " ")


def snippet(c: Column | str, limit: int = config.SNIPPET_LIMIT) -> Column:
    """Whitespace-normalised text cut to ``limit`` code points: longer text
    keeps ``limit - 3`` characters, loses trailing spaces and gains '...'."""
    norm = normalize_space(c)
    return F.when(F.length(norm) <= limit, norm).otherwise(
        F.concat(F.rtrim(F.substring(norm, 1, limit - 3)), F.lit("..."))
    )


def _check_window(size: int, overlap: int) -> None:
    if not (0 <= overlap < size):
        raise ValueError(f"need 0 <= overlap < size, got size={size}, overlap={overlap}")
