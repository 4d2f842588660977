"""Tokenizers and per-token expressions, all as built-in Spark column expressions.

Three tokenizers are in use and they are not interchangeable:

* ``WS``: whitespace tokens for word and letter counts.  A token is a maximal
  run of characters other than space, tab, LF, CR and FF; case and
  punctuation are kept.
* ``TERM``: co-occurrence terms.  The line is split at the 29 delimiter
  characters below and every piece is lowercased after splitting.
* ``SPACE``: document terms for TF-IDF.  Split on the space character only.

Each pattern matches one token, for ``regexp_extract_all(col, pattern, 0)``;
runs of delimiters therefore collapse and no token is empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace token: anything but space, tab, LF, CR, FF.
WS_PATTERN = r"[^ \t\n\r\f]+"

# Co-occurrence term.  Delimiters, 29 in all: space, tab, LF, FF and
# ! " # $ & ' ( ) * , - . / : ; < > ? [ \ ] _ { } ~
# Everything else (% + = @ ^ ` | digits, letters, non-ASCII, VT, NBSP, CR)
# stays inside a term.
TERM_PATTERN = r"""[^ \t\n\f!"#$&'()*,\-./:;<>?\[\\\]_{}~]+"""

# Document term: split on the space character only.
SPACE_PATTERN = r"[^ ]+"

# One letter of the Basic Multilingual Plane (Unicode category L*).
BMP_LETTER_PATTERN = r"^[\p{L}&&[\x{0}-\x{FFFF}]]$"

# Valid document id: one or more ASCII digits (its 64-bit range is checked by a cast).
DIGITS_PATTERN = r"\A[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ws_tokens(line: str | Column) -> Column:
    """Array of whitespace tokens, unchanged.  Null text gives an empty array."""
    return F.coalesce(F.regexp_extract_all(_col(line), F.lit(WS_PATTERN), 0),
                      F.array().cast("array<string>"))


def term_tokens(line: str | Column) -> Column:
    """Array of lowercased co-occurrence terms (split first, then lowered)."""
    pieces = F.coalesce(F.regexp_extract_all(_col(line), F.lit(TERM_PATTERN), 0),
                        F.array().cast("array<string>"))
    return F.transform(pieces, lambda t: F.lower(t))


def space_tokens(text: str | Column) -> Column:
    """Array of lowercased space-separated terms of a document body."""
    pieces = F.coalesce(F.regexp_extract_all(_col(text), F.lit(SPACE_PATTERN), 0),
                        F.array().cast("array<string>"))
    return F.transform(pieces, lambda t: F.lower(t))


def word_initial(word: str | Column) -> Column:
    """Lowercased first character of a token when it is a BMP letter, else null.

    Lowering depends on context only for a final sigma, which needs a letter
    before it, so lowering the first character alone gives the first
    character of the lowered word.  Characters above U+FFFF fail the test,
    as a single UTF-16 unit would.
    """
    first = F.substring(F.lower(F.substring(_col(word), 1, 1)), 1, 1)
    return F.when(first.rlike(BMP_LETTER_PATTERN), first)


def pair_count(n_terms: str | Column) -> Column:
    """n(n-1)/2 as a 64-bit integer: the ordered position pairs of a line."""
    n = _col(n_terms).cast("bigint")
    return (n * (n - F.lit(1)) / F.lit(2)).cast("bigint")
