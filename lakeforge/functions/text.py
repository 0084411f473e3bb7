"""Tokenizers as built-in column expressions (no Python in the hot path)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators of whitespace tokens: space, tab, line feed, carriage return and
# form feed. Vertical tab and no-break space are part of tokens.
WHITESPACE_SEPARATORS = "[ \\t\\n\\r\\f]+"
# Letters tokens are maximal runs of the ASCII letters a-z after lower-casing.
NON_LETTERS = "[^a-z]+"


def _non_empty(tokens: Column) -> Column:
    return F.array_remove(tokens, "")


def whitespace_tokens(text: Column) -> Column:
    """Tokens of ``text`` split at whitespace; case and punctuation kept."""
    return _non_empty(F.split(text, WHITESPACE_SEPARATORS))


def letter_tokens(text: Column) -> Column:
    """Runs of a-z in the Unicode lower-cased ``text``; all else separates."""
    return _non_empty(F.split(F.lower(text), NON_LETTERS))


TOKENIZERS = {"whitespace": whitespace_tokens, "letters": letter_tokens}
