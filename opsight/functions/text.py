"""Tokenising, hashtag and sentence expressions over text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from opsight.functions.parsing import col_of

# A sentence ends after a run of these characters when white space or the
# end of the text follows.
SENTENCE_BREAK = r"(?<=[.!?])(?=\s)"
# White space trimmed around a sentence, line breaks included.
EDGE_SPACE = r"^\s+|\s+$"
# A word for lexicon scoring: a maximal run of Unicode letters.
LETTER_RUN = r"(\p{L}+)"


def space_tokens(text: Column | str) -> Column:
    """Tokens of ``text`` split at every single space U+0020.

    Leading and doubled spaces give empty tokens, trailing empty tokens are
    removed, an empty text gives one empty token and a text of spaces only
    gives none. No other character separates, so tabs stay inside tokens.
    """
    t = col_of(text)
    body = F.rtrim(t)  # removes U+0020 only
    return F.when((body == "") & (t != ""), F.array().cast("array<string>")).otherwise(
        F.split(body, " ", -1)
    )


def hashtags_in_text(text: Column | str) -> Column:
    """Tags written in the text: every space token starting with '#', minus it.

    Case and trailing punctuation are kept and a bare '#' gives the empty tag.
    """
    tokens = space_tokens(text)
    tagged = F.filter(tokens, lambda tok: tok.startswith("#"))
    return F.transform(tagged, lambda tok: F.substring(tok, 2, 1 << 30))


def sentences(text: Column | str) -> Column:
    """Sentences of ``text`` in order, trimmed of white space, empty ones dropped."""
    parts = F.split(col_of(text), SENTENCE_BREAK, -1)
    trimmed = F.transform(parts, lambda s: F.regexp_replace(s, EDGE_SPACE, ""))
    return F.filter(trimmed, lambda s: s != "")


def longest(strings: Column) -> Column:
    """The longest string of an array in code points; the first wins a tie."""
    return F.aggregate(
        strings,
        F.lit(None).cast("string"),
        lambda acc, s: F.when(acc.isNull() | (F.length(s) > F.length(acc)), s).otherwise(acc),
    )


def letter_words(text: Column | str) -> Column:
    """Maximal runs of Unicode letters, lower-cased."""
    runs = F.regexp_extract_all(col_of(text), F.lit(LETTER_RUN), 1)
    return F.transform(runs, lambda w: F.lower(w))


def contains_ci(text: Column | str, needle: str) -> Column:
    """Literal substring test ignoring case; null text never matches."""
    return F.coalesce(F.lower(col_of(text)).contains(needle.lower()), F.lit(False))
