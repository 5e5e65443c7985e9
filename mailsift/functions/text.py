"""Label cleaning, tokenizing and stop-word removal as Spark expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that are not ASCII word characters ([A-Za-z0-9_]).
NON_WORD = r"[^A-Za-z0-9_]"
# A maximal run of ASCII word characters.
ASCII_WORD = r"[A-Za-z0-9_]+"
# A run of white space: Unicode White_Space plus the ASCII information
# separators U+001C to U+001F, which string splitting also treats as space.
WHITE_SPACE_RUN = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]+"
# A token made only of letters (Unicode general category L, any script).
ALL_LETTERS = r"^\p{L}+$"


def clean_label(label: Column) -> Column:
    """Remove every character that is not an ASCII letter, digit or underscore.

    Case is kept, so ``Spam`` and ``spam`` stay different labels.
    """
    return F.regexp_replace(label, F.lit(NON_WORD), F.lit(""))


def tokenize_regex(text: Column) -> Column:
    """Lower-case, then take the maximal runs of ASCII word characters.

    Non-ASCII letters separate tokens, so ``café`` gives ``caf``.
    """
    return F.regexp_extract_all(F.lower(text), F.lit(ASCII_WORD), 0)


def tokenize_whitespace(text: Column) -> Column:
    """Lower-case, then split on runs of white space, dropping empty pieces."""
    pieces = F.split(F.lower(text), WHITE_SPACE_RUN)
    return F.filter(pieces, lambda t: t != "")


def remove_words(tokens: Column, words: Iterable[str], ignore_case: bool = True) -> Column:
    """Drop tokens found in ``words``, keeping order and repeats.

    With ``ignore_case`` both sides are compared lower-cased, so a list
    entry ``The`` removes ``the``.  Entries are not trimmed; an empty entry
    removes nothing because tokens are never empty.
    """
    vocab = sorted({w.lower() if ignore_case else w for w in words})
    if not vocab:
        return tokens
    # ``isin`` over a literal list becomes a hash-set lookup (InSet), not a scan.
    if ignore_case:
        return F.filter(tokens, lambda t: ~F.lower(t).isin(vocab))
    return F.filter(tokens, lambda t: ~t.isin(vocab))


def keep_words(tokens: Column, stop_words: Iterable[str], min_length: int = 3) -> Column:
    """Keep tokens made only of letters, at least ``min_length`` code points
    long and not in ``stop_words`` (compared exactly)."""
    vocab = sorted(set(stop_words))
    listed = (lambda t: t.isin(vocab)) if vocab else (lambda t: F.lit(False))
    return F.filter(
        tokens,
        lambda t: t.rlike(ALL_LETTERS) & (F.length(t) >= min_length) & ~listed(t),
    )


def explode_terms(df, keep, tokens, name: str = "term"):
    """One row per token of the array ``tokens``, carrying the ``keep`` columns.

    Uses an outer explode and then drops the null it yields for an empty
    array.  A plain explode lets the optimizer infer ``size(tokens) > 0``
    and push it below a repartition into the scan, which evaluates the whole
    tokenizing expression twice, once in the scan's (possibly few) tasks.
    """
    return df.select(*keep, F.explode_outer(tokens).alias(name)).where(F.col(name).isNotNull())
