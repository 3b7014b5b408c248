"""String parsing, matching and normalization helpers."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    java_method,
    lit,
    lower,
    regexp_replace,
    when,
)


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer, allowing an optional sign and surrounding spaces. Return null for invalid input."""
    # Fast path: nearly all values are "0" or "1", so skip the regex for those.
    flag = when(text == "1", 1).when(text == "0", 0)
    return flag.when(text.rlike(r"^ *[+-]?\d+ *\z"), text.try_cast("int"))


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether `text` contains any of the substrings, ignoring case and word boundaries."""
    return text.rlike(f"(?iu){_regex_alternation(substrings)}")


def has_any_word(text: Column, words: Iterable[str]) -> Column:
    """Check for a case-sensitive whole-word match. Word characters are ASCII letters, digits and underscores."""
    return text.rlike(rf"(?<!\w)(?:{_regex_alternation(words)})(?!\w)")


def fold_name(name: Column | str) -> Column:
    """Lowercase and Unicode-normalize a name, removing accents, spaces and punctuation. Null becomes ''."""
    # Spark has no Unicode normalization function, but it bundles Commons Lang. `stripAccents` preserves the vowel
    # signs of Indic scripts, which act as letters rather than accents.
    strip_accents = (lit("org.apache.commons.lang3.StringUtils"), lit("stripAccents"))
    unaccented = java_method(*strip_accents, coalesce(name, lit("")))
    return regexp_replace(lower(unaccented), r"[^\p{L}\p{M}\p{N}]", "")


def _regex_alternation(literals: Iterable[str]) -> str:
    return "|".join(re.escape(literal) for literal in literals)
