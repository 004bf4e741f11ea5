"""String expressions. Trimming removes leading and trailing spaces only, not tabs or line breaks."""

import re
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, nullif, trim

from tallyard.vocabulary import UNKNOWN

_WORD_CHARACTER = r"[\p{L}\p{N}_]"


def blank_as_null(text: Column | str) -> Column:
    """Trim the text, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or all spaces."""
    return blank_as_null(text).isNull()


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase the text, for comparing emails and domains."""
    return lower(trim(text))


def or_unknown(label: Column | str) -> Column:
    """Replace a null label with 'Unknown'."""
    return coalesce(label, lit(UNKNOWN))


def contains_any(text: Column | str, parts: Iterable[str]) -> Column:
    """Check whether the text contains any of `parts` as a substring, ignoring case. `parts` must be lowercase."""
    lowercase_text = lower(text)
    return reduce(or_, (lowercase_text.contains(part) for part in parts))


def contains_word(text: Column | str, words: Iterable[str]) -> Column:
    """Check whether the text contains any of `words` as a whole word, ignoring case. `words` must be lowercase."""
    words_pattern = "|".join(re.escape(word) for word in words)
    return lower(text).rlike(
        f"(?<!{_WORD_CHARACTER})(?:{words_pattern})(?!{_WORD_CHARACTER})"
    )
