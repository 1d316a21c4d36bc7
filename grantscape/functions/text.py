"""Text expressions shared by the annotation jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word token: a maximal run of letters, digits or underscore in any script.
WORD = r"[\p{L}\p{N}_]+"
# Word tokens, or maximal runs of other characters that are not white space.
# (?U) makes \s cover Unicode spaces such as the no-break space.
WORD_OR_PUNCT = r"(?U)[\p{L}\p{N}_]+|[^\p{L}\p{N}_\s]+"
# A string made only of Unicode white space (or empty).
BLANK = r"(?U)^\s*$"


def input_text(title: Column, abstract: Column) -> Column:
    """Title, one space, abstract; null when either is null (``concat`` keeps nulls)."""
    return F.concat(title, F.lit(" "), abstract)


def word_tokens(text: Column) -> Column:
    """Lower-cased word tokens of ``text`` in order; null text gives null."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), 0)


def word_and_punct_tokens(text: Column) -> Column:
    """Lower-cased word and punctuation tokens of ``text`` in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_OR_PUNCT), 0)


def is_blank(text: Column) -> Column:
    """True when ``text`` is null or only white space (Unicode spaces included)."""
    return text.isNull() | text.rlike(BLANK)


def trimmed_lower(text: Column) -> Column:
    """``text`` with Unicode white space trimmed at both ends, lower-cased."""
    return F.lower(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))


def record_key(cols: Sequence[str]) -> Column:
    """The record-store key: the values of ``cols`` joined by ``/``, null printed as ``None``."""
    if not cols:
        raise ValueError("record_key needs at least one key column")
    return F.concat_ws("/", *[F.coalesce(F.col(c).cast("string"), F.lit("None")) for c in cols])


def is_json(text: Column) -> Column:
    """Whether ``text`` is exactly one JSON value; false for null, blank, cut-off or followed by other text."""
    alone = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>")
    return F.coalesce(F.size(alone) == 1, F.lit(False))


def doi_form(doi: Column) -> Column:
    """A DOI trimmed, lower-cased and without a resolver's address, for comparison."""
    return F.regexp_replace(trimmed_lower(doi), r"^https?://[^/]*/", "")


def title_form(title: Column) -> Column:
    """A title or name lower-cased, with one space for whatever is no letter or digit, for comparison."""
    return F.trim(F.regexp_replace(F.lower(title), r"[^\p{L}\p{N}]+", " "))
