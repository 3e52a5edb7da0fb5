"""String column expressions: white space, null tokens, merchant keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.schema import LABELS, NULL_TOKENS

# Java regex: with (?U) \s is the Unicode White_Space class, so tabs, line
# breaks, no-break and ideographic spaces all count.  \A and \z anchor to
# the whole text, never to a line.
_EDGE_SPACE = r"(?U)\A\s+|\s+\z"
_INNER_SPACE = r"(?U)\s+"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; inner text is untouched."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def collapse_space(c: Column) -> Column:
    """Strip the edges and turn every inner run of white space into one space."""
    return F.regexp_replace(strip_space(c), _INNER_SPACE, " ")


def merchant_key(c: Column) -> Column:
    """Case-insensitive merchant identity of a description, shown in lower case."""
    return F.lower(collapse_space(c))


def null_if_token(c: Column) -> Column:
    """Null for the empty string and the missing-value tokens, else the text as is."""
    return F.when(~c.isin(*NULL_TOKENS), c)


def is_null_token(c: Column) -> Column:
    return c.isin(*NULL_TOKENS)


def is_label(c: Column) -> Column:
    """True when the text is exactly one of the 15 category labels."""
    return F.coalesce(c.isin(*LABELS), F.lit(False))


def canonical_label(c: Column) -> Column:
    """The label spelled as in the vocabulary when the text equals one ignoring case,
    otherwise the text itself."""
    spelling = F.create_map(*[x for lab in LABELS for x in (F.lit(lab.lower()), F.lit(lab))])
    return F.coalesce(F.try_element_at(spelling, F.lower(c)), c)


def period_label(c: Column) -> Column:
    """The text before the first comma, untrimmed; all of it when there is no comma."""
    return F.substring_index(c, ",", 1)
