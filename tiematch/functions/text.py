"""Column expressions for the preference-list text format.

A list line is ``<owner>: <tok> <tok> ...``, best first. Each token is an
optional sign and ASCII digits; a negative token ties with the entry before it.
All helpers build built-in Spark expressions, so parsing stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that separates tokens: space, tab, carriage return and line feed.
WS_CLASS = "[ \\t\\r\\n]"
BLANK_RE = f"^{WS_CLASS}*$"
TOKEN_RE = "^[+-]?[0-9]+$"
OWNER_RE = f"^{WS_CLASS}*([0-9]+){WS_CLASS}*$"
DIGITS_RE = "^[0-9]+$"


def is_blank(line: Column) -> Column:
    """True for empty or white-space-only lines."""
    return line.rlike(BLANK_RE)


def split_tokens(text: Column) -> Column:
    """Split on runs of white space, dropping empty pieces (leading/trailing space)."""
    return F.filter(F.split(text, f"{WS_CLASS}+"), lambda t: t != F.lit(""))


def token_value(tok: Column) -> Column:
    """Absolute value of a token as BIGINT, NULL when it is not a valid nonzero id."""
    digits = F.regexp_replace(tok, "^[+-]", "")
    v = digits.try_cast("bigint")
    return F.when(tok.rlike(TOKEN_RE) & (v >= 1), v)


def token_is_valid(tok: Column) -> Column:
    return token_value(tok).isNotNull()


def token_is_negative(tok: Column) -> Column:
    return tok.startswith("-")


def all_tokens_valid(tokens: Column) -> Column:
    """True when every token of the array is a valid id token (empty array: true)."""
    return F.coalesce(F.forall(tokens, token_is_valid), F.lit(False))


def parse_owner(owner_part: Column) -> Column:
    """Owner id before the colon: ASCII digits with optional white space, 1..BIGINT max."""
    digits = F.regexp_extract(owner_part, OWNER_RE, 1)
    v = F.when(digits != "", digits.try_cast("bigint"))
    return F.when(v >= 1, v)


def digits_value(tok: Column) -> Column:
    """A header token as BIGINT when it is plain ASCII digits, else NULL."""
    return F.when(tok.rlike(DIGITS_RE), tok.try_cast("bigint"))
