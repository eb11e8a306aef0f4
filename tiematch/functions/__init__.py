"""Column-expression helpers: list-text tokens and deterministic random draws."""

from tiematch.functions.draws import uniform
from tiematch.functions.text import (
    all_tokens_valid,
    digits_value,
    is_blank,
    parse_owner,
    split_tokens,
    token_is_negative,
    token_value,
)

__all__ = [
    "all_tokens_valid",
    "digits_value",
    "is_blank",
    "parse_owner",
    "split_tokens",
    "token_is_negative",
    "token_value",
    "uniform",
]
