"""Find, replace and extract literal tokens. Matching is case-sensitive and propagates nulls."""

import operator
import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _build_token_pattern(tokens: Sequence[str]) -> str:
    # A lookahead on the first character avoids trying every token at every position.
    first_chars = "".join(sorted({re.escape(token[0]) for token in tokens}))
    return f"(?=[{first_chars}])(?:{'|'.join(map(re.escape, tokens))})"


def _escape_replacement(literal: str) -> str:
    return re.sub(r"[\\$]", r"\\\g<0>", literal)


def contains_any(text: Column, tokens: Sequence[str]) -> Column:
    """Check whether the text contains any of the tokens."""
    return reduce(operator.or_, map(text.contains, tokens))


def default_if_empty(text: Column, default: str) -> Column:
    """Replace empty strings with ``default``."""
    # A conditional would reference the text expression twice, so Spark would evaluate it twice.
    return F.regexp_replace(text, r"\A\z", _escape_replacement(default))


def first_token(text: Column, tokens: Sequence[str], fallback: str) -> Column:
    """Return the leftmost matching token, or ``fallback`` if none matches."""
    return default_if_empty(
        F.regexp_extract(text, _build_token_pattern(tokens), 0), fallback
    )


def rewrite_by_first_rule(text: Column, rules: Mapping[str, Sequence[str]]) -> Column:
    """Replace all matches of the first matching rule, ignoring later rules.

    Each rule maps a replacement to the tokens that it replaces.
    """
    rewritten = text
    for replacement, tokens in reversed(list(rules.items())):
        replaced = F.regexp_replace(
            text, _build_token_pattern(tokens), _escape_replacement(replacement)
        )
        rewritten = F.when(contains_any(text, tokens), replaced).otherwise(rewritten)
    return rewritten


def first_character(text: Column, null_label: str) -> Column:
    """Return the first code point unchanged, or ``null_label`` if the text is null."""
    return F.coalesce(F.substring(text, 1, 1), F.lit(null_label))
