"""Tokenisers over a text column, as Spark expressions.

Three modes, all case-, punctuation- and accent-preserving:

``space``
    split at every single space, keeping empty tokens; an empty line gives one
    empty token.
``rtrim_space``
    drop trailing white space first, then split as ``space``.
``whitespace``
    split at runs of white space, keeping no empty tokens.

White space for trimming is tab, LF, VT, FF, CR, the separators U+001C to
U+001F and the Unicode space separators except the no-break ones. The
``whitespace`` mode also splits at the no-break spaces and U+0085.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MODES = ("space", "rtrim_space", "whitespace")

# Control characters treated as white space: tab, LF, VT, FF, CR, U+001C-U+001F.
_CONTROL_SPACE = r"\t\n\u000B\f\r\u001C-\u001F"
# Unicode space separators (category Zs) other than the no-break spaces.
_BREAKING_SPACE = r"\u0020\u1680\u2000-\u2006\u2008-\u200A\u205F\u3000"
# No-break spaces (U+00A0, U+2007, U+202F) and NEXT LINE (U+0085).
_EXTRA_SPACE = r"\u00A0\u2007\u202F\u0085"

TRAILING_SPACE = f"[{_CONTROL_SPACE}{_BREAKING_SPACE}]+\\z"
SPACE_RUN = f"[{_CONTROL_SPACE}{_BREAKING_SPACE}{_EXTRA_SPACE}]+"
# Between words, line and paragraph separators count as well.
WORD_BREAK = f"[{_CONTROL_SPACE}{_BREAKING_SPACE}{_EXTRA_SPACE}\\u2028\\u2029]+"


def rtrim_space(text: Column) -> Column:
    """``text`` without trailing white space (Spark's ``rtrim`` only removes spaces)."""
    return F.regexp_replace(text, TRAILING_SPACE, "")


def tokens(text: Column, mode: str) -> Column:
    """Array of the tokens of ``text`` under ``mode``."""
    if mode == "space":
        return F.split(text, " ", -1)
    if mode == "rtrim_space":
        return F.split(rtrim_space(text), " ", -1)
    if mode == "whitespace":
        return F.array_remove(F.split(text, SPACE_RUN, -1), "")
    raise ValueError(f"unknown token mode {mode!r}; expected one of {MODES}")


def words(text: Column) -> Column:
    """Array of the non-empty pieces of ``text`` between runs of any Unicode white space."""
    return F.array_remove(F.split(text, WORD_BREAK, -1), "")


def token_count(text: Column, mode: str) -> Column:
    """Number of tokens of ``text`` under ``mode``, without materialising rows per token."""
    return F.size(tokens(text, mode)).cast("long")


def json_pair(word: Column, count: Column) -> Column:
    """Compact JSON ``[word, count]`` with the count as a JSON number."""
    quoted = F.to_json(F.array(word))
    return F.concat(F.regexp_replace(quoted, r"\]\z", ""), F.lit(","), count.cast("string"),
                    F.lit("]"))
