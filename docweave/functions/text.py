"""Text tests and formatting as Spark column expressions.

Everything here is a built-in expression, so it runs inside whole-stage
code generation and is pushed into scans where Spark can.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as whitespace: Python's str.isspace() set, namely tab, LF,
# VT, FF, CR, U+001C..U+001F, space, U+0085, U+00A0, U+1680, U+2000..U+200A,
# U+2028, U+2029, U+202F, U+205F and U+3000. Zero-width space (U+200B) is not
# whitespace. Written as a Java regex character-class body.
WHITESPACE_CLASS = (
    "\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_text(c) -> Column:
    """True when the text is not null and holds a non-whitespace character."""
    c = col_of(c)
    return c.isNotNull() & c.rlike(f"[^{WHITESPACE_CLASS}]")


def strip_ws(c) -> Column:
    """Remove leading and trailing whitespace (the set of ``has_text``)."""
    return F.regexp_replace(col_of(c), f"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$", "")


def normalize_spacing(c) -> Column:
    """Lower case, trimmed, inner whitespace runs collapsed to one space."""
    squeezed = F.regexp_replace(strip_ws(F.lower(col_of(c))), f"[{WHITESPACE_CLASS}]+", " ")
    return squeezed


def source_name(path) -> Column:
    """File name of a path: the text after its last '/', or the whole path."""
    return F.substring_index(col_of(path), "/", -1)


def text_preview(text, n: int = 150) -> Column:
    """The first ``n`` code points followed by '...', dots added even to short texts."""
    return F.concat(F.substring(col_of(text), 1, n), F.lit("..."))


def format_fixed(score, digits: int) -> Column:
    """Score as text with exactly ``digits`` decimals, rounded half up.

    The value is rounded as ``floor(x * 10**digits + 0.5)`` and printed from
    that integer, so no float formatting is involved: '-' appears only for a
    negative rounded value, never as '-0.000'.
    """
    scale = 10 ** digits
    units = F.floor(col_of(score) * F.lit(float(scale)) + F.lit(0.5))
    mag = F.abs(units)
    whole = (mag / F.lit(scale)).cast("bigint")
    frac = F.lpad((mag % F.lit(scale)).cast("string"), digits, "0")
    sign = F.when(units < 0, F.lit("-")).otherwise(F.lit(""))
    return F.concat(sign, whole.cast("string"), F.lit("."), frac)


def shortest_decimal(x: float) -> str:
    """Shortest decimal text of a float, as Python prints it."""
    return repr(float(x))


def glob_to_regex(glob: str) -> str:
    """Anchored regex for a file-name glob: '*' any run, '?' one character."""
    out = []
    for ch in glob:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        else:
            out.append(re.escape(ch))
    return "^" + "".join(out) + "$"


def is_hidden_path(path) -> Column:
    """True when a folder or the file name in the path starts with '_' or '.'."""
    return col_of(path).rlike("(^|/)[_.]")


def file_extension(path) -> Column:
    """Lower-case text after the last '.' of the file name, '' without a dot."""
    name = source_name(path)
    return F.when(name.contains("."), F.lower(F.substring_index(name, ".", -1))).otherwise(F.lit(""))


def decode_utf8(content) -> Column:
    """Binary content as a string; check with ``is_valid_utf8`` first."""
    return col_of(content).cast("string")


def valid_utf8(content) -> Column:
    return F.is_valid_utf8(col_of(content).cast("string"))
