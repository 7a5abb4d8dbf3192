"""Column expressions that clean and parse the text fields of retail exports.

Everything here returns a native Spark ``Column`` so that it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (the Unicode White_Space property) plus the four ASCII
# information separators U+001C..U+001F, which Python's str.split() also
# treats as white space. Written with \x{...} escapes so the same class works
# in Java regular expressions and in RE2.
WHITE_SPACE_CLASS = (
    r"[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
_WS_RUN = WHITE_SPACE_CLASS + "+"
# The same characters as a plain set, for btrim (no regular expression).
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# A plain decimal number: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Packaging, size, colour and filler words removed from descriptions before
# mining; matching is exact and case-sensitive.
STOP_WORDS = (
    ".", "black", "blue", "gold", "green", "large", "of", "pack", "red",
    "set", "silver", "small", "white", "yellow",
)

# Small number tokens are the decimal numbers below this bound written
# without leading zeros ("0" .. "99"); "07" and "100" are kept.
NUMBER_TOKEN_BOUND = 100

INVOICE_DATE_FORMAT = "M/d/yyyy H:mm"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE_CHARS))


def _has_other_space(c: Column) -> Column:
    """False when the text holds no white space but plain spaces, as most texts do.

    It needs no regular expression, so that only the other texts pay for one. White space
    beyond ASCII takes several bytes a character.
    """
    ascii_space = [x for x in WHITE_SPACE_CHARS if x < "\x80" and x != " "]
    return reduce(lambda found, x: found | c.contains(x), ascii_space, F.octet_length(c) != F.length(c))


def collapse_ws(c: Column | str) -> Column:
    """Trim Unicode white space and reduce every inner run to one space."""
    c = _col(c)
    return F.trim(F.when(_has_other_space(c) | c.contains("  "), F.regexp_replace(c, _WS_RUN, " ")).otherwise(c))


def norm_code(c: Column | str) -> Column:
    """Normalised stock code: lower case, trimmed, white-space runs collapsed."""
    return collapse_ws(F.lower(_col(c)))


def is_blank(c: Column | str) -> Column:
    """True when the text is NULL or empty after trimming white space."""
    c = _col(c)
    return c.isNull() | (trim_ws(c) == "")


def num_text(c: Column | str) -> Column:
    """Text to double: trimmed decimal number, NULL when empty or malformed.

    Never yields NaN or infinity from words; '1,25' and 'NA' are NULL.
    """
    s = trim_ws(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def int_text(c: Column | str) -> Column:
    """Text to 32-bit int: decimal number truncated toward zero.

    NULL when empty, malformed or outside the 32-bit range, so '17850.0' is
    17850, '2.9' is 2, 'C12' and '3000000000' are NULL.
    """
    d = num_text(c)
    in_range = (d > F.lit(-2147483649.0)) & (d < F.lit(2147483648.0))
    # A double-to-int cast truncates toward zero once the range is checked.
    return F.when(in_range, d.cast("int"))


def invoice_ts(c: Column | str) -> Column:
    """Parse 'M/D/YYYY H:MM' as a UTC timestamp; NULL when malformed."""
    s = F.concat(trim_ws(c), F.lit(" +0000"))
    return F.try_to_timestamp(s, F.lit(INVOICE_DATE_FORMAT + " Z"))


def split_ws(c: Column | str) -> Column:
    """Split text into tokens on runs of Unicode white space; [] for blank."""
    c = _col(c)
    spaced = F.when(_has_other_space(c), F.regexp_replace(c, _WS_RUN, " ")).otherwise(c)
    return F.array_remove(F.split(spaced, " "), "")


def clean_description(c: Column | str, stop_words=STOP_WORDS, number_bound: int = NUMBER_TOKEN_BOUND) -> Column:
    """Drop stop words and small number tokens; join what is left with spaces.

    Order and repeats of the remaining tokens are kept, so this is a filter on
    the token array rather than a set difference.
    """
    # Stop words and the number tokens "0" .. str(bound - 1) form one literal
    # set, which Spark evaluates as a hash-set lookup per token.
    dropped = list(stop_words) + [str(i) for i in range(number_bound)]
    return F.array_join(F.filter(split_ws(c), lambda tok: ~tok.isin(*dropped)), " ")


def hash_bucket(text: Column) -> Column:
    """First 8 hex digits of the MD5 of ``text`` as an unsigned 32-bit integer."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def seeded_key(seed: int | str, *parts: Column | str) -> Column:
    """The text '<seed>:<part1>:<part2>...' that the hashed splits are keyed on."""
    cols = [F.lit(str(seed))] + [_col(p).cast("string") for p in parts]
    return F.concat_ws(":", *cols)
