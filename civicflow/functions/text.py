"""Text normalisation as Spark column expressions (JVM side, codegen friendly)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, as a Java regex class: the characters Python's str.isspace
# accepts (tab through carriage return, the information separators 0x1C-0x1F, space,
# NEL, no-break space, Ogham space, the U+2000 block spaces, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space).
WHITE_SPACE = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)

# The same white-space characters listed one by one, for end trimming without a regex.
WHITE_SPACE_CHARS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
                     + "".join(chr(c) for c in range(0x2000, 0x200B))
                     + "\u2028\u2029\u202f\u205f\u3000")

# Whole-word street suffixes that normalise to their short forms.
STREET_SUFFIXES = (("STREET", "ST"), ("AVENUE", "AVE"), ("BOULEVARD", "BLVD"))

# A token is a maximal run of Unicode letters and digits.
TOKEN_PATTERN = "[\\p{L}\\p{N}]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_unicode(c) -> Column:
    """Strip Unicode white space from both ends (Spark's trim strips only U+0020).

    ``btrim`` with the character set looks at the ends only, so long texts
    cost no more than short ones.
    """
    return F.btrim(_col(c), F.lit(WHITE_SPACE_CHARS))


def collapse_white_space(c) -> Column:
    """Replace each run of Unicode white space with one space."""
    return F.regexp_replace(_col(c), f"{WHITE_SPACE}+", " ")


def normalize_text(c) -> Column:
    """Lower-case, collapse white space runs to one space, trim."""
    return F.trim(collapse_white_space(F.lower(_col(c))))


def normalize_address(c) -> Column:
    """Upper-case, drop dots and commas, collapse white space, trim, shorten suffixes.

    NULL stays NULL and '' stays ''.  Only whole words are shortened, so
    ``LP`` is left alone and ``STREETS`` is not touched.
    """
    out = F.upper(_col(c))
    out = F.regexp_replace(out, "[.,]", "")
    out = F.trim(collapse_white_space(out))
    for long_form, short_form in STREET_SUFFIXES:
        out = F.regexp_replace(
            out, f"(?<![\\p{{L}}\\p{{N}}_]){long_form}(?![\\p{{L}}\\p{{N}}_])", short_form)
    return out


def normalize_person_name(c) -> Column:
    """Lower-case, collapse white space, trim and drop a leading word 'supervisor'."""
    out = F.trim(collapse_white_space(F.lower(_col(c))))
    return F.regexp_replace(out, "^supervisor( |$)", "")


def tokens(c) -> Column:
    """Lower-cased tokens (runs of letters and digits) in text order."""
    return F.transform(F.regexp_extract_all(_col(c), F.lit(TOKEN_PATTERN), 0),
                       lambda t: F.lower(t))


def blank_to_null(c) -> Column:
    """Exactly '' becomes NULL; every other value is kept."""
    col = _col(c)
    return F.when(col == "", F.lit(None)).otherwise(col)
