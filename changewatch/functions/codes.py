"""Product codes and page URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.isspace() accepts, which is what "white space"
# means for codes typed into watch spreadsheets: U+0009-U+000D, U+001C-U+001F,
# U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F,
# U+205F and U+3000 (29 characters).  Spark's plain trim() removes only
# U+0020, so every trim in this package goes through this set.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f"
    "\u0020"
    "\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a Java regular-expression character class.
WS_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# Placeholder for the code inside a page URL template.
CODE_PLACEHOLDER = "{code}"


def normalize_code(col: Column | str) -> Column:
    """Cast to text and strip leading and trailing Unicode white space.

    Inner characters, case and leading zeros are kept; null stays null and a
    cell of white space only becomes the empty string.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c.cast("string"), F.lit(WHITESPACE))


def build_url(code: Column | str, template: Column | str) -> Column:
    """Put ``code`` into every ``{code}`` of ``template``, character for character.

    ``template`` is a URL text or a column of them.  ``replace`` is literal, so
    ``%20`` or other format-like text in the template stays as it is and nothing
    in the code is escaped or encoded.
    """
    c = F.col(code) if isinstance(code, str) else code
    t = F.lit(template) if isinstance(template, str) else template
    return F.replace(t, F.lit(CODE_PLACEHOLDER), c)
