"""Reading the PM date and the no-monograph notice from raw page HTML.

All matching runs in the JVM.  Each labelled-date rule starts with
``\\A(?>.*?ANCHOR)`` and then looks for the first ``Date`` with a value behind it:

* ``\\A`` with the atomic group fixes the rule to the first occurrence of its
  anchor, so the engine never restarts the search at later positions (a later
  anchor can only see a subset of the same ``Date`` labels);
* ``.*?Date[^0-9]*+`` goes on to a ``Date``, inside words too, and skips all
  non-digits after it, possessively; the value must follow immediately;
* where no value follows, the search goes on behind the skipped characters: any
  ``Date`` among them leads to the same digits.

So each character is passed a fixed number of times, and a hostile page of a
repeated phrase takes no longer than any other of its size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from changewatch.functions.codes import WS_CLASS

_VALUE = r"([0-9]{4}-[0-9]{2}-[0-9]{2})"
_DATED = r"(?>.*?Date[^0-9]*+)"
_LABEL = "(?:" + _DATED + "(?!" + _VALUE.replace("(", "(?:", 1) + "))*+" + _DATED + _VALUE
# Case-insensitive matching.  Unicode case folding only matters for words with
# i, s or k (dotless and dotted I, long s and the Kelvin sign fold to them), so
# the rules made of "Product", "Monograph" and "Date" alone use the cheaper
# ASCII folding and give the same matches.
_ASCII_FLAGS = "(?is)"
_UNICODE_FLAGS = "(?isu)"

# The three labelled-date rules, in priority order: the first rule that gives a
# value wins, whatever the position of its value on the page.
PM_DATE_RULES: tuple[tuple[str, str], ...] = (
    ("product", _ASCII_FLAGS + r"\A(?>.*?Product" + WS_CLASS + r"+Monograph)" + _LABEL),
    ("veterinary", _UNICODE_FLAGS + r"\A(?>.*?Veterinary)(?>.*?Monograph)" + _LABEL),
    ("generic", _ASCII_FLAGS + r"\A(?>.*?Monograph)" + _LABEL),
)

# The notice a page shows when no electronic monograph exists.
NO_MONOGRAPH_NOTICE = (
    "(?iu)Electronic" + WS_CLASS + "+product" + WS_CLASS + "+monograph"
    + WS_CLASS + "+is" + WS_CLASS + "+not" + WS_CLASS + "+available"
)

# Any date-shaped text, as the last-resort request reads it.
FALLBACK_DATE = _VALUE


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _extract(html: Column, pattern: str) -> Column:
    # Null when nothing matches, without a comparison that would run the pattern twice.
    return F.get(F.regexp_extract_all(html, F.lit(pattern), F.lit(1)), F.lit(0))


def extract_pm_date(html: Column | str) -> Column:
    """PM date text by the first labelled-date rule that gives one, else null.

    The text is not checked as a calendar date here; ``strict_date`` does that
    later, so ``2024-02-30`` still counts as found.
    """
    h = _col(html)
    return F.coalesce(*[_extract(h, pattern) for _, pattern in PM_DATE_RULES])


def extract_pm_date_rule(html: Column | str) -> Column:
    """Name of the rule that gave the PM date (``product``, ``veterinary``,
    ``generic``), or null."""
    h = _col(html)
    out = F.lit(None).cast("string")
    for name, pattern in reversed(PM_DATE_RULES):
        out = F.when(h.rlike(pattern), F.lit(name)).otherwise(out)
    return out


def with_pm_date(df, body: str = "body", when: Column | None = None,
                 text: str = "pm_date_text", rule: str = "rule"):
    """Add the PM date text and the name of the rule that gave it, running each
    rule once and only while no earlier rule matched.

    The rules sit in separate projections, so each regular expression is
    evaluated once per page; ``when`` restricts the pages examined.
    """
    page = F.col(body).isNotNull() if when is None else (when & F.col(body).isNotNull())
    (n1, rx1), (n2, rx2), (n3, rx3) = PM_DATE_RULES
    out = df.withColumn("_p", F.when(page, _extract(F.col(body), rx1)))
    out = out.withColumn("_v", F.when(page & F.col("_p").isNull(), _extract(F.col(body), rx2)))
    out = out.withColumn("_g", F.when(page & F.col("_p").isNull() & F.col("_v").isNull(),
                                      _extract(F.col(body), rx3)))
    out = out.withColumns({
        text: F.coalesce("_p", "_v", "_g"),
        rule: (F.when(F.col("_p").isNotNull(), F.lit(n1)).when(F.col("_v").isNotNull(), F.lit(n2))
               .when(F.col("_g").isNotNull(), F.lit(n3))),
    })
    return out.drop("_p", "_v", "_g")


def detect_no_monograph(html: Column | str) -> Column:
    """True when the page carries the no-electronic-monograph notice anywhere."""
    return _col(html).rlike(NO_MONOGRAPH_NOTICE)


def extract_fallback_date(html: Column | str) -> Column:
    """Leftmost ``dddd-dd-dd`` text anywhere on the page, or null."""
    return _extract(_col(html), FALLBACK_DATE)
