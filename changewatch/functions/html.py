"""HTML text escaping as a column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that must not appear raw in HTML text or attribute values, with
# their entities.  '&' comes first so that entities are not escaped twice.
HTML_ENTITIES = (
    ("&", "&amp;"),
    ("<", "&lt;"),
    (">", "&gt;"),
    ('"', "&quot;"),
    ("'", "&#39;"),
)


def escape_html(text: Column | str) -> Column:
    """Escape ``& < > " '`` as entities; null stays null."""
    out = F.col(text) if isinstance(text, str) else text
    for raw, entity in HTML_ENTITIES:
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out
