"""Text clean-up expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as a browser's String.trim() removes it: Unicode white space
# plus the byte-order mark.
_WS = r"[\s\x{FEFF}]"
_TRIM = rf"(?U)^{_WS}+|{_WS}+$"


def trim_unicode(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, _TRIM, "")


def blank_to_null(c) -> Column:
    """Trim, and turn an empty result into NULL."""
    t = trim_unicode(c)
    return F.when(t != "", t)


def ascii_lower(c) -> Column:
    """Lower-case ASCII letters only; every other character stays as it is."""
    c = F.col(c) if isinstance(c, str) else c
    return F.translate(c, string.ascii_uppercase, string.ascii_lowercase)
