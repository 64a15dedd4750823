"""Vendors as they are compared."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def vendor_key(vendor: Column) -> Column:
    """The vendor in lower case without spaces, tabs and line breaks around it; '' if blank."""
    return F.lower(F.btrim(vendor, F.lit(" \t\r\n")))
