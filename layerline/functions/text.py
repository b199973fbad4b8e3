"""Text helpers for string rules and channel normalisation."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Leading or trailing white space of any kind (spaces, tabs, line breaks,
# Unicode spaces).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """The value with leading and trailing white space removed (tabs included)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def code_points(c: str | Column) -> Column:
    """Length in Unicode code points."""
    return F.char_length(_col(c))


@F.pandas_udf(T.BooleanType())
def _is_nfc(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else unicodedata.is_normalized("NFC", v)).astype("boolean")


@F.pandas_udf(T.StringType())
def _to_nfc(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))


def is_nfc(c: str | Column) -> Column:
    """True when the text is in Unicode normal form C (NULL stays NULL).

    Spark has no Unicode normalisation function, so this is an Arrow-batched
    pandas UDF.  Pure ASCII text is always NFC and is answered in the JVM; only
    the rest is sent to Python.
    """
    col = _col(c)
    ascii_only = col.rlike(r"^[\x00-\x7F]*$")
    return F.when(col.isNull(), F.lit(None).cast("boolean")).when(ascii_only, F.lit(True)).otherwise(_is_nfc(col))


def to_nfc(c: str | Column) -> Column:
    """The text in Unicode normal form C."""
    col = _col(c)
    return F.when(col.rlike(r"^[\x00-\x7F]*$"), col).otherwise(_to_nfc(col))


# Channel spellings of the survey platform grouped into five groups, after
# lower-casing and trimming: group -> spellings.
CHANNEL_GROUPS = {
    "email": ("email",),
    "sms": ("sms",),
    "app": ("app", "in-app"),
    "link": ("anonymous link", "web", "qr", "qr code", "social"),
}
OTHER_CHANNEL = "other"
CHANNEL_GROUP_NAMES = (*CHANNEL_GROUPS, OTHER_CHANNEL)


def channel_group(c: str | Column) -> Column:
    """Normalised channel group: email, sms, app, link or other (NULL included)."""
    norm = F.lower(strip_ws(c))
    expr = None
    for group, spellings in CHANNEL_GROUPS.items():
        cond = norm.isin(*spellings)
        expr = F.when(cond, F.lit(group)) if expr is None else expr.when(cond, F.lit(group))
    return expr.otherwise(F.lit(OTHER_CHANNEL))


def not_nfc_safe(c: str | Column) -> Column:
    """True when non-NULL text is not in NFC; NULL stays NULL (a NULL passes)."""
    return ~is_nfc(c)
