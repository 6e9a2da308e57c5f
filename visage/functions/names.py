"""Column expressions over file names and labels."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def prefix_label(file, n: int = 3) -> Column:
    """The first ``n`` characters (code points) of a file name, or all of it when shorter."""
    return F.substring(_col(file), 1, n)


def transcoded_name(file, marker: str = ".HEIC", replacement: str = ".jpg") -> Column:
    """The name a converted photo gets: every ``marker`` replaced, case-sensitively."""
    return F.replace(_col(file), F.lit(marker), F.lit(replacement))


def thumbnail_name(file, x) -> Column:
    """``<file>-<x>.jpg``; the old extension stays and the label is not part of it."""
    return F.concat(_col(file), F.lit("-"), _col(x).cast("string"), F.lit(".jpg"))


def contains_marker(file, marker: str = ".HEIC", ignore_case: bool = False) -> Column:
    f = _col(file)
    if ignore_case:
        return F.lower(f).contains(marker.lower())
    return f.contains(marker)


def ends_with_suffix(file, suffix: str = "HEIC", ignore_case: bool = False) -> Column:
    f = _col(file)
    if ignore_case:
        return F.lower(f).endswith(suffix.lower())
    return f.endswith(suffix)


def strip_one_cr(line) -> Column:
    """Remove one trailing carriage return, as left by files written with CRLF line ends."""
    s = _col(line)
    return F.when(s.endswith("\r"), s.substr(F.lit(1), F.length(s) - 1)).otherwise(s)


def csv_field(value) -> Column:
    """A CSV field: the value as is, or double-quoted with inner quotes doubled when it
    holds a comma, a double quote, a carriage return or a newline."""
    v = _col(value)
    needs_quotes = v.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(needs_quotes, quoted).otherwise(v)


@F.pandas_udf(T.StringType())
def _nfc(values: pd.Series) -> pd.Series:
    return values.map(lambda s: s if s is None or s.isascii() else unicodedata.normalize("NFC", s))


def nfc(value) -> Column:
    """Unicode NFC form of a string, so that composed and decomposed spellings compare equal.

    Spark has no built-in normaliser; this is an Arrow-batched helper that leaves ASCII as is.
    """
    return _nfc(_col(value))
