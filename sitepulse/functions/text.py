"""String expressions for file names and log lines."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitepulse.functions.timefn import col_of

# Name pattern of the raw files the intake accepts (a glob on the base name).
RAW_FILE_PATTERN = "GP80*_MD_*-10s-*"
# Extension of converted files.
CONVERTED_EXTENSION = ".root"


def base_name(path: str | Column) -> Column:
    """Text after the last '/', or the whole path when it has none."""
    return F.substring_index(col_of(path), "/", -1)


def glob_regex(pattern: str) -> str:
    """Java regular expression matching the whole text against a glob in which '*'
    matches any run of characters (including none) and every other character
    matches itself."""
    parts = pattern.split("*")
    body = ".*".join(r"\Q" + p.replace(r"\E", r"\E\\E\Q") + r"\E" if p else "" for p in parts)
    return "(?s)^" + body + r"\z"


def glob_python_regex(pattern: str) -> re.Pattern:
    """The same glob as a Python regular expression."""
    return re.compile("".join(".*" if ch == "*" else re.escape(ch) for ch in pattern), re.S)


def matches_glob(name: str | Column, pattern: str) -> Column:
    return col_of(name).rlike(glob_regex(pattern))


def replace_extension(name: str | Column, extension: str = CONVERTED_EXTENSION) -> Column:
    """Replace the last extension of a base name (appending when there is none)."""
    stem = F.regexp_replace(col_of(name), r"\.[^.]*\z", "")
    return F.concat(stem, F.lit(extension))


def strip_blanks(c: str | Column) -> Column:
    """Trim leading and trailing spaces, tabs, carriage returns and line feeds."""
    return F.regexp_replace(col_of(c), r"^[ \t\r\n]+|[ \t\r\n]+\z", "")


def iso_second_utc(ts: str | Column) -> Column:
    """'yyyy-MM-ddTHH:mm:ss+00:00' text of a timestamp (session time zone is UTC)."""
    return F.concat(F.date_format(col_of(ts), "yyyy-MM-dd'T'HH:mm:ss"), F.lit("+00:00"))
