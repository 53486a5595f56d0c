"""Text column expressions: tokenising and access-log parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators for word counting: runs of ASCII punctuation
# (!"#$%&'()*+,-./:;<=>?@[\]^_`{|}~) and ASCII white space
# (space, tab, line feed, vertical tab, form feed, carriage return).
WORD_SEPARATORS = r"[!-/:-@\[-`{-~ \t\n\x0B\f\r]+"

# A web-server log line: host, two literal dashes, bracketed time and zone,
# quoted upper-case method, path and protocol, numeric status, numeric bytes.
ACCESS_LINE_PATTERN = r'^(\S+) - - \[\S+ [+-]\d+\] "[A-Z]+ \S+ HTTP/\d\.\d" \d+ (\d+)$'


def tokens(text: Column) -> Column:
    """Array of non-empty words; case is kept."""
    parts = F.split(text, WORD_SEPARATORS)
    return F.filter(parts, lambda w: w != "")


def access_line_matches(line: Column) -> Column:
    return line.rlike(ACCESS_LINE_PATTERN)


def access_line_host(line: Column) -> Column:
    return F.regexp_extract(line, ACCESS_LINE_PATTERN, 1)


def access_line_bytes(line: Column) -> Column:
    return F.regexp_extract(line, ACCESS_LINE_PATTERN, 2).try_cast("bigint")
