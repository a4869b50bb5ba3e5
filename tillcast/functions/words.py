"""Split text into lines and words."""

from pyspark.sql import Column
from pyspark.sql.functions import array, left, length, lit, replace, rtrim, split, when


def split_words(line: Column) -> Column:
    """Split a line on single spaces, dropping trailing empty tokens.

    Leading and consecutive spaces produce empty tokens. An empty line produces one empty token, and a line
    of only spaces produces none. Tabs and non-breaking spaces are not delimiters, and nothing is normalised.
    """
    trimmed = rtrim(line)
    return when((trimmed != "") | (line == ""), split(trimmed, " ")).otherwise(array())


def split_lines(text: Column) -> Column:
    """Split text on LF, CR or CRLF. A trailing line terminator does not add an empty line."""
    lf_text = replace(replace(text, lit("\r\n"), lit("\n")), lit("\r"), lit("\n"))
    body = when(lf_text.endswith("\n"), left(lf_text, length(lf_text) - 1)).otherwise(
        lf_text
    )
    return when(text != "", split(body, "\n")).otherwise(array())
