"""Tokenising text lines the way the word count does."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_words(line: Column) -> Column:
    """Split at every single space U+0020 and nowhere else, keeping empty pieces.

    Leading, trailing and doubled spaces give empty words and an empty line one
    empty word. Tabs and other white space do not split; nothing is trimmed,
    folded or normalised.
    """
    return F.split(line, " ", -1)


def piece_count(line: Column) -> Column:
    """Number of pieces ``split_words`` gives: the number of spaces plus one.

    Counted from lengths, so no array is built for long lines.
    """
    spaces = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit("")))
    return (spaces + 1).cast("bigint")
