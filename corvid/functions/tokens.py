"""The two tokenizers of the word counts, and the blank-line test.

* whitespace mode: maximal runs of characters other than space, tab, LF, CR and form feed.
  Vertical tab, no-break space and U+FEFF are ordinary characters; no token is empty.
* space mode: one trailing CR is dropped, then the line is split at every single space, so k
  spaces give k+1 tokens and empty tokens are kept; an empty line gives one empty token.

Neither mode normalises case, punctuation or Unicode form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate whitespace-mode tokens: space, tab, LF, CR, form feed.
WHITESPACE_TOKEN = r"[^ \t\n\r\f]+"
# Characters a blank line may hold: space, tab, LF, vertical tab, form feed, CR.
NON_BLANK = r"[^ \t\n\x0B\f\r]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whitespace_tokens(text) -> Column:
    """array<string> of the whitespace-mode tokens of a line."""
    return F.regexp_extract_all(_col(text), F.lit(WHITESPACE_TOKEN), 0)


def without_trailing_cr(text) -> Column:
    """The line with one trailing CR removed."""
    return F.regexp_replace(_col(text), r"\r\z", "")


def space_tokens(text) -> Column:
    """array<string> of the space-mode tokens of a line (after dropping one trailing CR)."""
    line = without_trailing_cr(text)
    return F.when(line == "", F.array(F.lit(""))).otherwise(F.split(line, " ", -1))


def is_blank(text) -> Column:
    """True when the line is empty or holds only space, tab, LF, VT, FF and CR."""
    return ~_col(text).rlike(NON_BLANK)


def multiline_space_tokens(text) -> Column:
    """Space-mode tokens of a multi-line text: line ends (CR LF, CR, LF) break tokens like a space.

    One final line end is dropped first, as a line reader would not produce a token after it.
    """
    body = F.regexp_replace(_col(text), r"(?:\r\n|\r|\n)\z", "")
    return F.when(body == "", F.array(F.lit(""))).otherwise(F.split(body, r"\r\n|\r|\n| ", -1))
