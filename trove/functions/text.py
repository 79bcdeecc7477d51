"""Text column expressions.

All are native Spark expressions (Java regular expressions), so they stay
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's definition of white space (str.isspace), as a Java regex class:
# TAB, LF, VT, FF, CR, U+001C-U+001F, space, U+0085, U+00A0, U+1680,
# U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
PY_WS_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
PY_WS_RUN = PY_WS_CLASS + "+"

# Characters kept by clean_text: CJK U+4E00-U+9FA5, ASCII letters and digits,
# and these punctuation marks: % ： : ， , 。 . ! ！ ? ？ ￥ $ （ ） ( ) 《 》 < > @ # - + * /
CLEAN_KEEP_PUNCT = "%：:，,。.!！?？￥$（）()《》<>@#-+*/"
_CLEAN_DROP_CLASS = (
    # the ASCII ones are tried first, as a class of them alone is much faster to match
    r"(?![A-Za-z0-9 %:,.!?$()<>@#\-+*/])"
    r"[^\x{4E00}-\x{9FA5}A-Za-z0-9%：:，,。.!！?？￥$（）()《》<>@#\-+*/]"
)

# CJK range used by segmentation and the Chinese tokenisers.
CJK_CLASS = r"[\x{4E00}-\x{9FA5}]"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col) -> Column:
    """Python ``str.strip()``: remove white space (Python's definition) at both ends."""
    return F.regexp_replace(_c(col), f"^{PY_WS_RUN}|{PY_WS_RUN}\\z", "")


def collapse_ws(col) -> Column:
    """Every run of white space becomes one space."""
    return F.regexp_replace(_c(col), PY_WS_RUN, " ")


def normalize_text(col, strip_newlines: bool = True, collapse_spaces: bool = True) -> Column:
    """Storage normalisation of free text.

    Null becomes ``''``; every U+FEFF is deleted; NUL (and CR, LF when
    ``strip_newlines``) become a space; white-space runs collapse to one
    space when ``collapse_spaces``; both ends are stripped.
    """
    c = F.coalesce(_c(col), F.lit(""))
    c = F.regexp_replace(c, "\ufeff", "")
    c = F.regexp_replace(c, "[\\x00\\r\\n]" if strip_newlines else "\\x00", " ")
    if collapse_spaces:
        c = collapse_ws(c)
    return strip_ws(c)


def clean_text(col) -> Column:
    """Whitelist cleaning before tokenising.

    White-space runs collapse to one space first; then each character outside
    the whitelist becomes one space (so runs of spaces may remain); then both
    ends are stripped.
    """
    c = collapse_ws(_c(col))
    return F.trim(F.regexp_replace(c, _CLEAN_DROP_CLASS, " "))


def lower_collapse(col) -> Column:
    """Collapse white-space runs and lower-case; no stripping."""
    return F.lower(collapse_ws(_c(col)))


def normalize_label(col) -> Column:
    """Label as compared by the classifiers: stripped and lower-cased."""
    return F.lower(strip_ws(_c(col)))


def regex_prefix_match(col, pattern: str) -> tuple[Column, Column]:
    """Anchored-at-start match of ``pattern``: (matched, greedy prefix or null)."""
    anchored = f"^(?:{pattern})"
    c = _c(col)
    matched = F.coalesce(c.rlike(anchored), F.lit(False))
    prefix = F.when(matched, F.regexp_extract(c, f"^({pattern})", 1))
    return matched, prefix


def char_length(col) -> Column:
    """Length in Unicode code points."""
    return F.char_length(_c(col))
