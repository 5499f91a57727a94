"""Column expressions for list-valued catalogue fields.

The catalogue stores genres, categories and tags as text: either a list
literal such as ``['Action', "Beat 'em up"]`` or, in the raw export, comma
text such as ``Action,Indie``.  These helpers turn that text into
``array<string>`` with built-in expressions only, so the work stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One quoted member: single- or double-quoted, without escapes.
_MEMBER = r"""(?:'[^']*+'|"[^"]*+")"""
# A whole list literal: brackets around zero or more quoted members separated by commas.  The
# possessive repeat never steps back, so a list of any length takes no stack.
LIST_LITERAL_PATTERN = r"^\s*+\[\s*+(?:" + _MEMBER + r"\s*+(?:,\s*+" + _MEMBER + r"\s*+)*+)?\]\s*+$"
MEMBER_PATTERN = _MEMBER
_EDGE_SPACE = r"^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_list_literal(c) -> Column:
    """List-literal text to ``array<string>``; null or malformed text gives ``[]``.

    Members keep their spaces, case, order and repeats.
    """
    text = _col(c)
    members = F.transform(
        F.regexp_extract_all(text, F.lit(MEMBER_PATTERN), 0),
        lambda m: F.substring(m, 2, F.length(m) - 2),
    )
    empty = F.array().cast("array<string>")
    return F.when(text.rlike(LIST_LITERAL_PATTERN), members).otherwise(empty)


def strip_spaces(c) -> Column:
    """Remove surrounding white space (tabs and newlines too, unlike ``trim``)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def split_comma_list(c) -> Column:
    """Comma text to ``array<string>`` with each member stripped.

    Null or empty text gives ``[]``; empty inner members stay as ``""``.
    """
    text = _col(c)
    empty = F.array().cast("array<string>")
    parts = F.transform(F.split(text, ","), strip_spaces)
    return F.when(text.isNull() | (text == ""), empty).otherwise(parts)


def lower_members(c) -> Column:
    """Each member lower-cased and stripped: the normalised twin of a list."""
    return F.transform(_col(c), lambda m: strip_spaces(F.lower(m)))


def any_member_in(c, values, lower: bool = True) -> Column:
    """True when some member (lower-cased if asked) equals one of ``values``; never null."""
    vals = [F.lit(v) for v in values]
    return F.coalesce(F.exists(_col(c), lambda m: (F.lower(m) if lower else m).isin(vals)), F.lit(False))


def any_member_contains(c, needles) -> Column:
    """True when some lower-cased member contains one of ``needles``; never null."""
    def hit(m):
        lowered = F.lower(m)
        cond = F.lit(False)
        for n in needles:
            cond = cond | lowered.contains(n)
        return cond
    return F.coalesce(F.exists(_col(c), hit), F.lit(False))


def ordered_pairs(c) -> Column:
    """All pairs ``(first, second)`` of positions i < j of a sorted array, repeats kept.

    The list is sorted in binary order first, so each pair is emitted once with
    ``first <= second``.  Built with nested ``transform`` and ``slice``; the
    number of pairs per row is quadratic in the list length, which is bounded
    by the width of one catalogue row, not by the table.
    """
    arr = F.array_sort(_col(c))
    n = F.size(arr)
    idx = F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1)))
    nested = F.transform(
        idx,
        lambda i: F.transform(
            F.slice(arr, i + 1, F.greatest(n - i, F.lit(1))),
            lambda x: F.struct(F.element_at(arr, i).alias("first"), x.alias("second")),
        ),
    )
    empty = F.array().cast("array<struct<first:string,second:string>>")
    return F.when(n >= 2, F.flatten(nested)).otherwise(empty)
