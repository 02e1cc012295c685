"""Column decoders for coded profile data.

Every decoder returns a ``Column`` built from native Spark expressions, so a
whole profile decodes inside one projection with no Python in the hot path.
Rules are passed in as data (see :mod:`kinsight.functions.codebook`).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def decode_code(col: str | Column, mapping: Mapping[str, object]) -> Column:
    """Code to value through a literal map; unknown codes and NULL give NULL."""
    pairs = list(chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))
    return F.try_element_at(F.create_map(*pairs), _c(col))


def keep_known(col: str | Column, codes: Iterable[str]) -> Column:
    """The value itself when it is one of ``codes``, else NULL."""
    c = _c(col)
    return F.when(c.isin(list(codes)), c)


def first_present(cols: Sequence[str | Column]) -> Column:
    """First non-NULL of several person slots (a blank slot does not fall through)."""
    return F.coalesce(*[_c(c) for c in cols])


def first_flag(rules: Sequence[tuple[str, object]], yes: str) -> Column:
    """Value of the first rule whose flag column equals ``yes``; NULL if none."""
    expr = None
    for col, value in rules:
        cond = _c(col) == F.lit(yes)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr


def exclusive_flag(
    first: tuple[str, object], second: tuple[str, object], fallback: Column, yes: str = "Y"
) -> Column:
    """A flag counts only when its rival is not set; otherwise ``fallback``."""
    (a, va), (b, vb) = first, second
    a_set = F.coalesce(_c(a) == F.lit(yes), F.lit(False))
    b_set = F.coalesce(_c(b) == F.lit(yes), F.lit(False))
    return F.when(a_set & ~b_set, F.lit(va)).when(b_set & ~a_set, F.lit(vb)).otherwise(fallback)


def flags_to_list(rules: Sequence[tuple[str, str, str]], sep: str = ",") -> Column:
    """Labels of every set flag, in rule order, joined by ``sep``.

    Each rule is ``(column, label, yes_token)`` so one list may mix yes
    tokens. No set flag (or a NULL profile) gives ``''``, never NULL.
    """
    parts = [F.when(_c(col) == F.lit(yes), F.lit(label)) for col, label, yes in rules]
    return F.concat_ws(sep, *parts)


def pairs_to_list(pairs: Sequence[tuple[str, str]], sep: str = ",") -> Column:
    """``label:value`` for each column holding a value other than NULL or ''."""
    parts = [
        F.when(_c(col).isNotNull() & (_c(col) != F.lit("")), F.concat(F.lit(f"{label}:"), _c(col)))
        for col, label in pairs
    ]
    return F.concat_ws(sep, *parts)


def any_flag(cols: Sequence[str | Column], yes: str) -> Column:
    """1 when any flag equals ``yes``, else 0; never NULL."""
    cond = reduce(lambda a, b: a | b, [_c(c) == F.lit(yes) for c in cols])
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def fill_unknown(col: str | Column, default: str, blank: bool = False) -> Column:
    """``default`` for NULL (and, with ``blank``, for '')."""
    c = _c(col)
    if blank:
        c = F.nullif(c, F.lit(""))
    return F.coalesce(c, F.lit(default))


def typed_null(type_name: str) -> Column:
    """A NULL of a given SQL type, used to keep an output schema stable."""
    return F.lit(None).cast(type_name)


def normalize_name(col: str | Column) -> Column:
    """Slug form of a segment display name.

    Steps, in this order: lower-case; each space becomes '-'; '&' becomes
    'and'; whitespace around '/' is removed; whitespace around '-' is
    removed. Spaces are replaced first, so 'A - B' gives 'a---b'.
    """
    c = F.lower(_c(col))
    c = F.regexp_replace(c, " ", "-")
    c = F.regexp_replace(c, "&", "and")
    c = F.regexp_replace(c, r"\s*/\s*", "/")
    c = F.regexp_replace(c, r"\s*-\s*", "-")
    return c
