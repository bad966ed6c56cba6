"""Column builders for ordered bands, NULL-safe flags and value recodes.

All of them return plain Spark column expressions, so they stay inside
whole-stage code generation and cost nothing beyond a projection.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_OPS = {"<": operator.lt, "<=": operator.le, ">": operator.gt, ">=": operator.ge}


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def compare(c: str | Column, op: str, bound) -> Column:
    """`c op bound`; NULL when `c` is NULL, false when it is NaN, which Spark would rank above every number."""
    return _OPS[op](as_col(c), F.lit(bound)) & ~F.isnan(as_col(c))


def classify(
    c: str | Column,
    bands: Iterable[tuple[str, float, str]],
    top: str,
    null_label: str | None = None,
) -> Column:
    """Label `c` with the first band whose bound it satisfies, else `top`.

    With `null_label`, NULL input gets that label first; otherwise NULL fails
    every comparison and falls through to `top`.
    """
    c = as_col(c)
    expr = F.when(c.isNull(), F.lit(null_label)) if null_label is not None else None
    for op, bound, label in bands:
        cond = compare(c, op, bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(top))


def flag(cond: Column) -> Column:
    """A boolean that is false, never NULL, where `cond` is NULL."""
    return F.coalesce(cond, F.lit(False))


def count_true(conds: Iterable[Column]) -> Column:
    """How many of `conds` hold, NULL counting as false, as a bigint."""
    terms = [F.when(c, F.lit(1)).otherwise(F.lit(0)) for c in conds]
    return reduce(operator.add, terms).cast("bigint")


def literal_map(mapping: Mapping[str, str]) -> Column:
    """A constant map column; lookups of absent keys give NULL."""
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


def lookup(c: str | Column, mapping: Mapping[str, str], default: str | Column | None = None) -> Column:
    """Map `c` through a constant dictionary; unmatched values get `default`."""
    found = literal_map(mapping)[as_col(c)]
    if default is None:
        return found
    return F.coalesce(found, default if isinstance(default, Column) else F.lit(default))


def recode(c: str | Column, mapping: Mapping[str, str]) -> Column:
    """Replace known codes by their labels and leave every other value unchanged."""
    return lookup(c, mapping, as_col(c))


def all_not_null(cols: Iterable[str]) -> Column:
    """Conjunction of IS NOT NULL tests (NaN counts as present)."""
    return reduce(operator.and_, [F.col(c).isNotNull() for c in cols])


def null_columns(cols: Iterable[str]) -> Column:
    """Array of the names in `cols` whose value is NULL, in the given order."""
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
    return F.filter(names, lambda x: x.isNotNull())


def null_safe_differs(a: Column, b: Column) -> Column:
    """True when the values differ, NULL being equal to NULL."""
    return ~a.eqNullSafe(b)
