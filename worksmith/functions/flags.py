"""Scalar column expressions used by the enrichment.

Both functions build plain Catalyst expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_flag(*cols: Column | str) -> Column:
    """Three-valued OR of flags: true if any is true, else NULL if any is NULL.

    ``greatest`` would skip NULLs and turn ``false, NULL`` into false; SQL's
    ``OR`` keeps "not evaluated" distinct from "false", which is what a roll-up
    of classifier outputs needs.
    """
    if not cols:
        raise ValueError("any_flag needs at least one column")
    exprs = [F.col(c) if isinstance(c, str) else c for c in cols]
    return functools.reduce(operator.or_, exprs)


def reliable_label(success: Column | str, reliable: Column | str, label: Column | str) -> Column:
    """The lower-cased label when detection both succeeded and was reliable.

    A false or NULL bit gives NULL, as does a NULL label.  The label is not
    trimmed or mapped to a code, so ``' ENGLISH'`` becomes ``' english'``.
    """
    s = F.col(success) if isinstance(success, str) else success
    r = F.col(reliable) if isinstance(reliable, str) else reliable
    lab = F.col(label) if isinstance(label, str) else label
    return F.when(s & r, F.lower(lab))
