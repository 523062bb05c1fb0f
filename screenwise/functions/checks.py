"""What happens to rows that fail a check: they are left out, or they stop the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def accept_rows(reason: Column, strict: bool, **names: Column) -> Column:
    """A filter that holds for rows without a ``reason``.

    With ``strict``, it raises an error for the first other row that a task meets.
    The message holds the reason and the given columns under their names.  The
    check is part of the scan that produces the result, so it costs no pass of its
    own, and rows that no task reads are not checked.
    """
    if not strict:
        return reason.isNull()
    shown = [F.concat(F.lit(f", {name} "), F.coalesce(column.cast("string"), F.lit("null"))) for name, column in names.items()]
    message = F.concat(F.lit("row fails the check of "), reason, *shown)
    return F.when(reason.isNull(), F.lit(True)).otherwise(F.raise_error(message).cast("boolean"))
