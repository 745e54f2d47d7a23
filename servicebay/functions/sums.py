"""Sums of money that do not depend on the order in which rows are added."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT = "decimal(28,10)"


def exact_total(amount: Column | str) -> Column:
    """Aggregate: the sum of a double column as a double; null when it has no value.

    Amounts that a decimal with ten places holds exactly are added as decimals, which gives the same
    total however the rows are partitioned.  The few others (1e18 and more, or finer than ten places)
    are added as doubles, so no amount is dropped or rounded.
    """
    amount = F.col(amount) if isinstance(amount, str) else amount
    exact = amount.try_cast(_EXACT)
    fits = F.coalesce(exact.cast("double") == amount, F.lit(False))
    whole, rest = F.sum(F.when(fits, exact)).cast("double"), F.sum(F.when(~fits, amount))
    return F.coalesce(whole + rest, whole, rest)
