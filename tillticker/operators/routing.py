"""Routing rows to named outputs: department branches and currency routes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillticker.functions.text import dept_is

# Branch names, tested in this order; the first match wins.
DEPARTMENT_BRANCHES = ("coffee", "electronics")
# Sales in this currency are routed abroad and re-priced.
FOREIGN_CURRENCY = "DOLLAR"
# What a foreign sale becomes: its currency and its flat total.
FOREIGN_AS_CURRENCY = "EURO"
FOREIGN_FLAT_TOTAL = 10.0


def department_branch(department="department") -> Column:
    """'coffee' or 'electronics' by department ignoring case, else null."""
    branch = F.lit(None).cast("string")
    for name in reversed(DEPARTMENT_BRANCHES):
        branch = F.when(dept_is(department, name), F.lit(name)).otherwise(branch)
    return branch


def currency_route(currency="currency", total="totalSale") -> list[Column]:
    """Route, currency and total of a beer sale.  Every expression tests the
    original currency: exactly 'DOLLAR' goes 'international' as EURO with
    a flat total; everything else, null included, stays 'domestic'."""
    foreign = F.coalesce(F.col(currency) == F.lit(FOREIGN_CURRENCY), F.lit(False))
    return [
        F.when(foreign, F.lit("international")).otherwise(F.lit("domestic")).alias("route"),
        F.when(foreign, F.lit(FOREIGN_AS_CURRENCY)).otherwise(F.col(currency)).alias("currency"),
        F.when(foreign, F.lit(FOREIGN_FLAT_TOTAL)).otherwise(F.col(total)).alias("totalSale"),
    ]
