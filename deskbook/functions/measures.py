"""Column expressions for execution quality, P&L and allocation.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
``p`` is the trade price, ``o`` the day's open and ``c`` its close. Sides other
than exactly ``BUY`` or ``SELL`` get NULL percentages and NULL labels.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskbook.schemas import PCT

BUY = "BUY"
SELL = "SELL"

# Labels of the execution grades, as the marts and reports spell them.
BETTER_THAN_OPEN = "Better than open"
WORSE_THAN_OPEN = "Worse than open"
EQUAL_TO_OPEN = "Equal to open"
BETTER_THAN_CLOSE = "Better than close"
WORSE_THAN_CLOSE = "Worse than close"
EQUAL_TO_CLOSE = "Equal to close"
BEST_PRICE = "Best price of day"
WORST_PRICE = "Worst price of day"
MIDDLE_PRICE = "Middle price of day"

# Regions derived from a ticker's spelling, and allocation statuses.
REGION_SLASHED = "Europe"
REGION_PLAIN = "North America"
OVERWEIGHT = "Overweight"
UNDERWEIGHT = "Underweight"
ON_TARGET = "On Target"


def pct(numerator: Column, divisor: Column) -> Column:
    """``100 * numerator / divisor`` rounded half away from zero to 2 places.

    Decimal division keeps 17 places for 4-place prices, far more than a
    2-place rounding needs, so the result equals rounding the exact quotient.
    A zero divisor raises (ANSI mode), as an unguarded percentage should.
    """
    return F.round(numerator / divisor * F.lit(100), 2).cast(PCT)


def _side(side: Column, buy: Column, sell: Column) -> Column:
    return F.when(side == BUY, buy).when(side == SELL, sell)


def vs_open_pct(side: Column, p: Column, o: Column) -> Column:
    """Gap to the open, positive when favourable: BUY (o-p)/o, SELL (p-o)/o."""
    return _side(side, pct(o - p, o), pct(p - o, o))


def vs_close_pct(side: Column, p: Column, c: Column) -> Column:
    """Gap to the close, positive when favourable: BUY (c-p)/c, SELL (p-c)/c."""
    return _side(side, pct(c - p, c), pct(p - c, c))


def market_move_pct(o: Column, c: Column) -> Column:
    """The day's move (c-o)/o, whatever the side."""
    return pct(c - o, o)


def relative_pct(side: Column, p: Column, o: Column, c: Column) -> Column:
    """BUY (c-p)/p; a SELL's relative performance equals its gap to the open."""
    return _side(side, pct(c - p, p), pct(p - o, o))


def _better(side: Column, p: Column, ref: Column) -> Column:
    return ((side == BUY) & (p < ref)) | ((side == SELL) & (p > ref))


def _worse(side: Column, p: Column, ref: Column) -> Column:
    return ((side == BUY) & (p > ref)) | ((side == SELL) & (p < ref))


def _label(side: Column, better: Column, worse: Column, names: tuple[str, str, str]) -> Column:
    """One of three labels; NULL for a side that is neither bought nor sold."""
    return F.when(side.isin(BUY, SELL), F.when(better, names[0]).when(worse, names[1]).otherwise(names[2]))


def vs_open_label(side: Column, p: Column, o: Column) -> Column:
    """Better / worse than open; ties and NULL prices are 'Equal to open'."""
    return _label(side, _better(side, p, o), _worse(side, p, o), (BETTER_THAN_OPEN, WORSE_THAN_OPEN, EQUAL_TO_OPEN))


def vs_close_label(side: Column, p: Column, c: Column) -> Column:
    """Better / worse than close; ties and NULL prices are 'Equal to close'."""
    return _label(side, _better(side, p, c), _worse(side, p, c), (BETTER_THAN_CLOSE, WORSE_THAN_CLOSE, EQUAL_TO_CLOSE))


def price_grade(side: Column, p: Column, o: Column, c: Column) -> Column:
    """Best if strictly better than open and close, worst if strictly worse than both, else middle.

    High, low and volume play no part.
    """
    return _label(side, _better(side, p, o) & _better(side, p, c), _worse(side, p, o) & _worse(side, p, c),
                  (BEST_PRICE, WORST_PRICE, MIDDLE_PRICE))


def region_of(ticker: Column) -> Column:
    """'Europe' when the ticker contains '/', else 'North America' (by spelling alone)."""
    return F.when(ticker.contains("/"), REGION_SLASHED).otherwise(REGION_PLAIN)


def allocation_share(value: Column, total: Column) -> Column:
    """Share of the day's total as a double; NULL when the total is 0 or NULL."""
    return F.try_divide(value.cast("double"), total.cast("double"))


def allocation_status(value: Column, total: Column, target: Column) -> Column:
    """'Overweight' if value/total exceeds target, 'Underweight' if below, else 'On Target'.

    The comparison is exact: ``value`` against ``target * total`` in decimals
    wide enough to hold the product, reversed when the total is negative. A
    zero or NULL total (a NULL share) is 'On Target'.
    """
    v = value.cast("decimal(28,8)")
    t = total.cast("decimal(28,8)")
    scaled = target.cast("decimal(5,4)") * t
    above = F.when(t > 0, v > scaled).when(t < 0, v < scaled)
    below = F.when(t > 0, v < scaled).when(t < 0, v > scaled)
    return (F.when(above, OVERWEIGHT)
            .when(below, UNDERWEIGHT)
            .otherwise(ON_TARGET))


def driver_share(n: Column, total: Column) -> Column:
    """``n * 100 / total`` rounded half away from zero to 2 places; NULL for a zero total."""
    return F.round(F.try_divide(n.cast("decimal(20,0)") * F.lit(100), total.cast("decimal(20,0)")),
                   2).cast("decimal(5,2)")
