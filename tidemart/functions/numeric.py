"""Money scaling, safe ratios, scores and display formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(20,5)"
RATE = "decimal(9,6)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scale_units(c, divisor: int, to: str = MONEY) -> Column:
    """Exact decimal division of an integer amount by 100, 1,000 or 100,000."""
    return (_col(c).cast("decimal(20,0)") / F.lit(divisor)).cast(to)


def to_money(c) -> Column:
    return _col(c).cast(MONEY)


def to_rate(c) -> Column:
    return _col(c).cast(RATE)


def safe_ratio(a, b, on_zero=None, scale: int | None = None, as_double: bool = True) -> Column:
    """a / b, giving ``on_zero`` (NULL by default) when b is 0 or NULL."""
    num, den = _col(a), _col(b)
    if as_double:
        num, den = num.cast("double"), den.cast("double")
    r = F.when(den == 0, None).otherwise(F.try_divide(num, den))
    if on_zero is not None:
        r = F.coalesce(r, F.lit(on_zero))
    if scale is not None:
        r = F.round(r, scale)
    return r


def later_of(a, b) -> Column:
    """``a`` if a >= b else ``b``: NULL on either side gives ``b``, unlike greatest."""
    return F.when(_col(a) >= _col(b), _col(a)).otherwise(_col(b))


def roi_score(c) -> Column:
    """Score of return on ad spend: <6 0, <8 0.8, <10 1, <11 1.1, else 1.2."""
    x = _col(c)
    return (F.when(x.isNull(), None).when(x < 6, 0.0).when(x < 8, 0.8).when(x < 10, 1.0)
            .when(x < 11, 1.1).otherwise(1.2))


def share_score(c) -> Column:
    """Score of the ad share of sales, rounded to six places.

    <0.2: 1.5; <=0.3: 1 + 50(x-0.3)^2; <=0.6: 1 - (x-0.3)^2/0.09; else 0.
    """
    x = _col(c)
    d2 = F.pow(x - F.lit(0.3), 2)
    s = (F.when(x.isNull(), None).when(x < 0.2, 1.5).when(x <= 0.3, 1 + 50 * d2)
         .when(x <= 0.6, 1 - d2 / 0.09).otherwise(0.0))
    return F.round(s, 6)


def severity_band(c) -> Column:
    """Four alert bands of a rate, split at 0.9, 0.6 and 0.3."""
    x = _col(c)
    return (F.when(x.isNull(), None).when(x >= 0.9, "ok").when(x >= 0.6, "watch")
            .when(x >= 0.3, "warn").otherwise("alert"))


def _half_up(c: Column, places: int) -> Column:
    return F.round(c.cast("decimal(38,10)"), places)


def format_percent(c, places: int = 2, fixed: bool = True) -> Column:
    """Ratio as percent text, rounded half up: 0.125 gives '12.50%'; NULL gives '-'."""
    x = _col(c)
    v = _half_up(x * 100, places)
    if fixed:
        text = v.cast(f"decimal(38,{places})").cast("string")
    else:
        text = F.regexp_replace(F.regexp_replace(v.cast("string"), r"(\.\d*?)0+$", "$1"), r"\.$", "")
    return F.when(x.isNull(), F.lit("-")).otherwise(F.concat(text, F.lit("%")))


def format_amount(c) -> Column:
    """Amount text with one decimal, rounded half up: yuan below 10,000, else units of 10,000.

    9999.9 gives '9999.9元' and 10000 gives '1.0万'; NULL stays NULL.
    """
    x = _col(c).cast("decimal(38,10)")
    small = F.concat(F.round(x, 1).cast("decimal(38,1)").cast("string"), F.lit("元"))
    big = F.concat(F.round(x / 10000, 1).cast("decimal(38,1)").cast("string"), F.lit("万"))
    return F.when(x.isNull(), None).when(x < 10000, small).otherwise(big)
