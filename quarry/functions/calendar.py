"""Calendar features as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .stats import col_


def season(ts) -> Column:
    """1 from 21 March, 2 from 21 June, 3 from 23 September, 0 from 21 December to 20 March."""
    ts = col_(ts)
    md = F.month(ts) * 100 + F.dayofmonth(ts)
    return (F.when((md >= 321) & (md < 621), 1).when((md >= 621) & (md < 923), 2)
            .when((md >= 923) & (md < 1221), 3).otherwise(0))


def month_flags(ts) -> dict[str, Column]:
    """Season-of-year and holiday-month flags (0/1 ints)."""
    m = F.month(col_(ts))
    return {
        "spring": m.isin(3, 4, 5).cast("int"),
        "summer": m.isin(6, 7, 8).cast("int"),
        "autumn": m.isin(9, 10, 11).cast("int"),
        "winter": m.isin(12, 1, 2).cast("int"),
        "school_holiday": m.isin(1, 2, 7, 8).cast("int"),
        "new_year": m.isin(1, 2).cast("int"),
    }


def daypart(ts) -> Column:
    """'morning' 8-11, 'noon' 12-15, 'afternoon' 16-19, otherwise 'evening'."""
    h = F.hour(col_(ts))
    return (F.when(h.between(8, 11), "morning").when(h.between(12, 15), "noon")
            .when(h.between(16, 19), "afternoon").otherwise("evening"))


def calendar_columns(ts, level: int = 3) -> dict[str, Column]:
    """Level 1: year, month. Level 2 adds day and day of year. Level 3 adds hour. Quarter, weekday
    (Monday = 0) and ISO week are always included."""
    ts = col_(ts)
    out = {"year": F.year(ts), "month": F.month(ts)}
    if level >= 2:
        out.update({"day": F.dayofmonth(ts), "doy": F.dayofyear(ts)})
    if level >= 3:
        out["hour"] = F.hour(ts)
    out.update({"quarter": F.quarter(ts), "weekday": F.weekday(ts), "iso_week": F.weekofyear(ts)})
    return out


def is_off_day(date_col, listed_is_off) -> Column:
    """Non-working flag: the calendar override when listed, else Saturday and Sunday."""
    return F.coalesce(col_(listed_is_off), (F.weekday(col_(date_col)) >= 5).cast("int"))
