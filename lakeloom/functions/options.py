"""Option quote features as Column expressions (calendar, price ratios, flags)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

QUOTE_DATE_FORMAT = "MM/dd/yyyy"


def quote_date(text: Column) -> Column:
    """``MM/dd/yyyy`` text as a date; NULL when it does not parse."""
    return F.try_to_date(text, QUOTE_DATE_FORMAT)


def mid_price(bid: Column, ask: Column) -> Column:
    return (bid.cast("double") + ask.cast("double")) / 2


def moneyness(strike: Column, base_price: Column) -> Column:
    """``strike / base_price``; NULL when the price is 0 or NULL."""
    return F.try_divide(strike.cast("double"), base_price.cast("double"))


def call_flag(option_type: Column) -> Column:
    """1 for ``call``, 0 for any other non-null type, NULL for NULL."""
    return (option_type == F.lit("call")).cast("int")


def out_of_money(option_type: Column, base_price: Column, strike: Column) -> Column:
    """1 for a call below its strike or a put above it, 0 for other calls and puts.

    Other types and NULL prices give NULL.
    """
    return (
        F.when(option_type == "call", (base_price < strike).cast("int"))
        .when(option_type == "put", (base_price > strike).cast("int"))
    )


def row_features(date_text: Column, expiration_text: Column) -> dict[str, Column]:
    """Calendar features from the quote and expiry dates."""
    d = quote_date(date_text)
    e = quote_date(expiration_text)
    days = F.datediff(e, d)
    return {
        "date": d,
        "expiration_date": e,
        "day": F.dayofmonth(d),
        "month": F.month(d),
        "year": F.year(d),
        "days_diff": days,
        "weeks_diff": days / 7,
    }
