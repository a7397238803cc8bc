"""Number text: order ids and locale-formatted prices."""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number written plainly: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent; nothing else.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]{1,3})?\z"


def normalize_order_id(col: Column | str) -> Column:
    """Order id text rounded half away from zero to plain integer digits.

    ``910.0`` and ``910`` both give ``910``; text that is not a decimal
    number, or has an exponent of more than three digits, gives NULL.  The
    digits stay text, so ids of any length are exact, and the first fraction
    digit alone decides the rounding.
    """
    c = F.col(col) if isinstance(col, str) else col
    whole, fraction, exponent = (F.regexp_extract(c, r"^[+-]?([0-9]*)\.?([0-9]*)(?:[eE]\+?(-?[0-9]+))?\z", i)
                                 for i in (1, 2, 3))
    digits = F.concat(F.repeat(F.lit("0"), F.lit(1000)), whole, fraction)
    point = 1000 + F.length(whole) + F.coalesce(exponent.try_cast("int"), F.lit(0))
    kept = F.concat(F.lit("0"), F.rpad(F.substring(digits, F.lit(1), point), point, F.lit("0")))
    # adding one turns the nines at the end to zeros and raises the digit before them
    raised = F.concat(F.regexp_extract(kept, r"^(.*)[0-8]9*\z", 1),
                      F.translate(F.regexp_extract(kept, r"([0-8])9*\z", 1), "012345678", "123456789"),
                      F.translate(F.regexp_extract(kept, r"(9*)\z", 1), "9", "0"))
    rounded = F.when(F.substring(digits, point + 1, F.lit(1)) >= "5", raised).otherwise(kept)
    plain = F.regexp_replace(rounded, r"^0+(?=[0-9])", "")
    sign = F.when(c.startswith("-") & (plain != "0"), "-").otherwise("")
    usual = F.regexp_replace(F.substring_index(c, ".", 1), r"^0+(?=[0-9])", "")
    return F.when(c.rlike(r"^[0-9]+(\.0*)?\z"), usual).when(c.rlike(DECIMAL_TEXT), F.concat(sign, plain))


# Price text: the noise characters and the Arabic decimal separator.
PRICE_NOISE = "\\\"'"
ARABIC_DECIMAL = "٫"
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"


def price_format(col: Column | str) -> Column:
    """Which of the five ordered parsing rules applies to a price text."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.when(c.rlike(r"(?s)\..*,"), 1)
            .when(c.rlike(r"(?s),.*\."), 2)
            .when(c.contains(ARABIC_DECIMAL) & ~c.contains("."), 3)
            .when(c.contains(",") | c.contains("."), 4)
            .when(c.isNotNull(), 5))


def _drop(c: Column, chars: str) -> Column:
    return F.translate(c, chars, "")


def price_text_cleaned(col: Column | str) -> Column:
    """The price text rewritten by its rule into plain decimal text."""
    c = F.col(col) if isinstance(col, str) else col
    rule = price_format(c)
    r1 = F.translate(_drop(c, PRICE_NOISE + "."), ",", ".")
    r2 = _drop(c, PRICE_NOISE + ",")
    r3 = F.translate(_drop(c, "\\\""), ARABIC_DECIMAL, ".")
    r4 = _drop(c, "'")
    # a separator before exactly one or two final digits is the decimal point
    r4 = F.regexp_replace(r4, r"[.,]([0-9]{1,2})\z", ".$1")
    # a separator before exactly three digits and then a separator or the end
    # groups thousands and goes
    r4 = F.regexp_replace(r4, r"[.,](?=[0-9]{3}(?:[.,]|\z))", "")
    r5 = _drop(c, PRICE_NOISE)
    return (F.when(rule == 1, r1).when(rule == 2, r2).when(rule == 3, r3)
            .when(rule == 4, r4).when(rule == 5, r5))


def parse_price(col: Column | str) -> Column:
    """Locale-formatted price text as decimal(18,6); unreadable gives NULL."""
    t = price_text_cleaned(col)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("decimal(18,6)"))
