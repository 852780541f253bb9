"""Amount handling: European text -> exact decimal -> cents, and back to euro text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kassa.schemas import AMOUNT


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_amount(text: Column | str, thousands: str = ".", decimal: str = ",") -> Column:
    """Rewrite an amount written with a decimal comma into dot-decimal text.

    Every thousands separator is deleted and every decimal separator becomes a
    dot, in one ``translate``: ``-1.234,56`` -> ``-1234.56``. An amount written
    with a decimal *point* (``-12.50``) loses it and reads ``-1250``; that is the
    rule, applied without guessing. NULL stays NULL and ``''`` stays ``''``.
    """
    if len(thousands) != 1 or len(decimal) != 1 or thousands == decimal:
        raise ValueError("separators must be two different single characters")
    if decimal == ".":
        return F.translate(_col(text), thousands, "")
    return F.translate(_col(text), decimal + thousands, ".")


def parse_amount(normalized: Column | str, precision: int = AMOUNT.precision, scale: int = AMOUNT.scale) -> Column:
    """Exact decimal from dot-decimal text.

    NULL or empty text gives NULL; any other text that is not a number fails the
    job with the offending value in the message, whatever the session's ANSI
    setting.
    """
    text = _col(normalized)
    typed = text.try_cast(f"decimal({precision},{scale})")
    return (
        F.when(text.isNull() | (text == ""), F.lit(None).cast(f"decimal({precision},{scale})"))
        .when(typed.isNull(), F.raise_error(F.concat(F.lit("malformed amount: '"), text, F.lit("'"))))
        .otherwise(typed)
    )


def amount_cents(amount: Column | str) -> Column:
    """Whole cents as a 64-bit integer, rounding half away from zero.

    ``-1.005`` gives -101 and 21,474,836.48 gives 2147483648 (a 32-bit integer
    would overflow there).
    """
    return F.round(_col(amount) * F.lit(100), 0).cast("long")


def euro_text(value: Column | str) -> Column:
    """Euro text such as ``1.234,56 €``: two decimals rounded half to even,
    ``.`` between thousands and ``,`` before the decimals."""
    us_style = F.format_number(_col(value), 2)
    return F.concat(F.translate(us_style, ",.", ".,"), F.lit(" €"))


def percent_label(share: Column | str) -> Column:
    """Share rounded up to a whole percent with a ``%`` sign: 7.000000000000001 -> ``8%``."""
    return F.concat(F.ceil(_col(share)).cast("string"), F.lit("%"))
