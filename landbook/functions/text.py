"""Column expressions derived from single rows.

All are built-in Spark expressions, so they stay inside whole-stage code
generation and run on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from landbook.sources.schemas import SHARE

# The ten parts of an address, in the order they are written on one line.
ADDRESS_PARTS = [
    "clase_via_principal", "valor_via_principal", "letra_via_principal",
    "sector_ciudad", "valor_via_generadora", "letra_via_generadora",
    "numero_predio", "sector_predio", "complemento", "nombre_predio",
]


def registry_folio(office: Column | str = "codigo_orip",
                   number: Column | str = "matricula_inmobiliaria") -> Column:
    """Registry folio: office code, '-', registration number.

    Null when either part is null (``concat`` propagates nulls); both parts are
    kept exactly as stored, stray spaces included.
    """
    return F.concat(_col(office), F.lit("-"), _col(number))


def address_line(parts: list[str] | None = None) -> Column:
    """One-line address: the non-null parts joined by single spaces.

    Equivalent to writing every non-null part followed by a space and then
    stripping space characters (only U+0020) at both ends: empty or blank
    parts leave extra inner spaces, tabs survive, all-null gives ''.
    """
    cols = [F.col(p) for p in (parts or ADDRESS_PARTS)]
    return _trim_spaces(F.concat_ws(" ", *cols))


def _trim_spaces(col: Column) -> Column:
    return F.btrim(col, F.lit(" "))


def plain_number(value: Column | str) -> Column:
    """A double as plain decimal text with at most 15 significant digits.

    Trailing zeros and a trailing point are removed: 4700023.377, 1500, 0.25.
    Magnitudes outside [1e-4, 1e15) are rounded to 15 significant digits via
    a decimal so that the text never uses exponent notation.
    """
    v = _col(value)
    mid = F.format_string("%.15g", v)
    # try_cast: beyond decimal(38) range the %g text (with exponent) is kept.
    large = F.coalesce(F.format_string("%.14E", v).try_cast("decimal(38,0)").cast("string"), mid)
    tiny = F.coalesce(F.format_string("%.14E", v).try_cast("decimal(38,37)").cast("string"), mid)
    text = (F.when(v.isNull(), F.lit(None))
            .when(v == 0, F.lit("0"))
            .when((F.abs(v) >= 1e-4) & (F.abs(v) < 1e15), mid)
            .when(F.abs(v) >= 1e15, large)
            .otherwise(tiny))
    return _strip_zeros(text)


def _strip_zeros(text: Column) -> Column:
    # Only fractional zeros go: '1500' stays, '1500.000' -> '1500', '0.250' -> '0.25'.
    stripped = F.regexp_replace(text, r"(\.\d*?)0+$", "$1")
    return F.regexp_replace(stripped, r"\.$", "")


def point_text(point: Column | str) -> Column:
    """'x y', followed by ' z' when z is present; null for a null point."""
    p = _col(point)
    xy = F.concat_ws(" ", plain_number(p["x"]), plain_number(p["y"]))
    with_z = F.when(p["z"].isNotNull(), F.concat(xy, F.lit(" "), plain_number(p["z"]))).otherwise(xy)
    return F.when(p.isNull(), F.lit(None)).otherwise(with_z)


def share_percent(numerator: Column | str = "numerador",
                  denominator: Column | str = "denominador") -> Column:
    """100 * numerator / denominator as decimal(12,2), rounded half up.

    Null when either part is null, the denominator is 0 or the share is too
    large for the type.  The division is
    carried out in decimal with 21 fractional digits before rounding, which is
    exact enough for integer shares that no value is rounded twice.
    """
    num = _col(numerator).cast("decimal(20,0)")
    den = _col(denominator).cast("decimal(20,0)")
    ok = num.isNotNull() & den.isNotNull() & (den != 0)
    safe_den = F.when(ok, den).otherwise(F.lit(1).cast("decimal(20,0)"))
    value = F.round(num * F.lit(100) / safe_den, 2).try_cast(SHARE)
    return F.when(ok, value).otherwise(F.lit(None).cast(SHARE))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
