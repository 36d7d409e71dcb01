"""Display text for chart values: number, percent, bytes, duration and currency.

Chart values carry a number format with a few options. ``format_value`` adds a
text column computed with native expressions:

* ``factor`` multiplies the value first;
* ``mantissa`` is the number of decimals (rounded half away from zero before
  formatting, because ``format_number`` alone rounds half to even);
* ``thousand_separated`` inserts ',' every three digits;
* ``average`` abbreviates with k / m / b / t;
* ``percent`` multiplies by 100 and appends '%';
* ``byte`` scales by 1024 (or 1000 with ``decimal_bytes``) and appends B, KB, MB, ...;
* ``time`` reads the value as seconds and shows ms, s, min or h;
* ``currency`` prefixes ``currency_symbol``;
* ``unit`` appends a unit text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OUTPUTS = ("number", "percent", "byte", "time", "currency")


def _num_text(v: Column, mantissa: int, thousand_separated: bool) -> Column:
    r = F.round(v, mantissa)
    if thousand_separated:
        return F.format_number(r, mantissa)
    return F.format_string(f"%.{mantissa}f", r)


def _scaled(v: Column, base: float, units: list[str], mantissa: int, sep: bool) -> Column:
    """Use the largest unit whose power of ``base`` does not exceed |v|."""
    a = F.abs(v)
    out = F.concat(_num_text(v, mantissa, sep), F.lit(units[0]))
    for i in range(1, len(units)):
        scale = base ** i
        out = F.when(a >= F.lit(scale), F.concat(_num_text(v / F.lit(scale), mantissa, sep), F.lit(units[i]))) \
            .otherwise(out)
    return out


def format_value(value, output: str = "number", mantissa: int = 2, thousand_separated: bool = False,
                 factor: float | None = None, average: bool = False, decimal_bytes: bool = False,
                 currency_symbol: str = "$", unit: str | None = None) -> Column:
    """Display text for a numeric column; NULL stays NULL."""
    if output not in OUTPUTS:
        raise ValueError(f"output must be one of {OUTPUTS}")
    v = F.col(value) if isinstance(value, str) else value
    v = v.cast("double")
    if factor is not None:
        v = v * F.lit(float(factor))
    if output == "percent":
        text = F.concat(_num_text(v * F.lit(100.0), mantissa, thousand_separated), F.lit("%"))
    elif output == "byte":
        base = 1000.0 if decimal_bytes else 1024.0
        text = _scaled(v, base, ["B", "KB", "MB", "GB", "TB", "PB"], mantissa, thousand_separated)
    elif output == "time":
        a = F.abs(v)
        text = (F.when(a < 1, F.concat(_num_text(v * 1000.0, mantissa, thousand_separated), F.lit("ms")))
                .when(a < 60, F.concat(_num_text(v, mantissa, thousand_separated), F.lit("s")))
                .when(a < 3600, F.concat(_num_text(v / 60.0, mantissa, thousand_separated), F.lit("min")))
                .otherwise(F.concat(_num_text(v / 3600.0, mantissa, thousand_separated), F.lit("h"))))
    elif average:
        text = _scaled(v, 1000.0, ["", "k", "m", "b", "t"], mantissa, thousand_separated)
    else:
        text = _num_text(v, mantissa, thousand_separated)
    if output == "currency":
        text = F.concat(F.lit(currency_symbol), text)
    if unit:
        text = F.concat(text, F.lit(f" {unit}"))
    return F.when(v.isNotNull(), text)
