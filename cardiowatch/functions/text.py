"""Cleaning and coercion of text cells, as column expressions.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip() sees it: Java's Unicode \s plus
# the information separators U+001C..U+001F.
_WS = r"[\s\x{1C}-\x{1F}]"
_STRIP_PATTERN = rf"(?U)^{_WS}+|{_WS}+$"

# A decimal or exponent number; digits may be separated by single underscores.
_DIGITS_US = r"[0-9]+(?:_[0-9]+)*"
_NUMBER_US = rf"^[+-]?(?:{_DIGITS_US}(?:\.(?:{_DIGITS_US})?)?|\.{_DIGITS_US})(?:[eE][+-]?{_DIGITS_US})?$"
# The same without underscores.
_DIGITS = r"[0-9]+"
_NUMBER = rf"^[+-]?(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?$"
_NAN = r"^(?i)[+-]?nan$"
_POS_INF = r"^(?i)\+?inf(inity)?$"
_NEG_INF = r"^(?i)-inf(inity)?$"

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def strip_ws(c: Column) -> Column:
    """Remove surrounding Unicode white space (tabs, no-break spaces, ...)."""
    return F.regexp_replace(c, _STRIP_PATTERN, "")


def normalize_text(c: Column) -> Column:
    """Strip surrounding white space; an empty result becomes null; case kept."""
    s = strip_ws(c)
    return F.when(s != "", s)


def parse_float(c: Column, underscores: bool = True) -> Column:
    """Parse cleaned text the way Python's ``float()`` does, as a double.

    Accepts decimal and exponent forms (with digit-separating underscores when
    ``underscores``), ``nan`` and ``inf``/``infinity`` in any case.  Anything else
    is null.  ``c`` must already be stripped.
    """
    number = _NUMBER_US if underscores else _NUMBER
    plain = F.regexp_replace(c, "_", "") if underscores else c
    return (
        F.when(c.rlike(number), plain.try_cast("double"))
        .when(c.rlike(_NAN), F.lit(float("nan")))
        .when(c.rlike(_POS_INF), F.lit(float("inf")))
        .when(c.rlike(_NEG_INF), F.lit(float("-inf")))
    )


def truncate_to_int(d: Column) -> Column:
    """Truncate a double toward zero; NaN, infinities and out-of-range give null."""
    finite = ~F.isnan(d) & (d > F.lit(float("-inf"))) & (d < F.lit(float("inf")))
    t = F.when(d >= 0, F.floor(d)).otherwise(F.ceil(d))
    return F.when(finite & (t >= INT_MIN) & (t <= INT_MAX), t.cast("int"))


def coerce_integer(c: Column) -> Column:
    """Cleaned text to int: parse as a float, truncate toward zero (``int(float(x))``)."""
    return truncate_to_int(parse_float(c))


def coerce_double(c: Column) -> Column:
    """Cleaned text to double with Python ``float()`` rules; NaN and infinities kept."""
    return parse_float(c)


def whole_integer(c: Column) -> Column:
    """Cleaned text to int only when it is a whole number within int range.

    ``54.0`` and ``1e2`` are accepted, ``54.9`` and underscores are not.
    """
    d = F.when(c.rlike(_NUMBER), c.try_cast("double"))
    return F.when((d == F.floor(d)) & (d >= INT_MIN) & (d <= INT_MAX), d.cast("int"))


def finite_or_inf_double(c: Column) -> Column:
    """Cleaned text to double: any decimal or exponent number, or +-inf; else null."""
    return (
        F.when(c.rlike(_NUMBER), c.try_cast("double"))
        .when(c.rlike(_POS_INF), F.lit(float("inf")))
        .when(c.rlike(_NEG_INF), F.lit(float("-inf")))
    )


MISSING_TOKENS = ["NA", "N/A", "n/a", "NaN", "nan", "null", "?", "-"]


def with_coerced(
    df: DataFrame, cells: dict[str, Column], kinds: dict[str, str], typed: bool = False, keep_text: bool = False
) -> DataFrame:
    """Add one cleaned, coerced column per entry of ``cells`` (name -> raw text).

    ``kinds`` maps a name to ``int``, ``double`` or ``text``.  With ``typed``
    the training loader's rules apply (missing-value tokens, whole numbers
    only); otherwise Python ``float()`` rules with truncation.  Each step is its
    own projection, so every intermediate value is computed once per row
    instead of being re-inlined into every expression that uses it.  With
    ``keep_text`` the cleaned text of each cell stays as ``_txt_<name>``.
    """
    names = list(cells)
    out = df.withColumns({f"_raw_{n}": c for n, c in cells.items()})
    out = out.withColumns({f"_str_{n}": strip_ws(F.col(f"_raw_{n}")) for n in names})
    if typed:
        txt = {f"_txt_{n}": F.when((F.col(f"_str_{n}") != "") & ~F.col(f"_str_{n}").isin(MISSING_TOKENS),
                                   F.col(f"_str_{n}")) for n in names}
    else:
        txt = {f"_txt_{n}": F.when(F.col(f"_str_{n}") != "", F.col(f"_str_{n}")) for n in names}
    out = out.withColumns(txt)
    numeric = [n for n in names if kinds[n] in ("int", "double")]
    if typed:
        out = out.withColumns({
            f"_num_{n}": (F.when(F.col(f"_txt_{n}").rlike(_NUMBER), F.col(f"_txt_{n}").try_cast("double"))
                          if kinds[n] == "int" else finite_or_inf_double(F.col(f"_txt_{n}")))
            for n in numeric
        })
        final = {}
        for n in names:
            if kinds[n] == "int":
                d = F.col(f"_num_{n}")
                final[n] = F.when((d == F.floor(d)) & (d >= INT_MIN) & (d <= INT_MAX), d.cast("int"))
            elif kinds[n] == "double":
                final[n] = F.col(f"_num_{n}")
            else:
                final[n] = F.col(f"_txt_{n}")
    else:
        out = out.withColumns({f"_num_{n}": parse_float(F.col(f"_txt_{n}")) for n in numeric})
        final = {
            n: truncate_to_int(F.col(f"_num_{n}")) if kinds[n] == "int"
            else F.col(f"_num_{n}") if kinds[n] == "double" else F.col(f"_txt_{n}")
            for n in names
        }
    out = out.withColumns(final)
    kept = () if keep_text else ("txt",)
    temps = [f"_{p}_{n}" for n in names for p in ("raw", "str") + kept] + [f"_num_{n}" for n in numeric]
    return out.drop(*temps)
