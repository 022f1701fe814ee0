"""Number conversions and the human-readable formats used in reports.

Text formats use the pattern form of `format_number`, which rounds the exact
binary value half to even, like Python's format specifiers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trafficlens.catalog import BYTE_UNITS, DURATION_UNITS_PL

# Whole numbers as text, optionally signed and with a zero fraction ("12.0").
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.0+)?\z"


def loose_bigint(text: Column) -> Column:
    """Text to BIGINT when it is a whole number, else NULL (`abc`, `1e3`, `12.5`)."""
    digits = F.regexp_extract(text, r"^([+-]?[0-9]+)", 1)
    return F.when(text.rlike(WHOLE_NUMBER_PATTERN), digits.try_cast("bigint"))


def ms_to_seconds(ms: Column) -> Column:
    """Milliseconds to seconds as a double."""
    return ms / F.lit(1000.0)


def duration_hours(ms: Column) -> Column:
    """Milliseconds to hours, rounded half away from zero to 2 places.

    Computed on integers (hundredths of an hour are 36,000 ms), so the result
    does not depend on binary rounding: 18,000 ms gives 0.01.
    """
    hundredths = F.signum(ms).cast("bigint") * F.floor((F.abs(ms) + F.lit(18000)) / F.lit(36000))
    return hundredths / F.lit(100.0)


def format_decimal(x: Column, decimals: int) -> Column:
    """A number as text with a fixed count of decimals and no grouping."""
    pattern = "0" if decimals == 0 else "0." + "0" * decimals
    return F.call_function("format_number", x.cast("double"), F.lit(pattern))


def format_signed_percent(x: Column) -> Column:
    """A signed percentage with one decimal, such as `+15.0%` or `-0.0%`."""
    return F.concat(F.call_function("format_number", x.cast("double"), F.lit("+0.0;-0.0")), F.lit("%"))


def format_duration(ms: Column, units: dict[str, str] = DURATION_UNITS_PL) -> Column:
    """Milliseconds as readable text: days and hours, hours and minutes, minutes or seconds."""
    s = ms.cast("double") / F.lit(1000.0)
    m = s / F.lit(60.0)
    h = s / F.lit(3600.0)
    d = h / F.lit(24.0)
    return (
        F.when(ms.isNull() | (ms <= 0), F.lit(f"0 {units['seconds']}"))
        .when(
            d >= 1,
            F.concat(format_decimal(d, 1), F.lit(f" {units['days']} ("), format_decimal(h, 1), F.lit(f" {units['hours']})")),
        )
        .when(
            h >= 1,
            F.concat(format_decimal(h, 1), F.lit(f" {units['hours']} ("), format_decimal(m, 0), F.lit(f" {units['minutes']})")),
        )
        .when(m >= 1, F.concat(format_decimal(m, 1), F.lit(f" {units['minutes']}")))
        .otherwise(F.concat(format_decimal(s, 0), F.lit(f" {units['seconds']}")))
    )


def format_bytes(n: Column) -> Column:
    """Bytes in binary units from B to TB with one decimal; NULL or <= 0 is `0 B`."""
    x = n.cast("double")
    expr = F.when(n.isNull() | (n <= 0), F.lit("0 B"))
    for power in range(len(BYTE_UNITS) - 1, 0, -1):
        expr = expr.when(
            x >= F.lit(float(1024**power)),
            F.concat(format_decimal(x / F.lit(float(1024**power)), 1), F.lit(" " + BYTE_UNITS[power])),
        )
    return expr.otherwise(F.concat(format_decimal(x, 1), F.lit(" " + BYTE_UNITS[0])))


def format_count(x: Column) -> Column:
    """A number with no decimals and a space between thousands; NULL prints `None`."""
    return F.coalesce(F.replace(F.format_number(x, 0), F.lit(","), F.lit(" ")), F.lit("None"))


def _let(value: Column, body) -> Column:
    """Evaluate `body` with `value` bound once: `body` reads a lambda variable, not a copy of `value`."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _digits_and_exponent(text: Column) -> Column:
    """Struct (d, e): significant digits (no sign, no trailing zeros) and decimal exponent of a number's text.

    Accepts the JVM's forms: positional (`681458.651`, `0.00123`) and exponent
    (`1.23456789E7`, `6.995945956269514e+16`).
    """

    def split(t: Column) -> Column:
        mantissa = F.substring_index(t, "e", 1)
        exp_part = F.when(t.contains("e"), F.substring_index(t, "e", -1).cast("int")).otherwise(F.lit(0))
        int_part = F.substring_index(mantissa, ".", 1)
        frac_part = F.when(mantissa.contains("."), F.substring_index(mantissa, ".", -1)).otherwise(F.lit(""))
        return F.struct(F.concat(int_part, frac_part).alias("all"), (exp_part + F.length(int_part) - F.lit(1)).alias("e0"))

    def trim(p: Column) -> Column:
        all_digits = p.getField("all")
        significant = F.regexp_replace(all_digits, "^0+", "")
        lead = F.length(all_digits) - F.length(significant)
        return F.struct(F.regexp_replace(significant, "0+$", "").alias("d"), (p.getField("e0") - lead).alias("e"))

    return _let(_let(F.regexp_replace(F.lower(text), "^-", ""), split), trim)


def _python_layout(c: Column) -> Column:
    """Python's layout of digits `d` and exponent `e`: positional from 1e-4 to below 1e16."""
    digits, exp = c.getField("d"), c.getField("e")
    n = F.length(digits)
    point = exp + F.lit(1)
    positional = (
        F.when(exp < 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - F.lit(1)), digits))
        .when(n <= point, F.concat(digits, F.repeat(F.lit("0"), point - n), F.lit(".0")))
        .otherwise(F.concat(F.substr(digits, F.lit(1), point), F.lit("."), F.substr(digits, point + F.lit(1))))
    )
    sci_mantissa = F.when(n > 1, F.concat(F.substr(digits, F.lit(1), F.lit(1)), F.lit("."), F.substr(digits, F.lit(2)))).otherwise(digits)
    magnitude = F.abs(exp).cast("string")
    sci_exp = F.concat(
        F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")), F.when(F.abs(exp) < 10, F.concat(F.lit("0"), magnitude)).otherwise(magnitude)
    )
    return F.when((exp >= -4) & (exp < 16), positional).otherwise(F.concat(sci_mantissa, F.lit("e"), sci_exp))


def _significant_digits(text: Column) -> Column:
    """How many significant digits a number's text holds (leading and trailing zeros not counted)."""
    mantissa = F.substring_index(F.lower(text), "e", 1)
    return F.length(F.regexp_replace(F.regexp_replace(mantissa, "[^0-9]", ""), "^0+|0+$", ""))


def python_float_text(x: Column) -> Column:
    """A double as Python prints it: shortest round-trip digits, positional from 1e-4 to below 1e16.

    The JVM prints exponent form outside [1e-3, 1e7) (`1.23456789E7`) and,
    before Java 19, sometimes more digits than needed. The shortest of the JVM
    text and the correctly rounded 15- to 17-digit forms that read back as the
    same double is laid out as Python does (`12345678.9`, `1.5e+16`, `2e-05`).
    This matches Python for magnitudes below 1e16, the range of times and sizes
    in reports; above it, where several 17-digit texts read back as the same
    double, the last digit may differ.
    """

    def render(d: Column) -> Column:
        jvm = d.cast("string")
        texts = [jvm]
        for p in (17, 16, 15):
            text = F.format_string(f"%.{p - 1}e", d)
            texts.append(F.when(text.try_cast("double") == d, text))
        counts = [_significant_digits(t) for t in texts]
        fewest = F.least(*counts)
        best = F.coalesce(*[F.when(c == fewest, t) for t, c in zip(texts, counts)])
        laid_out = _let(_let(best, _digits_and_exponent), _python_layout)
        signed = F.concat(F.when(jvm.startswith("-"), F.lit("-")).otherwise(F.lit("")), laid_out)
        return F.when(d.isNull(), F.lit(None).cast("string")).when(d == 0, jvm).otherwise(signed)

    return _let(x.cast("double"), render)
