"""Column expressions used across jobs.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Result hashes written by a model that must not log raw data carry this value.
REDACTED = "REDACTED"

# Price tiers are bands of this width over l_extendedprice.
TIER_WIDTH = 20000


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_money(c: str | Column, scale: int = 2) -> Column:
    """Round half away from zero to ``scale`` decimals and return a decimal(38, scale).

    The double is first taken at its shortest decimal representation
    (decimal(38,18)), so 1.005 rounds to 1.01 as a person would expect.
    """
    return F.round(col_of(c).cast("decimal(38,18)"), scale).cast(f"decimal(38,{scale})")


# Below this magnitude x * 100 carries an error far below the 1e-4 window used to spot halves.
QUICK_MONEY_LIMIT = 1e7


def cents(c: str | Column) -> Column:
    """The value in hundredths, rounded half away from zero, as a decimal(22, 0).

    The usual case is plain double arithmetic: when |x| < 10^7 and x * 100 is
    not within 1e-4 of a half, rounding x * 100 gives the same hundredths as
    rounding the shortest decimal form of x. Values near a half or larger take
    the exact decimal(38,18) path.
    """
    x = col_of(c)
    scaled = F.abs(x * F.lit(100))
    near_half = F.abs(scaled - F.floor(scaled) - F.lit(0.5)) < F.lit(1e-4)
    quick = (F.signum(x) * F.floor(scaled + F.lit(0.5))).cast("long").cast("decimal(22,0)")
    exact = (F.round(x.cast("decimal(38,18)"), 2) * 100).cast("decimal(22,0)")
    return F.when((F.abs(x) < F.lit(QUICK_MONEY_LIMIT)) & ~near_half, quick).otherwise(exact)


def sum_money(c: str | Column, scale: int = 2) -> Column:
    """Exact sum of values each rounded half away from zero to two decimals, as decimal(38,2).

    The sum runs over whole hundredths in a decimal wide enough for any total.
    """
    if scale != 2:
        return F.sum(round_money(c, scale)).cast(f"decimal(38,{scale})")
    total = F.sum(cents(c))
    return (total.cast("decimal(38,0)") / F.lit(100)).cast("decimal(38,2)")


def pct_change(a: str | Column, b: str | Column) -> Column:
    """(b - a) / a x 100, rounded half away from zero to two decimals, as a double.

    Computed exactly in integer hundredths, sign(b-a) * ((20000|b-a| + a) div 2a),
    by integer division so no double rounding can creep in. NULL when a is 0 or
    either side is NULL.
    """
    a, b = col_of(a).cast("decimal(38,0)"), col_of(b).cast("decimal(38,0)")
    d = b - a
    size = F.call_function("div", F.abs(d) * F.lit(20000) + a, F.nullif(a, F.lit(0)) * F.lit(2)).cast("decimal(38,0)")
    return F.when((a != 0) & b.isNotNull(), (F.when(d < 0, -size).otherwise(size) / F.lit(100)).cast("double"))


def perf_change(pct: str | Column) -> Column:
    """Label a percent change as SLOWER, FASTER or SAME."""
    p = col_of(pct)
    return F.when(p > 0, "SLOWER").when(p < 0, "FASTER").when(p.isNotNull(), "SAME")


def micros(ts: str | Column) -> Column:
    return F.unix_micros(col_of(ts).cast("timestamp"))


def parse_utc(text: str | Column, fmt: str) -> Column:
    """Parse a zone-less timestamp text as UTC, whatever the session time zone."""
    return F.try_to_timestamp(F.concat(col_of(text), F.lit("+0000")), F.lit(fmt + "Z"))


def utc_literal(text: str) -> Column:
    """A timestamp literal 'yyyy-MM-dd HH:mm:ss' read as UTC."""
    return parse_utc(F.lit(text), "yyyy-MM-dd HH:mm:ss")


def price_tier(price: str | Column) -> Column:
    """Tier index floor(price / 20000), lower bound inclusive; NULL for a NULL price."""
    return F.floor(col_of(price) / F.lit(TIER_WIDTH)).cast("long")


def tier_label(tier: str | Column) -> Column:
    """'lower-upper' with the lower bound left-padded with spaces to 6 characters.

    Padding never truncates a longer bound, and the label is never trimmed.
    """
    t = col_of(tier)
    lo = (t * F.lit(TIER_WIDTH)).cast("string")
    hi = ((t + 1) * F.lit(TIER_WIDTH)).cast("string")
    padded = F.when(F.length(lo) >= 6, lo).otherwise(F.lpad(lo, 6, " "))
    return F.concat(padded, F.lit("-"), hi)


def sha256_text(c: str | Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text."""
    return F.sha2(col_of(c), 256)


def row_fingerprint(*values: Column) -> Column:
    """SHA-256 of a compact JSON array of the values as strings, NULL kept as null.

    A JSON array keeps (a, NULL, b) and (a, b, NULL) apart, unlike concat_ws.
    Callers cast each value to a canonical string first.
    """
    return F.sha2(F.to_json(F.array(*[v.cast("string") for v in values])), 256)


def soap_body(text: str | Column) -> Column:
    """Substring from the first '<soap:Body>' through the first later '</soap:Body>'; NULL if either is absent."""
    close = "</soap:Body>"
    t = col_of(text)
    start = F.instr(t, "<soap:Body>")
    rest = F.substring(t, start, F.length(t))
    rel = F.instr(rest, close)
    return F.when((start > 0) & (rel > 0), F.substring(rest, F.lit(1), rel + F.lit(len(close) - 1)))
