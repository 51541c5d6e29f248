"""Scalar column expressions used across the jobs.

All helpers build Catalyst expressions from ``pyspark.sql.functions`` so they
stay inside whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from fretewise.config import MISSING_TOKENS, SLA_DAYS

# A calendar date written yyyy-mm-dd, alone, with a trailing space, or
# followed by a space and a time of day (which is ignored).
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([0-9]{1,2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?)?)?\z"


# A date wholly written dd/mm/yyyy.
DAY_FIRST_TEXT = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_missing(c: Column | str, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """Null when the whole text is a missing-value token; other text unchanged."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def parse_iso_date(c: Column | str) -> Column:
    """Text to date when it is a valid yyyy-mm-dd calendar date, else null.

    An optional time of day after a space is ignored.  Impossible dates such
    as 2024-02-30, other layouts (dd/mm/yyyy) and free text give null, never
    an error.
    """
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_TEXT), F.substring(c, 1, 10).try_cast("date"))


def parse_date(c: Column | str, day_first: bool = False) -> Column:
    """:func:`parse_iso_date`; with ``day_first`` also text that is wholly a valid date written dd/mm/yyyy."""
    c = _col(c)
    if not day_first:
        return parse_iso_date(c)
    turned = F.concat_ws("-", F.substring(c, 7, 4), F.substring(c, 4, 2), F.substring(c, 1, 2))
    return F.coalesce(parse_iso_date(c), F.when(c.rlike(DAY_FIRST_TEXT), turned.try_cast("date")))


def add_days(c: Column | str, days: int | Column) -> Column:
    """Date plus a constant or per-row number of days; null stays null."""
    return F.date_add(_col(c), days if isinstance(days, Column) else F.lit(days))


def lead_time_days(start: Column | str, end: Column | str) -> Column:
    """Whole calendar days from ``start`` to ``end`` (may be negative; null if either is)."""
    return F.datediff(_col(end), _col(start))


def late_flag(lead: Column | str, sla_days: int = SLA_DAYS) -> Column:
    """1 when the lead time is strictly above the SLA, else 0 (a null lead time gives 0)."""
    return F.when(_col(lead) > F.lit(sla_days), F.lit(1)).otherwise(F.lit(0)).cast("int")


def billing_weekday(c: Column | str) -> Column:
    """Weekday of a date, Monday = 0 to Sunday = 6."""
    return F.weekday(_col(c))


def month_label(c: Column | str) -> Column:
    """English three-letter month abbreviation ('Jan'..'Dec'), no year."""
    return F.date_format(_col(c), "MMM")


def decode_labels(c: Column | str, mapping: Mapping) -> Column:
    """Code to display label through a literal map; unknown codes give null."""
    pairs = []
    for key, value in mapping.items():
        pairs.extend([F.lit(key), F.lit(value)])
    return F.try_element_at(F.create_map(*pairs), _col(c))


def state_to_region(c: Column | str, mapping: Mapping) -> Column:
    """Region code of a state code, ignoring case and surrounding white space; unmapped states give null."""
    key = F.upper(strip_white_space(c))
    return decode_labels(key, mapping)


def freight_gap(cost: Column | str, paid: Column | str) -> Column:
    """Carrier cost minus freight paid: positive means the shipper subsidises freight."""
    return _col(cost) - _col(paid)


def round_half_even(c: Column | str, digits: int = 0) -> Column:
    """Rounding with ties to even."""
    return F.bround(_col(c).cast("double"), digits)


def percent_of_flags(flag: Column | str, digits: int = 1) -> Column:
    """Aggregate: the percentage of rows whose 0/1 ``flag`` is 1, rounded from the exact ratio, ties to even.

    Computed in whole numbers: 23 of 80 is 28.75 % and gives 28.8, where a
    double falls just below the tie.  Null flags don't count; none gives null.
    """
    n = F.count(_col(flag))
    units = F.sum(_col(flag).cast("long")) * (100 * 10**digits)
    rest = F.when(n > 0, F.pmod(units, n))
    whole = ((units - rest) / n).cast("long")
    up = (2 * rest > n) | ((2 * rest == n) & (whole % 2 == 1))
    return (whole + F.when(up, 1).otherwise(0)) / F.lit(float(10**digits))


#: White space as Unicode defines it, non-breaking spaces included.
WHITE_SPACE = r"[\p{IsWhite_Space}]"


def strip_white_space(c: Column | str) -> Column:
    """Text without white space at its start and end."""
    return F.regexp_replace(_col(c), f"^{WHITE_SPACE}+|{WHITE_SPACE}+\\z", "")


def normalize_text(c: Column | str) -> Column:
    """Trim, collapse inner white space to one space and lower-case."""
    return F.lower(F.regexp_replace(strip_white_space(c), WHITE_SPACE + "+", " "))


def order_number(c: Column | str, prefix: str = "PED-") -> Column:
    """Whole-number part of a key written prefix + ASCII digits, else null."""
    c = _col(c)
    pattern = "^" + prefix.replace("-", "[-]") + "([0-9]+)\\z"
    digits = F.regexp_extract(c, pattern, 1)
    return F.when(c.rlike(pattern), digits.try_cast("decimal(38,0)").try_cast("bigint"))


def format_business_key(number: Column | str, prefix: str = "PED-", width: int = 5) -> Column:
    """Prefix plus the number zero-padded to ``width`` digits, never truncated."""
    return F.format_string(f"{prefix}%0{width}d", _col(number))


def seeded_md5(seed: int | str, *parts: Column | str) -> Column:
    """Lower-case hex MD5 of ``seed:part1:part2...``; nulls count as empty text."""
    texts = [F.coalesce(_col(p).cast("string"), F.lit("")) for p in parts]
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *texts))
