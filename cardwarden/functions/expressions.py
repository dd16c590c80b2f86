"""Column expressions shared by every job.

All of them are built-in Spark SQL expressions, so they run inside
whole-stage code generation on the executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardwarden import schemas

# \z is the very end of the text; $ would also match before a final line break
_TS_PATTERN = r"^\d{4}-\d{2}-\d{2}(?: \d{2}:\d{2}:[0-5]\d)?\z"
_AMOUNT_PATTERN = r"^-?\d{1,8}(?:[.,]\d{1,2})?\z"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c) -> Column:
    """Strict ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd`` (midnight) to TIMESTAMP_NTZ.

    Returns NULL for NULL input and for text that is not a real calendar time
    in one of those two forms; independent of the session time zone.  One
    regular-expression test checks the shape, as a cast alone also takes other
    forms; the cast then rejects impossible dates.
    """
    c = col(c)
    return F.when(c.rlike(_TS_PATTERN), c.try_cast("timestamp_ntz"))


def parse_amount(c) -> Column:
    """Decimal text with ``.`` or ``,`` as the mark, at most 8.2 digits, to DECIMAL(10,2)."""
    c = col(c)
    return F.when(c.rlike(_AMOUNT_PATTERN), F.translate(c, ",", ".").cast("decimal(10,2)"))


def is_bad_amount(c) -> Column:
    return col(c).isNotNull() & ~col(c).rlike(_AMOUNT_PATTERN)


def full_name(last, first, patronymic) -> Column:
    """Three name parts joined by single spaces, NULL read as empty text."""
    def part(c):
        return F.coalesce(col(c), F.lit(""))

    return F.concat(part(last), F.lit(" "), part(first), F.lit(" "), part(patronymic))


def trim_card(c) -> Column:
    """Bank card numbers are blank-padded; strip trailing spaces only."""
    return F.rtrim(col(c))


def ts_literal(value: dt.datetime) -> Column:
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def date_literal(value: dt.date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def open_end() -> Column:
    return ts_literal(schemas.OPEN_END)


def batch_ts(batch_date) -> Column:
    """Load time of a business day: the next day at 00:00:00."""
    return F.date_add(col(batch_date), 1).cast("timestamp_ntz")


def minus_seconds(c, n: int) -> Column:
    return col(c) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(n))


def plus_minutes(c, n: int) -> Column:
    return col(c) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(n))


def file_date(file_name, kind: str) -> Column:
    """Business date of an exactly named daily file, else NULL."""
    prefix, ext = schemas.FILE_PATTERNS[kind]
    # Without a match the digits are empty text, which is no date.  There is no year 0.
    digits = F.regexp_extract(col(file_name), rf"^{prefix}(?!0000)(\d{{8}}){ext}\z", 1)
    return F.concat_ws("-", *[F.substring(digits, start, n) for start, n in ((1, 4), (5, 2), (7, 2))]).try_cast("date")


def any_differs(left: dict, right: dict, null_safe: bool = False) -> Column:
    """OR over columns of ``left[c] <> right[c]``.

    By default a change to or from NULL does not count, as in the warehouse's
    change detection; ``null_safe=True`` counts it.
    """
    terms = []
    for name in left:
        a, b = left[name], right[name]
        if null_safe:
            terms.append(~a.eqNullSafe(b))
        else:
            terms.append(a.isNotNull() & b.isNotNull() & (a != b))
    out = terms[0]
    for t in terms[1:]:
        out = out | t
    return out


def normalise_text(c, collapse_inner: bool = True) -> Column:
    """Lower-case by Unicode rules, strip leading and trailing white space and,
    optionally, turn inner runs of white space into one space."""
    c = col(c)
    if collapse_inner:
        c = F.regexp_replace(c, r"(?U)\s+", " ")
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))
