"""Column derivations used by the inventory jobs.

Each function maps columns to a new column with built-in Spark expressions,
so everything stays inside whole-stage code generation.  The rules follow the
inventory conventions: malformed text gives NULL instead of failing the job,
and results do not depend on the ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.functions.keys import ColumnOrName, col

INT_TEXT = r"^[+-]?[0-9]+$"
NUMBER_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _or_stop(text: Column, parsed: Column, kind: str) -> Column:
    """``parsed``, but text that gives no number stops the job instead of becoming NULL."""
    error = F.raise_error(F.concat(F.lit(f"not a readable {kind}: '"), text, F.lit("'")))
    return F.when(text.isNull() | parsed.isNotNull(), parsed).otherwise(error)


def int_text(c: ColumnOrName, blank_as_zero: bool = True, strict: bool = False) -> Column:
    """Integer stored as text: spaces trimmed, blank is 0 (or NULL), other text NULL.

    With ``strict`` other text stops the job that reads it.
    """
    t = F.trim(col(c))
    parsed = F.when(t.rlike(INT_TEXT), t.try_cast("int"))
    if strict:
        parsed = F.when(t != "", _or_stop(t, parsed, "integer"))
    if blank_as_zero:
        return F.when(t == "", F.lit(0)).otherwise(parsed)
    return parsed


def number_text(c: ColumnOrName, strict: bool = False) -> Column:
    """Decimal number stored as text: spaces trimmed, blank is 0, other text NULL (or, with ``strict``, stops the job)."""
    t = F.trim(col(c))
    parsed = F.when(t.rlike(NUMBER_TEXT), t.try_cast("double"))
    if strict:
        parsed = F.when(t != "", _or_stop(t, parsed, "number"))
    return F.when(t == "", F.lit(0.0)).otherwise(parsed)


def gb(c: ColumnOrName) -> Column:
    """MiB to GiB by integer division, truncating toward zero like the source database.

    Dividing by a power of two is exact in double precision, so the cast
    truncates the exact quotient.
    """
    return (col(c).cast("bigint") / F.lit(1024)).cast("bigint")


def gb_exact(c: ColumnOrName) -> Column:
    """MiB to GiB by exact division."""
    return col(c).cast("double") / F.lit(1024.0)


def not_vmware(c: ColumnOrName) -> Column:
    """True unless the text is NULL or starts with 'vmware' in any case."""
    return ~col(c).ilike("vmware%")


def vendor_name(c: ColumnOrName) -> Column:
    """FirstWord: manufacturer before its first space; NULL for nested (VMware) hosts."""
    return F.when(not_vmware(c), F.substring_index(col(c), " ", 1))


def model_suffix(c: ColumnOrName) -> Column:
    """LastTwoSegments: model after its last dash, whole if none; NULL for VMware models."""
    return F.when(not_vmware(c), F.substring_index(col(c), "-", -1))


def signature_text(*parts: ColumnOrName) -> Column:
    """Joins parts with '-', a NULL part as empty text, so dashes always stay."""
    return F.concat_ws("-", *[F.coalesce(col(p).cast("string"), F.lit("")) for p in parts])


def short_host(c: ColumnOrName) -> Column:
    """Upper-cased text before the first dot; NULL when there is no dot."""
    return F.when(F.instr(col(c), ".") > 0, F.upper(F.substring_index(col(c), ".", 1)))


def host_short_name(c: ColumnOrName) -> Column:
    """Text before the first dot, or the whole name without one."""
    return F.substring_index(col(c), ".", 1)


def datastore_name(c: ColumnOrName) -> Column:
    """Text between the first '[' and the first ']'; NULL unless ']' follows '['."""
    a = F.instr(col(c), "[")
    b = F.instr(col(c), "]")
    return F.when((a > 0) & (b > a), F.substring(col(c), a + 1, b - a - 1))


def storage_bay(c: ColumnOrName) -> Column:
    """Characters 21 to 24 of a datastore address; '' when it is shorter."""
    return F.substring(col(c), 21, 4)


def dash_count(c: ColumnOrName) -> Column:
    return F.length(col(c)) - F.length(F.replace(col(c), F.lit("-"), F.lit("")))


def project_id(c: ColumnOrName) -> Column:
    """LIOS from a project reference.

    Trailing spaces are removed first.  Four or more dashes give all text after
    the third dash, exactly two give the whole text, NULL gives '-', and none,
    one or three dashes give NULL.
    """
    ref = F.rtrim(col(c))
    n = dash_count(ref)
    return (F.when(ref.isNull(), F.lit("-"))
            .when(n >= 4, F.element_at(F.split(ref, "-", 4), 4))
            .when(n == 2, ref))


def site_type(c: ColumnOrName) -> Column:
    """'0' is a single-site item, '1' a dual-site one; anything else is NULL."""
    return F.when(col(c) == "0", F.lit("Monosite")).when(col(c) == "1", F.lit("Bisite"))


def first_address(c: ColumnOrName) -> Column:
    """First address of an adapter's list, trimmed; NULL when empty."""
    a = F.trim(F.substring_index(col(c), ",", 1))
    return F.when(a != "", a)


def os_windows(c: ColumnOrName) -> Column:
    return col(c).ilike("%windows%")


def os_red_hat(c: ColumnOrName) -> Column:
    return col(c).ilike("%red hat%")


def os_other(c: ColumnOrName) -> Column:
    return col(c).isNotNull() & ~os_windows(c) & ~os_red_hat(c)


def os_family(c: ColumnOrName) -> Column:
    """One label per guest OS text: Windows before Red Hat; NULL OS gives NULL."""
    return (F.when(os_windows(c), F.lit("Windows"))
            .when(os_red_hat(c), F.lit("Red Hat"))
            .when(col(c).isNotNull(), F.lit("Other")))


def size_band(c: ColumnOrName, bands: list[tuple[str, int, int | None]]) -> Column:
    """Label from inclusive (label, low, high) bands; high None is open-ended."""
    out = None
    for label, low, high in bands:
        cond = col(c) >= low if high is None else col(c).between(low, high)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """end minus start in fractional hours."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end)) / F.lit(3_600_000_000.0)
