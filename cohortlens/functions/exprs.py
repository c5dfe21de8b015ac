"""Column expressions shared by the analyses.

All are built from Spark's own functions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

# Snapshot dates and cutoffs of the standard studies.
PREV = dt.date(2020, 7, 2)
MID = dt.date(2020, 10, 2)
POST = dt.date(2021, 5, 2)
FOCUS_CUTOFF = dt.date(2020, 3, 1)

# Entry-date cohorts: an entry before each date falls in the matching cohort,
# later entries in the last one, a missing entry date is 'undefined'.
COHORT_EDGES = (
    (dt.date(2020, 3, 1), "Cohort 1"),
    (dt.date(2020, 7, 1), "Cohort 2"),
    (dt.date(2020, 10, 1), "Cohort 3"),
)
COHORT_LAST = "Cohort 4"
COHORT_UNDEFINED = "undefined"

# Action and objective statuses that do not count as engagement (compared
# trimmed and lower-cased, since extracts spell them in mixed case).
EXCLUDED_STATUSES = ("withdrawn", "on hold")

# Engagement cluster cuts on recent actions: below 4 Low, below 12 Medium,
# otherwise High.
CLUSTER_CUTS = (4, 12)
CLUSTER_LABELS = ("Low", "Medium", "High")

# Traffic-light texts and their ids; a missing light is -1.
LIGHT_IDS = (("Black", 0), ("Red", 1), ("Orange", 2), ("Green", 3))
LIGHT_MISSING = -1

# Promoter codes and their categories.
NPS_CATEGORIES = ((100, "Promoter"), (0, "Passive"), (-100, "Detractor"))

# Growth sentinels: first-time growth from zero, and zero both times.
GROWTH_FIRST_TIME = 9999.0
GROWTH_NEVER = -9999.0


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def d(value: dt.date) -> Column:
    """A DATE literal."""
    return F.lit(value)


def upper_key(col: str | Column) -> Column:
    return F.upper(col)


def trimmed(col: str | Column) -> Column:
    """Text without white space (spaces, tabs, line breaks) at its ends."""
    return F.btrim(col, F.lit(" \t\n\v\f\r"))


def norm_text(col: str | Column) -> Column:
    """Trimmed, lower-cased text for case-insensitive comparison."""
    return F.lower(trimmed(col))


def is_live_status(col: str | Column) -> Column:
    """Status present and not withdrawn or on hold (any case or spacing)."""
    return F.coalesce(~norm_text(col).isin(*EXCLUDED_STATUSES), F.lit(False))


def months_before(date: str | Column, months: int) -> Column:
    """``date`` moved back ``months`` months, month end clamped."""
    return F.add_months(date, -months)


def in_lookback(start: str | Column, end: str | Column, snapshot: str | Column,
                months: int) -> Column:
    """Start or end date on or after the snapshot minus ``months``."""
    since = months_before(snapshot, months)
    return F.coalesce(_c(start) >= since, F.lit(False)) | F.coalesce(_c(end) >= since, F.lit(False))


def cohort(entry: str | Column) -> Column:
    """Entry-date cohort label."""
    entry = F.col(entry) if isinstance(entry, str) else entry
    expr = F.when(entry.isNull(), F.lit(COHORT_UNDEFINED))
    for edge, label in COHORT_EDGES:
        expr = expr.when(entry < d(edge), F.lit(label))
    return expr.otherwise(F.lit(COHORT_LAST))


def is_new(entry: str | Column, cutoff: dt.date = FOCUS_CUTOFF) -> Column:
    """1 when the entry date is on or after the cutoff, else 0 (null gives 0)."""
    entry = F.col(entry) if isinstance(entry, str) else entry
    return F.when(entry >= d(cutoff), F.lit(1)).otherwise(F.lit(0))


def bucket(col: str | Column, cuts: tuple = CLUSTER_CUTS) -> Column:
    """0 below the first cut, 1 below the second, and so on; null stays null."""
    col = F.col(col) if isinstance(col, str) else col
    expr = F.when(col.isNull(), F.lit(None).cast("int"))
    for i, cut in enumerate(cuts):
        expr = expr.when(col < cut, F.lit(i))
    return expr.otherwise(F.lit(len(cuts)))


def label_of(code: str | Column, labels: tuple = CLUSTER_LABELS) -> Column:
    """Label for an integer code, by position in ``labels``."""
    code = F.col(code) if isinstance(code, str) else code
    expr = None
    for i, label in enumerate(labels):
        expr = F.when(code == i, F.lit(label)) if expr is None else expr.when(code == i, F.lit(label))
    return expr


def growth_pct(prev: str | Column, aftr: str | Column) -> Column:
    """Percent growth with sentinels: from 0 to more is 9999, 0 both times -9999."""
    prev = F.col(prev) if isinstance(prev, str) else prev
    aftr = F.col(aftr) if isinstance(aftr, str) else aftr
    return (F.when(prev.isNull() | aftr.isNull(), F.lit(None).cast("double"))
            .when((prev == 0) & (aftr == 0), F.lit(GROWTH_NEVER))
            .when(prev == 0, F.when(aftr > 0, F.lit(GROWTH_FIRST_TIME))
                  .otherwise(F.lit(None).cast("double")))
            .otherwise((aftr - prev).cast("double") / prev.cast("double") * 100.0))


def growth_cohort(g: str | Column) -> Column:
    """Growth band; values in the gaps between bands stay null."""
    g = F.col(g) if isinstance(g, str) else g
    return (F.when(g == GROWTH_FIRST_TIME, F.lit("1st time"))
            .when(g == GROWTH_NEVER, F.lit("never had at all"))
            .when((g > GROWTH_NEVER) & (g < 0), F.lit("decreasing"))
            .when(g == 0, F.lit("no change"))
            .when((g > 0) & (g < 999), F.lit("increasing")))


def light_id(col: str | Column) -> Column:
    """Traffic-light id; missing light -1, unknown text null."""
    col = F.col(col) if isinstance(col, str) else col
    expr = F.when(col.isNull(), F.lit(LIGHT_MISSING))
    for text, code in LIGHT_IDS:
        expr = expr.when(col == text, F.lit(code))
    return expr


def nps_category(code: str | Column) -> Column:
    """Promoter category of a promoter code; null and unknown codes give null."""
    code = F.col(code) if isinstance(code, str) else code
    expr = None
    for value, label in NPS_CATEGORIES:
        cond = code == value
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def nps_code_of(category: str | Column) -> Column:
    """Promoter code of a category; null stays null."""
    category = F.col(category) if isinstance(category, str) else category
    expr = None
    for value, label in NPS_CATEGORIES:
        cond = category == label
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr


def contact_key_of(contact_wave_year: str | Column) -> Column:
    """Text before the first '-wave'; null when there is none."""
    c = F.col(contact_wave_year) if isinstance(contact_wave_year, str) else contact_wave_year
    pos = F.instr(c, "-wave")
    return F.when(pos > 0, F.substring(c, F.lit(1), pos - 1))


def wave_of(wave_year: str | Column) -> Column:
    """The integer after 'wave ' in a label like 'wave 3 - 2021'; null if none."""
    digits = F.regexp_extract(_c(wave_year), r"wave (\d+)(?: |$)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def fiscal_year_of(wave_year: str | Column) -> Column:
    """The last four characters of the wave label as an integer; null if not one."""
    c = F.col(wave_year) if isinstance(wave_year, str) else wave_year
    tail = F.substring(c, -4, 4)
    return F.when(tail.rlike(r"^\d{4}$"), tail.cast("int"))


def fiscal_year_july(date: str | Column) -> Column:
    """Fiscal year running 1 July to 30 June, named by its ending year."""
    date = F.col(date) if isinstance(date, str) else date
    return F.year(date) + F.when(F.month(date) >= 7, F.lit(1)).otherwise(F.lit(0))


def title_case(col: str | Column) -> Column:
    """Upper-case every letter that starts the text or follows a non-letter.

    Other letters are lower-cased. Unicode letters count as letters, digits and
    apostrophes do not (``o'brien smith-JONES x1y`` -> ``O'Brien Smith-Jones X1Y``).
    Spark's ``initcap`` only starts words after spaces, so the text is split
    before every letter that follows a non-letter, each piece capitalised by its
    first character and joined again.
    """
    col = F.col(col) if isinstance(col, str) else col
    pieces = F.split(col, r"(?<=[^\p{L}])(?=\p{L})")
    return F.array_join(F.transform(pieces, lambda p: F.concat(
        F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))), "")


def scrub_newlines(col: str | Column) -> Column:
    """Each line break (\\r\\n, \\r or \\n) replaced by one space; null kept."""
    col = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(col, r"\r\n|\r|\n", " ")


def blank_to_null(col: str | Column) -> Column:
    """Null when the text is null, empty or only white space (spaces, tabs,
    line breaks), else the text unchanged."""
    col = F.col(col) if isinstance(col, str) else col
    return F.when(~col.rlike(r"^\s*$"), col)


def collapse_spaces(col: str | Column) -> Column:
    """Runs of white space as one space, trimmed and lower-cased."""
    col = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(F.regexp_replace(col, r"\s+", " ")))


def row_sum(cols: list[str]) -> Column:
    """Sum across columns, nulls counted as 0."""
    return reduce(add, [F.coalesce(F.col(c), F.lit(0)) for c in cols])


def row_count_present(cols: list[str]) -> Column:
    """Number of non-null columns of the row."""
    return reduce(add, [F.col(c).isNotNull().cast("int") for c in cols])


def first_present(cols: list[str]) -> Column:
    """First non-null of the columns, in the given order."""
    return F.coalesce(*[F.col(c) for c in cols])
