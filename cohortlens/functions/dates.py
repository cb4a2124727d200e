"""Date helpers for ISO weeks, anniversaries and ages.

Plans represent a week as a week index: the number of whole weeks since Monday 0001-01-01. Unlike the published
`yyyyww` format it supports arithmetic, so year boundaries and week 53 need no special case, and consecutive weeks
form a Python `range`. Columns such as `week`, `first_week` and `last_week` contain week indexes.
"""

from datetime import date

_EPOCH_DAY = date(1970, 1, 1).toordinal() - 1


def week_number(day: date) -> int:
    """Return the week index of a Python date."""
    return (day.toordinal() - 1) // 7


def week_number_of_iso(iso_year_week: int) -> int:
    """Convert a `yyyyww` value to a week index."""
    return week_number(date.fromisocalendar(*divmod(iso_year_week, 100), 1))


def week_start_date(week: int) -> date:
    """Return the Monday of a week index, as a Python date."""
    return date.fromordinal(week * 7 + 1)


def week_end_date(week: int) -> date:
    """Return the Sunday of a week index, as a Python date."""
    return date.fromordinal(week * 7 + 7)


def iso_number(week: int) -> int:
    """Convert a week index to a `yyyyww` value."""
    year, iso_week, _ = week_start_date(week).isocalendar()
    return year * 100 + iso_week


def month_number(day: date) -> int:
    """Return the `yyyymm` value of a Python date."""
    return day.year * 100 + day.month


def year_month_range(start_date: date, end_date: date) -> range:
    """Return a range covering the `yyyymm` values from `start_date` to `end_date`, inclusive."""
    return range(month_number(start_date), month_number(end_date) + 1)


def year_month_expr(day: str) -> str:
    """Return SQL for the `yyyymm` value of a date."""
    return f"(year({day}) * 100 + month({day}))"


def week_number_expr(day: str) -> str:
    """Return SQL for the week index of a date."""
    return f"int(floor((unix_date({day}) + {_EPOCH_DAY}) / 7))"


def first_week_on_or_after(day: str) -> str:
    """Return SQL for the first week whose Monday is on or after a date."""
    return week_number_expr(f"date_add({day}, 6)")


def last_week_on_or_before(day: str) -> str:
    """Return SQL for the last week whose Sunday is on or before a date."""
    return week_number_expr(f"date_sub({day}, 6)")


def week_from_iso(year: str, iso_week: str) -> str:
    """Return SQL for the week index of an ISO year and week; null unless that week exists in the years 1 to 9998."""
    valid_year = f"if({year} BETWEEN 1 AND 9998, {year}, NULL)"
    first_week = week_number_expr(f"make_date({valid_year}, 1, 4)")
    last_week = week_number_expr(f"make_date({valid_year}, 12, 28)")
    return f"if({iso_week} >= 1 AND {iso_week} <= {last_week} - {first_week} + 1, {first_week} + {iso_week} - 1, NULL)"


def monday(week: str) -> str:
    """Return SQL for the start date of a week index."""
    return f"date_from_unix_date(({week}) * 7 - {_EPOCH_DAY})"


def sunday(week: str) -> str:
    """Return SQL for the end date of a week index."""
    return f"date_from_unix_date(({week}) * 7 - {_EPOCH_DAY - 6})"


def iso_year(week: str) -> str:
    """Return SQL for the ISO year of a week index, which is the calendar year of its Thursday."""
    return f"year(date_add({monday(week)}, 3))"


def year_week(week: str) -> str:
    """Return SQL that converts a week index to the published `yyyyww` format."""
    return f"({iso_year(week)} * 100 + weekofyear({monday(week)}))"


def week_columns(week: str = "week") -> list[str]:
    """Return select expressions for the five week columns used in stored and published tables."""
    return [
        f"{year_week(week)} AS year_week",
        f"{iso_year(week)} AS iso_year",
        f"weekofyear({monday(week)}) AS iso_week",
        f"{monday(week)} AS week_start",
        f"{sunday(week)} AS week_end",
    ]


def date_range(week: str = "week") -> str:
    """A week's caption, such as '2018-12-31 - 2019-01-06'."""
    return f"concat(string({monday(week)}), ' - ', string({sunday(week)}))"


def anniversary(day: str, years: int) -> str:
    """Return SQL that adds `years` to a date. 29 February maps to 1 March in non-leap years."""
    return f"date_add(add_months(trunc({day}, 'month'), {12 * years}), day({day}) - 1)"


def completed_years(birth_date: str, day: str) -> str:
    """Return SQL for the age in whole years on a date, handling leap days as `anniversary` does."""
    before_birthday = f"month({day}) * 100 + day({day}) < month({birth_date}) * 100 + day({birth_date})"
    return f"(year({day}) - year({birth_date}) - int({before_birthday}))"
