"""DuckDB SQL equivalents of the column functions.

Each package has a similar module with reference SQL for the expected output of its jobs. The queries favour
simplicity over scalability, and the tests compare job output against them.
"""

from collections.abc import Iterable


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for `@` in the template and join the results with `separator`."""
    return separator.join(template.replace("@", name) for name in names)


def trim_to_null(text: str) -> str:
    return f"nullif(trim({text}, ' '), '')"


def trimmed(text: str) -> str:
    return f"trim({text}, ' ')"


def parse_date(text: str) -> str:
    is_iso = f"regexp_full_match({trimmed(text)}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {trimmed(text)} >= '0001'"
    return f"(CASE WHEN {is_iso} THEN try_cast({trimmed(text)} AS DATE) END)"


def in_calendar_range(date_expr: str) -> str:
    return f"({date_expr} BETWEEN DATE '2022-01-01' AND DATE '2026-12-31')"


def date_key(date_expr: str) -> str:
    return f"CAST(strftime({date_expr}, '%Y%m%d') AS BIGINT)"


def month_of(date_expr: str) -> str:
    return f"CAST(date_trunc('month', {date_expr}) AS DATE)"


def parse_money(text: str) -> str:
    is_plain_decimal = (
        f"regexp_full_match({trimmed(text)}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')"
    )
    return f"(CASE WHEN {is_plain_decimal} THEN try_cast({trimmed(text)} AS DECIMAL(18, 2)) END)"


def ratio(numerator: str, denominator: str, precision: int = 18, scale: int = 2) -> str:
    """Divide and round half away from zero, using integer arithmetic because DuckDB divides in floating point."""
    a, b = (
        f"CAST(CAST({operand} AS DECIMAL(34, 2)) * 100 AS HUGEINT)"
        for operand in (numerator, denominator)
    )
    units = f"sign({a}) * ((2 * abs({a}) * {10**scale} + {b}) // nullif(2 * {b}, 0))"
    return f"CAST(CAST({units} AS DECIMAL(32, 0)) * {10**-scale:.{scale}f} AS DECIMAL({precision}, {scale}))"


def percentage(part: str, total: str) -> str:
    return ratio(f"100 * {part}", total, precision=5)


def count_where(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def is_event(event_type: str) -> str:
    return f"coalesce(upper({trimmed('event_type')}) = '{event_type.upper()}', false)"


IS_ENROLLMENT = is_event("Product Enrollment")
IS_TRANSACTION = is_event("Transaction")
IS_INTERACTION = is_event("CRM Interaction")
NET_VALUE = "CAST(sum(amount) AS DECIMAL(28, 2))"
GROSS_VALUE = "CAST(sum(abs(amount)) AS DECIMAL(28, 2))"
