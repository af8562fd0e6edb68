"""Build label columns from ordered, named rules."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, when


def first_matching_label(
    rules: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first matching rule. A rule that evaluates to null does not match."""
    (first_name, first_rule), *remaining_rules = rules.items()
    label = when(first_rule, first_name)
    for name, rule in remaining_rules:
        label = label.when(rule, name)
    return label.otherwise(otherwise)


def all_matching_labels(rules: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of all matching rules, or an empty string if none match."""
    return concat_ws(",", *(when(rule, name) for name, rule in rules.items()))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical OR."""
    return reduce(operator.or_, conditions)
