"""Match the three event types in the extract, ignoring case and surrounding spaces."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, trim, upper

from ledgerloom.functions.labels import first_matching_label
from ledgerloom.model import EVENT_TYPES


def is_event(*event_types: str) -> Column:
    """Check whether event_type is one of `event_types`. The result is never null, so it is safe to negate."""
    matches = upper(trim("event_type")).isin([name.upper() for name in event_types])
    return coalesce(matches, lit(False))


def event_kind() -> Column:
    """Return the canonical event type, or "Other" if it is not recognised."""
    return first_matching_label(
        {name: is_event(name) for name in EVENT_TYPES}, otherwise="Other"
    )
