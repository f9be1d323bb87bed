"""Column expressions for classifying alarms and parsing their fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from trunkline.functions.json import extract_field_text
from trunkline.functions.numbers import parse_decimal
from trunkline.functions.time import DAY, micros_between

# Alarm types by event category. Unlisted types map to OTHER.
CATEGORY_TYPES = {
    "CONNECTIVITY": ("LINK_DOWN", "INTERFACE_DOWN"),
    "PERFORMANCE": ("CPU_UTILIZATION", "MEMORY_UTILIZATION"),
    "SECURITY": ("AUTH_FAILURE", "ACCESS_VIOLATION"),
}
OTHER_CATEGORY = "OTHER"
CATEGORIES = (*CATEGORY_TYPES, OTHER_CATEGORY)

# Maximum clock skew between device time and ingestion time that streaming jobs accept.
CLOCK_TOLERANCE = DAY


def in_category(category: str) -> Column:
    """Check whether `alarm_type` belongs to the given category."""
    return col("alarm_type").isin(*CATEGORY_TYPES[category])


def event_category() -> Column:
    """Map `alarm_type` to its event category. Never returns null."""
    return coalesce(
        *(when(in_category(name), name) for name in CATEGORY_TYPES), lit(OTHER_CATEGORY)
    )


def is_critical() -> Column:
    """Check whether the `severity` of an alarm or ticket is CRITICAL. Never returns null."""
    return col("severity").eqNullSafe("CRITICAL")


def is_clear() -> Column:
    """Check whether the event clears an alarm rather than raising one. Never returns null."""
    return col("severity").eqNullSafe("CLEARED")


def is_within_clock_tolerance() -> Column:
    """Check whether `event_time` is within `CLOCK_TOLERANCE` of `ingestion_time`. Never returns null."""
    return coalesce(
        F.abs(micros_between("event_time", "ingestion_time")) <= CLOCK_TOLERANCE,
        lit(False),
    )


def named_element() -> Column:
    """Parse `equipment_id` as an integer element ID. Returns null if it is padded, prefixed or non-numeric."""
    equipment_id = col("equipment_id")
    return when(equipment_id.rlike(r"^(0|-?[1-9]\d*)\z"), equipment_id.try_cast("long"))


def alarm_value() -> Column:
    """Parse the top-level JSON field `alarm_value` in `details` as a decimal. Accepts a number or numeric string."""
    return parse_decimal(
        extract_field_text(col("details"), "alarm_value"), "decimal(12,2)"
    )
