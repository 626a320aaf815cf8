"""Business rule constants used as operator defaults."""

from datetime import timedelta

# Degrees Celsius. Both thresholds are exclusive: a reading of exactly 80 is not overheating.
OVERHEAT_THRESHOLD = 80.0
WARM_THRESHOLD = 30.0

# Values outside these ranges are sensor glitches. They are kept in reports but excluded from model training.
PLAUSIBLE_TEMPERATURE_RANGE = (-50.0, 150.0)
PLAUSIBLE_HUMIDITY_RANGE = (0.0, 100.0)

# Regular expressions for the ISO 8601 timestamp formats that cleansing can be configured to accept.
UTC_TIME_PATTERN = r"\d{4}-\d\d-\d\d[Tt]\d\d:\d\d:\d\d\.\d{1,3}[Zz]"
UTC_OR_OFFSET_TIME_PATTERN = (
    r"\d{4}-\d\d-\d\d[Tt]\d\d:\d\d:\d\d\.\d{1,3}([Zz]|[+-]\d\d:\d\d)"
)

# Gold sliding windows and the watermark delay: how long after its end a window still accepts readings.
WINDOW_SIZE = timedelta(minutes=5)
WINDOW_SLIDE = timedelta(minutes=1)
ALLOWED_LATENESS = timedelta(minutes=10)

# An event time more than this far ahead of the ingestion time indicates device clock skew.
MAX_CLOCK_LEAD = timedelta(minutes=10)

# Number of readings in a device's rolling window.
HISTORY_SIZE = 15

# A device that sends no readings for longer than this is considered inactive.
INACTIVITY_GAP = timedelta(minutes=10)
