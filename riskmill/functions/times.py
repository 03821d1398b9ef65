"""UTC date and time helpers that use epoch arithmetic to ignore the session time zone."""

from datetime import date, datetime, time, timedelta, timezone

from riskmill.functions.sql import EPOCH

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Date, "T" or space separator, time, optional fractional seconds, optional UTC offset.
ISO_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
    r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
)

TimestampLike = str | date | datetime


def utc_instant(moment: TimestampLike) -> datetime:
    """Convert a date, datetime or ISO string to a timezone-aware datetime, defaulting to UTC."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    if not isinstance(moment, datetime):
        moment = datetime.combine(moment, time())
    return moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)


def to_utc_micros(moment: TimestampLike) -> int:
    """Return ``utc_instant(moment)`` as microseconds since the Unix epoch."""
    return (utc_instant(moment) - EPOCH) // timedelta(microseconds=1)


def parse_timestamp(text: str) -> str:
    """Parse an ISO timestamp, assuming UTC if it has no offset. Invalid input yields null."""

    def parse_as_utc(naive_timestamp: str) -> str:
        return f"try_cast(concat({naive_timestamp}, 'Z') AS TIMESTAMP_LTZ)"

    # Subtract the offset manually because Spark's parser only supports offsets up to 18 hours.
    sign = f"substr({text}, -6, 1)"
    local_time = parse_as_utc(f"left({text}, length({text}) - 6)")
    minutes = f"int(substr({text}, -5, 2)) * 60 + int(substr({text}, -2))"
    offset = f"IF({sign} = '+', 1, -1) * ({minutes}) * {MICROS_PER_HOUR // 60}L"
    return f"""IF({text} RLIKE r'{ISO_TIMESTAMP_PATTERN}', CASE
        WHEN endswith({text}, 'Z') THEN try_cast({text} AS TIMESTAMP_LTZ)
        WHEN {sign} IN ('+', '-') THEN timestamp_micros(unix_micros({local_time}) - {offset})
        ELSE {parse_as_utc(text)}
    END, NULL)"""


def _floor_div(micros: str, divisor: int) -> str:
    return f"(({micros} - pmod({micros}, {divisor})) DIV {divisor})"


def whole_days_between(start: str, end: str) -> str:
    """Count the 24-hour periods from ``start`` to ``end``, rounding towards negative infinity."""
    return _floor_div(f"(unix_micros({end}) - unix_micros({start}))", MICROS_PER_DAY)


def add_one_day(timestamp: str) -> str:
    """Add exactly 24 hours to ``timestamp``."""
    return f"timestamp_micros(unix_micros({timestamp}) + {MICROS_PER_DAY})"


def utc_date(timestamp: str) -> str:
    """Extract the UTC date from ``timestamp``."""
    return f"date_from_unix_date(int({_floor_div(f'unix_micros({timestamp})', MICROS_PER_DAY)}))"


def utc_hour(timestamp: str) -> str:
    """Extract the UTC hour (0 to 23) from ``timestamp``."""
    return (
        f"int(pmod(unix_micros({timestamp}), {MICROS_PER_DAY}) DIV {MICROS_PER_HOUR})"
    )


def hour_start(timestamp: str) -> str:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    micros = f"unix_micros({timestamp})"
    return f"timestamp_micros({micros} - pmod({micros}, {MICROS_PER_HOUR}))"
