"""String normalization and strict parsing.

These functions take and return SQL expression strings so they can be used in persistent view
definitions. Wrap a result in ``F.expr`` to use it with the DataFrame API. Trimming removes spaces
only, not tabs or non-breaking spaces.
"""

from __future__ import annotations

from martwright.functions.names import sql_text

_HOUR_AND_MINUTE = "([01][0-9]|2[0-3]):[0-5][0-9]"
_ISO_TIME = rf"[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T{_HOUR_AND_MINUTE}:[0-5][0-9](Z|[+-]{_HOUR_AND_MINUTE})"


def normalize_email(text: str) -> str:
    return f"lower(trim({text}))"


def normalize_code(text: str) -> str:
    return f"upper(trim({text}))"


def full_name(first_name: str, last_name: str) -> str:
    """Concatenate the trimmed first and last names with a space. The result is null if either is null."""
    return f"concat(trim({first_name}), ' ', trim({last_name}))"


def looks_like_email(text: str) -> str:
    """Check whether the string contains an '@' with a '.' somewhere after it."""
    return f"({text} LIKE '%@%.%')"


def is_full_match(text: str, pattern: str) -> str:
    """Check whether the entire string matches a regex. Unlike ``$``, the end anchor rejects a trailing newline."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {sql_text(anchored)})"


def parse_money(text: str, precision: int = 10, scale: int = 2) -> str:
    """Parse a plain decimal such as ``-12.50``. Other formats and values exceeding precision or scale become null."""
    pattern = rf"-?[0-9]{{1,{precision - scale}}}(\.[0-9]{{1,{scale}}})?"
    trimmed = f"trim({text})"
    return f"if({is_full_match(trimmed, pattern)}, try_cast({trimmed} AS decimal({precision},{scale})), NULL)"


def parse_utc_time(text: str) -> str:
    """An ISO 8601 time such as ``2024-10-05T14:30:00+02:00`` in UTC; null unless it is exactly that."""
    local_time = f"try_cast(left({text}, 19) AS timestamp_ntz)"
    offset_minutes = f"try_cast(substr({text}, 21, 2) AS int) * 60 + try_cast(substr({text}, 24, 2) AS int)"
    shift = f"CASE substr({text}, 20, 1) WHEN '-' THEN {offset_minutes} WHEN '+' THEN -({offset_minutes}) ELSE 0 END"
    return f"if({is_full_match(text, _ISO_TIME)}, timestampadd(MINUTE, {shift}, {local_time}), NULL)"
