"""SQL expressions for masking PII. All masks are idempotent and preserve nulls."""

from __future__ import annotations

from martwright.functions.names import sql_text


def mask_email(address: str) -> str:
    """Mask everything before the last '@', or the entire string if there is no '@'."""
    domain_pattern = r"@[^@]*+\z"
    return f"concat('***', regexp_extract({address}, {sql_text(domain_pattern)}, 0))"


def mask_phone(number: str, visible_digits: int = 4) -> str:
    """Replace all but the last ``visible_digits`` digits with '*', preserving punctuation."""
    return f"regexp_replace({number}, '[0-9](?=(?:[^0-9]*+[0-9]){{{visible_digits}}})', '*')"
