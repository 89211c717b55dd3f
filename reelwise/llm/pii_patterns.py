"""Regex patterns for standard PII formats, and validation rules for each kind of PII."""

import ipaddress
import re

# The email and ip patterns have a second alternative that consumes a run of characters that failed to match.
# No match can start inside such a run, and retrying at each position would take quadratic time.
PATTERNS = {
    "email": re.compile(
        r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)|[A-Za-z0-9._%+-]+"
    ),
    "ip": re.compile(r"([0-9]++(?:\.[0-9]++){3})|[0-9]+"),
    "card": re.compile(r"([0-9](?:[\x20-]?[0-9])++)"),
    "phone": re.compile(r"(\+[0-9][\x20().0-9-]+[0-9])"),
}
# Every PII match contains at least one of these characters.
PREFILTER_PATTERN = "[0-9@]"


def find_pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for each pattern's leftmost non-overlapping matches that pass validation."""
    return [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if match[1] and is_valid_match(kind, match[1])
    ]


def is_valid_match(kind: str, value: str) -> bool:
    """Return whether a value passes the format, range or checksum rule for its kind. Kinds with no rule always pass."""
    digits = re.sub("[^0-9]", "", value)
    match kind:
        case "email":
            return (
                re.search(
                    r"\S ?(@|\Wat\W) ?[\w-]+( ?\Wdot\W ?|\.)[\w-]", value, re.IGNORECASE
                )
                is not None
            )
        case "ip":
            return _is_valid_ip(value)
        case "card":
            return 14 <= len(digits) <= 19 and _passes_luhn(digits)
        case "phone":
            return 10 <= len(digits) <= 15
        case "national_id":
            return len(digits) == 9
        case "name":
            return re.search(r"[0-9#$%&*@=|<>]", value) is None
        case "iban":
            return _is_valid_iban(value.replace(" ", ""))
    return True


def _is_valid_ip(value: str) -> bool:
    if ":" not in value:
        octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
        return len(octets) == 4 and all(
            len(octet) <= 3 and octet.isdecimal() and int(octet) <= 255
            for octet in octets
        )
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_valid_iban(value: str) -> bool:
    if not re.fullmatch("[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}", value):
        return False
    return (
        int("".join(str(int(character, 36)) for character in value[4:] + value[:4]))
        % 97
        == 1
    )
