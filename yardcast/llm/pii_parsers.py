"""The kinds of personal data: what anchors each in a text, and how far it reaches from there.

A parser looks only at the surroundings of an anchor. It never reaches back beyond the end of its
previous match, so the matches of a kind are the leftmost ones and do not overlap.
"""

import ipaddress
import re
import string
from collections.abc import Callable
from dataclasses import dataclass

_DIGITS = string.digits
_EMAIL_LOCAL_CHARS = string.ascii_letters + _DIGITS + "._%+-"

# Keywords that precede an identifier or credential, and suffixes that end a street name.
_ACCOUNT_KEYWORDS = (
    "account",
    "acct",
    "konto",
    "compte",
    "cuenta",
    "passport",
    "ssn",
    "customer id",
)
_SECRET_KEYWORDS = (
    "password",
    "passwd",
    "passwort",
    "secret",
    "token",
    "api_key",
    "api key",
    "apikey",
)
_PHONE_KEYWORDS = ("tel", "telephone", "phone", "mobile", "fax")
_STREET_SUFFIXES = ("Street", "Avenue", "Road", "Boulevard", "Lane", "Drive")
# Access key prefixes of well-known services.
_API_KEY_PREFIXES = ("AKIA", "ghp_", "xoxb-", "sk_live_")


@dataclass(frozen=True)
class PiiParser:
    """The matching and validation rules for one kind of PII."""

    kind: str
    anchors: tuple[str, ...]
    # Matched from the start of the anchor. Its ``value`` group, if any, is the reported span.
    onward: re.Pattern
    # Maps (text, anchor offset, minimum start offset) to the match start, or None if no match.
    backward: Callable[[str, int, int], int | None] = lambda text, anchor, floor: anchor
    valid: Callable[[str], bool] = bool

    def expand(self, text: str, anchor: int, floor: int) -> tuple[int, int] | None:
        """Return the start and end of the unvalidated match around an anchor, or None."""
        start = self.backward(text, anchor, floor)
        match = None if start is None else self.onward.match(text, anchor)
        if match is None:
            return None
        return match.span("value") if self.onward.groupindex else (start, match.end())


def _make_backward_scanner(
    allowed_chars: str, min_length: int
) -> Callable[[str, int, int], int | None]:
    def scan_backward(text: str, anchor: int, floor: int) -> int | None:
        start = anchor
        while start > floor and text[start - 1] in allowed_chars:
            start -= 1
        return start if anchor - start >= min_length else None

    return scan_backward


def _find_address_start(text: str, anchor: int, floor: int) -> int | None:
    """Find the house number and one to three capitalised words that precede a street suffix."""
    pattern = re.compile(r"\b[0-9]{1,5}(?: [A-Z][a-z]{1,20}){1,3}\Z")
    match = pattern.search(text, max(floor, anchor - 72), anchor)
    return match.start() if match else None


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character in _DIGITS]


def _is_card_number(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_ipv4(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return bool(_extract_digits(value))


def _is_iban(value: str) -> bool:
    iban = value.replace(" ", "")
    digits = "".join(str(int(character, 36)) for character in iban[4:] + iban[:4])
    return len(iban) >= 15 and int(digits) % 97 == 1


def _make_digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[str], bool]:
    return lambda value: min_digits <= len(_extract_digits(value)) <= max_digits


def _make_keyword_parser(
    kind: str,
    keywords: tuple[str, ...],
    value_pattern: str,
    validator: Callable[[str], bool] = bool,
) -> PiiParser:
    """Build a parser for a value that follows a lowercase, capitalised or uppercase keyword."""
    anchors = tuple(
        variant
        for keyword in keywords
        for variant in (keyword, keyword.capitalize(), keyword.upper())
    )
    pattern = re.compile(rf"(?<![^\W_])(?i:{'|'.join(keywords)})\b{value_pattern}")
    return PiiParser(kind, anchors, pattern, valid=validator)


# The kinds any PII filter is expected to detect. Order breaks ties between spans with equal starts.
BASE_PARSERS = (
    PiiParser(
        "email",
        ("@",),
        re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        _make_backward_scanner(_EMAIL_LOCAL_CHARS, 1),
    ),
    PiiParser(
        "ip",
        tuple(f"{digit}." for digit in _DIGITS),
        re.compile(r"[0-9](?:\.[0-9]+){3}"),
        _make_backward_scanner(_DIGITS, 0),
        _is_ipv4,
    ),
    PiiParser(
        "card",
        tuple(_DIGITS),
        re.compile(r"[0-9](?:[ -]?[0-9])+"),
        valid=_is_card_number,
    ),
    PiiParser(
        "phone",
        ("+",),
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        valid=_make_digit_count_validator(10, 15),
    ),
)

# Additional kinds, detected using URL schemes, keywords and stricter boundaries.
EXTENDED_PARSERS = (
    PiiParser(
        "spelled_email",
        ("[at]", "(at)", " [at] ", " (at) "),
        re.compile(
            r" ?[\[(]at[\])] ?[A-Za-z0-9-]+(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]+)+"
        ),
        _make_backward_scanner(_EMAIL_LOCAL_CHARS, 1),
    ),
    PiiParser("url_login", ("://",), re.compile(r"://(?P<value>[^\s/:@]+:[^\s/@]+)@")),
    # Card and phone numbers that the base parsers miss because other digits are adjacent to them.
    PiiParser(
        "adjacent_card",
        tuple(_DIGITS),
        re.compile(r"(?<!\w)(?:[0-9]{14,19}|[0-9]{4}(?:-[0-9]{4}){3})(?!\w)"),
        valid=_is_card_number,
    ),
    PiiParser(
        "adjacent_phone",
        ("+",),
        re.compile(r"\+[0-9]{1,3} \([0-9]{3}\) [0-9]{3}-[0-9]{4}\b"),
    ),
    _make_keyword_parser(
        "local_phone",
        _PHONE_KEYWORDS,
        r"\.?:? ?(?P<value>\(?[0-9][ ().0-9/-]{5,20}[0-9])",
        _make_digit_count_validator(7, 15),
    ),
    # Anchored on the last letter of the country code and the first check digit.
    PiiParser(
        "iban",
        tuple(letter + digit for letter in string.ascii_uppercase for digit in _DIGITS),
        re.compile(
            r"(?<=\b[A-Z])[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
        ),
        _make_backward_scanner(string.ascii_uppercase, 1),
        _is_iban,
    ),
    PiiParser(
        "ipv6",
        (":",),
        re.compile(r"(?:::?[0-9A-Fa-f]{1,4}){2,7}(?!\w)"),
        _make_backward_scanner(string.ascii_letters + _DIGITS, 4),
        _is_ipv6,
    ),
    _make_keyword_parser(
        "account",
        _ACCOUNT_KEYWORDS,
        r"(?i: no\.?| nr\.?| number)?[ :#]{1,3}(?P<value>[A-Z]{0,3}[0-9][0-9-]{4,22}[0-9])\b",
        _make_digit_count_validator(6, 20),
    ),
    _make_keyword_parser(
        "secret",
        _SECRET_KEYWORDS,
        r"""["']? ?[=:] ?["']?(?P<value>[A-Za-z0-9_+/=!@#$%&*^~-]{8,})""",
        lambda value: not value.isalpha(),
    ),
    PiiParser(
        "access_key",
        _API_KEY_PREFIXES,
        re.compile(rf"\b(?:{'|'.join(_API_KEY_PREFIXES)})[A-Za-z0-9-]{{16,}}"),
    ),
    PiiParser(
        "street_address",
        tuple(f" {suffix}" for suffix in _STREET_SUFFIXES),
        re.compile(rf" (?:{'|'.join(_STREET_SUFFIXES)})\b"),
        _find_address_start,
    ),
)
