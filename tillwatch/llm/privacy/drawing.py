"""Generate an entity's surrogate from a secret key and format it to match each mention."""

import hmac
import ipaddress
import string
import unicodedata
from random import Random

from tillwatch.llm.privacy.birth_dates import format_date_like, generate_birth_date
from tillwatch.llm.privacy.entities import iban_remainder
from tillwatch.llm.privacy.names import (
    generate_name,
    to_feminine,
    to_masculine,
    detect_script,
)
from tillwatch.llm.privacy.streets import generate_street

# After this many collisions, assume the format's value space is nearly exhausted and widen it.
_STRICT_ATTEMPTS = 24


def generate_surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate a normalized value of the same kind, format and script. It can't be predicted without the key."""
    rng = Random(hmac.digest(key, f"{kind}\n{attempt}\n{value}".encode(), "sha256"))
    expansion = attempt // _STRICT_ATTEMPTS
    if kind.endswith("_name"):
        return generate_name(value, kind.removesuffix("_name"), attempt, rng)
    if kind == "street":
        return generate_street(value, attempt, rng)
    if kind == "birth_date":
        return generate_birth_date(value, attempt, rng)
    if kind == "postcode":
        return _randomize_characters(value.lower() + "0" * expansion, rng).upper()
    if kind == "mac":
        # The first byte marks the address as locally administered, so it can't match a vendor prefix.
        return f"{rng.getrandbits(6) << 2 | 2:02x}{rng.getrandbits(40):010x}"
    if kind == "email":
        address, _, tld = value.rpartition(".")
        return f"{_randomize_characters('x' * expansion + address, rng)}.{tld}"
    if kind == "ipv4":
        octet_ranges = {1: (1, 9), 2: (10, 99), 3: (100, 223)}
        return ".".join(
            str(rng.randint(*((1, 254) if expansion else octet_ranges[len(octet)])))
            for octet in value.split(".")
        )
    if kind == "ipv6":
        groups = (
            "".join(rng.choices("123456789abcdef", k=len(group)))
            for group in value.split(":")
        )
        return str(
            ipaddress.IPv6Address(
                rng.getrandbits(128) if expansion else ":".join(groups)
            )
        )
    if kind == "iban":
        account = _randomize_characters(
            value[4:].lower() + "0" * expansion, rng
        ).upper()
        return (
            f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{account}'):02}{account}"
        )
    if kind == "card":
        # Keep the first digit, which identifies the card network. The result passes Luhn exactly when the original does.
        payload = value[0] + _randomize_characters(value[2:] + "0" * expansion, rng)
        return payload + str(
            (luhn_remainder(value) - luhn_remainder(payload + "0")) % 10
        )
    first_digit = "0" if value[0] == "0" else rng.choice("2345678")
    return first_digit + _randomize_characters(value[1:] + "0" * expansion, rng)


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 if the check digit is valid."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + position % 2), 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
    )


def _randomize_characters(value: str, rng: Random) -> str:
    return "".join(rng.choice(_replacement_alphabet(character)) for character in value)


def _replacement_alphabet(character: str) -> str:
    """Return the lowercase characters that can replace ``character``. Punctuation maps to itself."""
    for alphabet in (string.digits, "aeiou", "bcdfghjklmnpqrstvwxyz"):
        if character in alphabet:
            return alphabet
    return (
        detect_script(character).syllables.replace(" ", "")
        if character.isalnum()
        else character
    )


def format_like_mention(mention: str, kind: str, surrogate: str) -> str:
    """Format a surrogate to match the mention's punctuation, digit script, case and grammatical gender."""
    if kind == "street":
        return surrogate
    if kind == "birth_date":
        return format_date_like(mention, surrogate)
    if kind in ("card", "phone", "ssn", "iban", "mac", "postcode"):
        new_chars = iter(surrogate.upper() if mention.isupper() else surrogate)
        return "".join(
            _match_digit_script(old, next(new_chars)) if old.isalnum() else old
            for old in mention
        ) + "".join(new_chars)
    if kind == "family_name" and to_masculine(mention.lower()) != mention.lower():
        surrogate = to_feminine(surrogate)
    if mention.isupper():
        return surrogate.upper()
    return surrogate.capitalize() if mention[0].isupper() else surrogate


def _match_digit_script(old: str, new: str) -> str:
    return new if old.isascii() else chr(ord(old) - unicodedata.decimal(old) + int(new))
