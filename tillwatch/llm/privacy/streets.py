"""Detect English, German, French and Spanish street addresses and generate surrogates in the same format."""

from collections.abc import Iterator
from random import Random

import regex

from tillwatch.llm.privacy.names import generate_name

# Street types by language.
_ENGLISH = "Street|St|Avenue|Ave|Road|Rd|Boulevard|Blvd|Lane|Drive|Terrace"
_GERMAN = "straße|strasse|gasse|allee"
_FRENCH = "[Rr]ue|[Aa]venue|[Bb]oulevard|[Ii]mpasse"
_SPANISH = "Calle|Avenida|Paseo"

_NAME = r"\p{Lu}\p{Ll}{2,30}+"
_NUMBER = "[1-9][0-9]{0,4}"
_NO_YEAR = r"(?!(?<=\b(?i:in|since|by|until|of|the) )(?:19|20)[0-9]{2} )"

# The ``it`` group spans the house number and street name, so abbreviating the street type doesn't change the entity.
_ADDRESSES = [
    regex.compile(pattern)
    for pattern in (
        rf"\b(?=[1-9]){_NO_YEAR}(?P<it>{_NUMBER}(?: {_NAME}){{1,2}}) (?:{_ENGLISH})\b",
        rf"\b(?P<it>\p{{Lu}}\p{{Ll}}{{2,30}}(?:{_GERMAN}) {_NUMBER})(?!\d)",
        rf"\b(?P<it>{_NUMBER},? (?:{_FRENCH}) (?:de la |des? |du )?{_NAME}(?:[ -]{_NAME})?)",
        rf"\b(?:{_SPANISH}) (?:de la |del? )?(?P<it>{_NAME}(?: {_NAME})?,? {_NUMBER})(?!\d)",
    )
]
_STREET_WORD = regex.compile(rf"(?:{_ENGLISH}|{_GERMAN}|{_FRENCH}|{_SPANISH})\b")
_IDENTIFYING = regex.compile(
    rf"[0-9]+|(?!(?:{_FRENCH})\b)\p{{Lu}}\p{{Ll}}+?(?=(?:{_GERMAN})?\b)"
)

# After a street, continental European postcodes precede the town, while US and UK postcodes follow it.
_TOWN = rf"{_NAME}(?:[ -]{_NAME}){{0,2}}"
_POSTCODE = regex.compile(
    rf"(?:[a-z]| (?:{_ENGLISH})\.?)?,?\s{{1,3}}(?:(?P<it>[0-9]{{5}}) \p{{Lu}}"
    rf"|{_TOWN},? [A-Z]{{2}} (?P<it>[0-9]{{5}}(?:-[0-9]{{4}})?)\b"
    rf"|(?:{_TOWN},?\s{{1,3}})?(?P<it>[A-Z]{{1,2}}[0-9][A-Z0-9]? [0-9][A-Z]{{2}})\b)"
)


def find_street_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield the (start, end) span of each street name with a house number."""
    if _STREET_WORD.search(text):
        yield from (
            match.span("it")
            for pattern in _ADDRESSES
            for match in pattern.finditer(text)
        )


def find_postcode_after(text: str, street_end: int) -> tuple[int, int] | None:
    """Return the span of the postcode following a street, or None. Without a street, such numbers are too ambiguous."""
    match = _POSTCODE.match(text, street_end)
    return match and match.span("it")


def generate_street(original: str, attempt: int, rng: Random) -> str:
    """Generate an address with a same-length house number and a family name as the street name. Other words are kept."""

    def replace_part(match: regex.Match) -> str:
        if match[0].isdigit():
            return str(rng.randrange(10 ** (len(match[0]) - 1), 10 ** len(match[0])))
        return generate_name(match[0], "family", attempt, rng).capitalize()

    return _IDENTIFYING.sub(replace_part, original)
