"""Detect personal data (PII) in text.

Each *mention* refers to an *entity*, identified by a kind and a normalized value. Mentions of the same entity may
differ in case, punctuation or digit script and still get the same surrogate.
"""

import ipaddress
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import regex

from tillwatch.llm.privacy.birth_dates import find_birth_dates
from tillwatch.llm.privacy.names import (
    DEPARTMENTS,
    GENDER_BY_NAME,
    PARTICLES,
    PARTICLES_AFTER_TITLES,
    SCRIPTS,
    TITLES,
    UNKNOWN,
    infer_gender,
    to_masculine,
)
from tillwatch.llm.privacy.streets import find_postcode_after, find_street_spans


class Mention(NamedTuple):
    start: int
    end: int
    kind: str
    value: str


_HAN = SCRIPTS["CJK"]
_HAN_TITLES = "先生|女士"
_HAN_NAME = f"({_HAN.family})(?:({_HAN.female} {_HAN.male})|{_HAN_TITLES})".replace(
    " ", "|"
)
_SPACED_TITLES = "|".join(title for title in TITLES if title not in _HAN_TITLES)
_GIVEN = "|".join(
    form
    for name in GENDER_BY_NAME
    if name.islower()
    for form in (name.title(), name.upper())
)
_PARTICLE, _TITLED_PARTICLE = (
    f"(?:(?:{'|'.join(words)}) )?" for words in (PARTICLES, PARTICLES_AFTER_TITLES)
)

# Cheap RE2 prefilter that matches every text containing a mention, with few false positives.
MENTION_PREFILTER = rf"[@\p{{Nd}}]|::|(?:[0-9A-Fa-f]+:){{5}}|(?:{_SPACED_TITLES}|{_GIVEN})\.? +{_TITLED_PARTICLE}\p{{Lu}}|{_HAN_NAME}"

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"

# Only the ``it`` group is replaced, so phone numbers keep their country code. Earlier kinds take precedence on ties.
_PATTERNS = {
    "email": r"(?<![\w.%+-])[.%+-]*+(?P<it>\w[\w.%+-]*+@[\w-]++(?:\.[\w-]*\w)+)",
    "iban": r"\b(?P<it>[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?))\b",
    "card": r"(?<![A-Za-z\d])(?<!\d\.)"
    r"(?P<it>\d{13,19}|\d{4}([ -])\d{4}\2\d{4}\2\d{4}|\d{4}([ -])\d{6}\3\d{5})(?![A-Za-z\d])",
    "ssn": r"(?<![A-Za-z\d-])(?P<it>\d{3}-\d{2}-\d{4})(?![A-Za-z\d]|-\d)",
    "ipv4": rf"(?<![A-Za-z\d])(?<!\d\.)(?P<it>{_OCTET}(?:\.{_OCTET}){{3}})(?!\.?\d)",
    "ipv6": r"(?<![\w:])(?P<it>[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){1,6}:[0-9A-Fa-f]{1,4})(?![\w:])",
    "mac": r"(?<![\w:-])(?P<it>[0-9A-Fa-f]{2}([:-])(?:[0-9A-Fa-f]{2}\2){4}[0-9A-Fa-f]{2})(?![:-]?\w)",
    "phone": r"(?<![A-Za-z\d])(?:\+(?:[17]|\d{2,3}(?=[ .(-])|\d\d)[ .-]?"
    r"(?P<it>\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}|(?:\(\d{1,4}\)|\d)(?:[ .-]?\d){6,10})"
    r"|(?P<it>(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}))(?!\d)",
}
_STRUCTURED = {kind: regex.compile(pattern) for kind, pattern in _PATTERNS.items()}

# Runs of words containing a digit, at sign or colon. The patterns above are only applied within these spans.
_IDENTIFIER_CANDIDATE = regex.compile(
    r"(?<!\S)(?:[^\s\d@:]*+[\d@:]\S*+(?: [A-Z]{4}\b)*+ ?)++"
)

_CAPITALIZED = (
    r"(?=[\p{Latin}\p{Cyrillic}\p{Greek}])\p{Lu}(?:['’]\p{Lu})?[\p{L}\p{M}]++"
)
_NAME_WORD = regex.compile(rf"\b{_CAPITALIZED}")
_NAME_PAIR = regex.compile(rf"\b({_CAPITALIZED})(?= ({_CAPITALIZED}))")
_INITIALS = r"(?:\p{Lu}\.[ -]?){0,3}"
_PERSON = regex.compile(
    rf"\b(?:(?P<title>{_SPACED_TITLES})\.? ++){{1,3}}+{_INITIALS}{_TITLED_PARTICLE}"
    rf"(?P<names>{_CAPITALIZED}(?:[ -]{_INITIALS}{_PARTICLE}{_CAPITALIZED}){{0,2}})"
    rf"|\b(?P<names>(?:{_GIVEN})(?:[ -](?:{_GIVEN}))? {_INITIALS}{_PARTICLE}{_CAPITALIZED}(?:-{_CAPITALIZED})?)"
)
_HAN_PERSON = regex.compile(_HAN_NAME)


def find_mentions(text: str) -> list[Mention]:
    """Return the mentions in a text from left to right. Overlaps resolve to the earliest start, then the longest span."""
    identifiers = list(_find_identifiers(text))
    email_local_parts = {
        _normalize_name(m.value.partition("@")[0])
        for m in identifiers
        if m.kind == "email"
    }
    mentions: list[Mention] = []
    for mention in sorted(
        [*identifiers, *_find_name_mentions(text, email_local_parts)],
        key=lambda m: (m.start, -m.end),
    ):
        if not mentions or mentions[-1].end <= mention.start:
            mentions.append(mention)
    return mentions


def iban_remainder(iban: str) -> int:
    """Return the IBAN checksum modulo 97, which is 1 if the check digits are valid."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _find_identifiers(text: str) -> Iterator[Mention]:
    for candidate in _IDENTIFIER_CANDIDATE.finditer(text):
        for kind, pattern in _STRUCTURED.items():
            for match in pattern.finditer(text, *candidate.span()):
                if value := _normalize_entity(kind, match["it"]):
                    yield Mention(*match.span("it"), kind, value)
    yield from (
        Mention(start, end, "birth_date", date)
        for start, end, date in find_birth_dates(text)
    )
    for start, end in find_street_spans(text):
        yield Mention(start, end, "street", text[start:end])
        if span := find_postcode_after(text, end):
            yield Mention(
                *span, "postcode", "".join(filter(str.isalnum, text[slice(*span)]))
            )


def _normalize_entity(kind: str, written: str) -> str | None:
    """Return the normalized value, or None if the matched text fails validation for its kind."""
    if kind == "email":
        return written.lower()
    if kind == "iban":
        return (
            written.replace(" ", "")
            if iban_remainder(written.replace(" ", "")) == 1
            else None
        )
    if kind == "ipv4":
        return ".".join(str(int(octet)) for octet in written.split("."))
    if kind == "ipv6":
        try:
            return str(ipaddress.IPv6Address(written))
        except ValueError:
            return None
    if kind == "mac":
        return "".join(filter(str.isalnum, written.lower()))
    digits = "".join(
        str(unicodedata.decimal(character))
        for character in written
        if character.isdecimal()
    )
    # For lengths other than 16, only the leading network digit distinguishes a card from a timestamp or an ISBN.
    return (
        None
        if kind == "card" and len(digits) != 16 and digits[0] not in "23456"
        else digits
    )


def _normalize_name(written: str) -> str:
    """Lowercase a name and strip accents, digits and punctuation for matching against email addresses."""
    return "".join(filter(str.isalpha, unicodedata.normalize("NFD", written.lower())))


def _find_people(
    text: str, email_local_parts: set[str]
) -> Iterator[tuple[list[str], str]]:
    """Yield the lowercase words of each person's name and the gender implied by their title.

    A person is detected by a title, a common given name, or an email address derived from their name.
    """
    for person in _PERSON.finditer(text):
        words = [
            word.lower()
            for word in _NAME_WORD.findall(person["names"])
            if word not in TITLES
        ]
        yield words, max(
            (TITLES[title] for title in person.captures("title")), default=UNKNOWN
        )
    for pair in _NAME_PAIR.findall(text) if email_local_parts else ():
        given, family = map(_normalize_name, pair)
        if family not in DEPARTMENTS and email_local_parts & {
            given + family,
            given[0] + family,
            family + given,
        }:
            yield [word.lower() for word in pair if word not in TITLES], UNKNOWN


def _find_name_mentions(text: str, email_local_parts: set[str]) -> Iterator[Mention]:
    """Yield name mentions. Once a person is detected, each part of their name is matched throughout the text."""
    entity_by_word: dict[str, tuple[str, str]] = {}
    for words, gender in _find_people(text, email_local_parts):
        for position, word in enumerate(words, 1):
            if word in GENDER_BY_NAME and (position < len(words) or len(words) == 1):
                entity_by_word.setdefault(word, (f"{GENDER_BY_NAME[word]}_name", word))
            elif position == 1 < len(words):
                entity_by_word.setdefault(
                    word, (f"{gender or infer_gender(word)}_name", word)
                )
            else:
                entity_by_word.setdefault(word, ("family_name", to_masculine(word)))
    for word in _NAME_WORD.finditer(text) if entity_by_word else ():
        if entity := entity_by_word.get(word[0].lower()):
            yield Mention(*word.span(), *entity)

    for person in () if text.isascii() else _HAN_PERSON.finditer(text):
        yield Mention(*person.span(1), "family_name", person[1])
        if person[2]:
            yield Mention(
                *person.span(2), f"{GENDER_BY_NAME[person[2]]}_name", person[2]
            )
