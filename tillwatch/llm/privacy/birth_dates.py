"""Detect numeric dates of birth, generate surrogates, and format them to match the original."""

import datetime as dt
from collections.abc import Iterator
from random import Random

import regex

# Cue phrases that precede a date of birth in English, German, French and Spanish.
_CUES = "born(?: on)?|date of birth|birth ?date|dob|geboren am|geburtsdatum|née? le|nacid[oa] el|fecha de nacimiento"

_YEAR = "(?P<year>(?:19|20)[0-9]{2})"
_MONTH = "(?P<month>1[0-2]|0?[1-9])"
_DAY = "(?P<day>[0-3]?[0-9])"

# Slash-separated dates are parsed month-first, unless the first field isn't a valid month.
_DATE = regex.compile(
    rf"(?<!\d)(?:{_YEAR}[-/.]{_MONTH}[-/.]{_DAY}|{_MONTH}/{_DAY}/{_YEAR}|{_DAY}[-/.]{_MONTH}[-/.]{_YEAR})(?!\d)"
)
_ENDS_IN_CUE = regex.compile(rf"(?ir)\b(?:{_CUES}):? +")

# Maximum shift from the original year. The limit grows by one after each collision.
_MAX_YEAR_SHIFT = 3


def find_birth_dates(text: str) -> Iterator[tuple[int, int, str]]:
    """Yield (start, end, ISO date) for each valid date that follows a cue phrase. Other dates aren't treated as PII."""
    for match in _DATE.finditer(text):
        if _ENDS_IN_CUE.match(text, 0, match.start()):
            try:
                date = dt.date(*map(int, match.group("year", "month", "day")))
            except ValueError:
                continue
            yield *match.span(), date.isoformat()


def generate_birth_date(original: str, attempt: int, rng: Random) -> str:
    """Generate a date in a nearby year. Its day is 12 or less only if the original's is, so both parse the same way."""
    original_date = dt.date.fromisoformat(original)
    max_shift = _MAX_YEAR_SHIFT + attempt
    day = rng.randint(13, 28) if original_date.day > 12 else rng.randint(1, 12)
    return dt.date(
        original_date.year + rng.randint(-max_shift, max_shift), rng.randint(1, 12), day
    ).isoformat()


def format_date_like(mention: str, iso_date: str) -> str:
    """Format a date with the mention's field order, separators and zero padding."""
    match = _DATE.fullmatch(mention)
    date = dt.date.fromisoformat(iso_date)
    width = min(len(match["month"]), len(match["day"]))
    for field in sorted(match.groupdict(), key=match.start, reverse=True):
        mention = f"{mention[: match.start(field)]}{getattr(date, field):0{width}}{mention[match.end(field) :]}"
    return mention
