"""Column expressions for tokenising raw messages and parsing numeric fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_NUMBER = r"^[+-]?+(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
SMALL_INTEGER = r"^[0-9]{1,9}\z"


def split_at(text: Column, separator: str) -> Column:
    """Split on the given separator (a comma, space or colon) and drop trailing empty tokens.

    An empty string yields one empty token, a string of only separators yields an empty array, and null stays null.
    """
    trimmed = F.regexp_replace(text, rf"(?<!{separator}){separator}++\z", "")
    return (
        F.when(~text.endswith(separator), F.split(text, separator))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, separator))
    )


def comma_fields(text: Column) -> Column:
    """Split an order message into comma-separated fields, without trimming whitespace or handling quotes."""
    return split_at(text, ",")


def log_tokens(text: Column) -> Column:
    """Tokenise an account log line by splitting on commas, then spaces, then colons.

    Each stage drops its own trailing empty tokens, so 'a: b' has two tokens and 'a, b' has three. Most lines
    have no trailing separator at any stage and take a single-split path, which is several times faster.
    """
    words = F.flatten(
        F.transform(comma_fields(text), lambda field: split_at(field, " "))
    )
    staged_tokens = F.flatten(F.transform(words, lambda word: split_at(word, ":")))

    comma = F.lit(",")
    normalised = F.replace(F.replace(text, F.lit(" "), comma), F.lit(":"), comma)
    has_trailing_separator = (
        text.contains(" ,")
        | text.contains(":,")
        | text.contains(": ")
        | normalised.endswith(",")
    )
    return F.when(has_trailing_separator, staged_tokens).otherwise(
        F.split(normalised, ",")
    )


def host_tokens(text: Column) -> Column:
    """Split a host metrics line on spaces and drop empty tokens. Tabs are not separators."""
    return F.array_remove(F.split(text, " "), "")


def finite_number(token: Column) -> Column:
    """Parse a decimal number as a double; return null for headers, NaN, inf, decimal commas and overflows."""
    number = token.try_cast("double")
    return F.when((F.abs(number) < float("inf")) & token.rlike(DECIMAL_NUMBER), number)


def small_integer(token: Column) -> Column:
    """Parse one to nine ASCII digits as an int; return null for anything else."""
    return F.when(token.rlike(SMALL_INTEGER), token.try_cast("int"))
