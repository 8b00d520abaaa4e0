"""Text normalization and parsing. Only U+0020 counts as a space; tabs are ordinary characters."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    collate,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    split,
    translate,
    trim,
    when,
)

# Accented letters and the unaccented letters that the register treats as equivalent.
ACCENTED_CHARS = "áàâãäéèêëíìîïóòôõöúùûüçñ"
UNACCENTED_CHARS = "aaaaaeeeeiiiiooooouuuucn"

INTEGER_PATTERN = r"\A *-?[0-9]+ *\z"
DAY_FIRST_PATTERN = r"\A *([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4}) *\z"


def blank_to_null(text: Column) -> Column:
    """Replace empty or all-space text with null, leaving other values unchanged."""
    return when(rtrim(text) != "", text)


def is_blank(text: Column) -> Column:
    """Return whether text is null, empty or only spaces."""
    return blank_to_null(text).isNull()


def blank_to_empty(text: Column) -> Column:
    """Replace null or blank text with an empty string so that all blanks group together."""
    return coalesce(blank_to_null(text), lit(""))


def lower_case(value: Column) -> Column:
    """Lowercase using Unicode rules; plain ``lower`` would depend on the JVM locale."""
    return lower(collate(value.cast("string"), "UNICODE")).cast("string")


def lowered(text: Column) -> Column:
    """Lowercase text without trimming it; null if blank."""
    return lower_case(blank_to_null(text))


def _strip_accents(lowercased: Column, original: Column) -> Column:
    """Strip accents, skipping the slow ``translate`` call for ASCII-only text."""
    is_ascii = octet_length(original) == length(original)
    return when(is_ascii, lowercased).otherwise(
        translate(lowercased, ACCENTED_CHARS, UNACCENTED_CHARS)
    )


def normalize_lowercased(text: Column) -> Column:
    """Strip accents and trailing spaces from text that is already lowercased."""
    return rtrim(_strip_accents(text, text))


def fold(text: Column) -> Column:
    """Lowercase text and strip accents and trailing spaces; null if blank."""
    trimmed = rtrim(text)
    return when(trimmed != "", _strip_accents(lower_case(trimmed), text))


def words(text: Column) -> Column:
    """Split text on spaces into non-empty tokens, preserving order and duplicates."""
    return array_remove(split(text, " "), "")


def trigrams(text: Column) -> Column:
    """Return the distinct character trigrams, including those containing spaces."""
    return array_distinct(regexp_extract_all(text, lit(r"(?s)(?=(.{3}))."), 1))


def digits(text: Column) -> Column:
    """Remove everything except ASCII digits, preserving leading zeros."""
    return regexp_replace(text, "[^0-9]+", "")


def parse_integer(text: Column, sql_type: str) -> Column:
    """Parse an integer written in ASCII digits; null if malformed or out of range."""
    return when(text.rlike(INTEGER_PATTERN), trim(text).try_cast(sql_type))


def parse_date(text: Column) -> Column:
    """Parse a ``day/month/year`` date; null for other formats and invalid dates."""
    year_first = regexp_replace(text, DAY_FIRST_PATTERN, "$3-$2-$1")
    return when(text.rlike(DAY_FIRST_PATTERN), year_first.try_cast("date"))
