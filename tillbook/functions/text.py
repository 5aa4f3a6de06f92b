"""Unicode-aware trimming, case conversion and dictionary lookups."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# All Unicode whitespace characters; the ideographic space U+3000 has the highest code point.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_ASCII_WHITE_SPACE = "".join(filter(str.isascii, WHITE_SPACE))

_CASED_LETTER = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace. Unlike ``trim``, this covers tabs, line breaks and no-break spaces."""
    # Searching the full character list is slow, so use the short ASCII list for ASCII-only text.
    is_ascii = F.length(text) == F.octet_length(text)
    return F.btrim(text, F.when(is_ascii, _ASCII_WHITE_SPACE).otherwise(WHITE_SPACE))


def strip_and_lower(text: Column) -> Column:
    """Normalise text for comparison by stripping and lower-casing it."""
    return F.lower(strip(text))


def title_case(text: Column) -> Column:
    """Capitalise every run of cased letters: ``o'neil 4k t-shirt`` becomes ``O'Neil 4K T-Shirt``.

    ``initcap`` only treats spaces as word boundaries, so a temporary space is inserted before each run. Unlike
    splitting into an array of words, this keeps the expression eligible for code generation.
    """
    spaced = F.regexp_replace(text, f"{_CASED_LETTER}+", " $0")
    # U+0149 is the only letter whose title-case form starts with an uncased character.
    title_cased = F.regexp_replace(
        F.initcap(spaced), rf" (?={_CASED_LETTER}|\x{{02BC}}N)", ""
    )
    # Fast path: most labels contain only ASCII letters and spaces, which ``initcap`` handles correctly.
    return F.when(text.rlike(r"\A[A-Za-z ]*\z"), F.initcap(text)).otherwise(title_cased)


def capitalize(text: Column) -> Column:
    """Capitalise the first character and lower-case the rest: ``IN STORE`` becomes ``In store``."""
    first_char = F.substring(text, 1, 1)
    # Lower-case the whole string because the form of a Greek sigma depends on the preceding letter.
    return F.concat(
        F.initcap(first_char),
        F.substr(F.lower(text), F.length(F.lower(first_char)) + 1),
    )


def plain_name(text: Column) -> Column:
    """Lower-case a name, replace each run of non-alphanumeric characters with one space, and trim the result."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{Nd}]+", " "))


def look_up(text: Column, mapping: Mapping[str, str]) -> Column:
    """Look up ``text`` in a small constant mapping, returning null if there is no exact match."""
    map_col = F.create_map(
        *(F.lit(part) for entry in mapping.items() for part in entry)
    )
    return F.try_element_at(map_col.cast("map<string, string>"), text)
