"""Text normalisation: whitespace, case, Unicode form and test codes."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from weirline.functions.building import any_of

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Padding that is safe to strip from a test code: leading zeros of an integer, and one trailing ".0".
CODE_PADDING_PATTERN = r"\A0+(?=[0-9]+(?:\.0)?$)|\.0$"

# Upper-casing then lower-casing matches Unicode case folding with three exceptions: dotless i is preserved
# (using a noncharacter as a placeholder), final sigma becomes sigma, and Cherokee folds to upper case.
_DOTLESS_I, _NONCHARACTER = "\u0131", "\ufdd0"
_CHEROKEE = "".join(map(chr, range(0x13A0, 0x13F6)))


def stripped(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace. Nulls are preserved, and whitespace-only text becomes empty."""
    # Trimming a character set decodes the whole value, so it is skipped when both ends are visible ASCII.
    last_byte = F.substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(b"!", b"~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def empty_as_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def is_non_empty(text: Column) -> Column:
    """Check whether already trimmed text is neither null nor empty. Never returns null."""
    return text.isNotNull() & (text != "")


def contains_any(lower_text: Column, substrings: Iterable[str]) -> Column:
    """Check whether lower-cased text contains any of the literal substrings, ignoring their case."""
    return any_of(
        lower_text.contains(substring)
        for substring in sorted({substring.lower() for substring in substrings})
    )


def _is_ascii(text: Column) -> Column:
    return F.length(text) == F.octet_length(text)


def case_folded(text: Column) -> Column:
    """Apply full Unicode case folding, under which 'ß' equals 'SS' and the micro sign equals mu."""
    upper_text = F.upper(F.translate(text, _DOTLESS_I, _NONCHARACTER))
    lower_text = F.lower(F.replace(upper_text, F.lit("\u1e9e"), F.lit("SS")))
    return F.translate(
        lower_text,
        _NONCHARACTER + "\u03c2" + _CHEROKEE.lower(),
        _DOTLESS_I + "\u03c3" + _CHEROKEE,
    )


def name_key(name: Column) -> Column:
    """Build a matching key for a test name by trimming, collapsing whitespace and case folding."""
    has_irregular_whitespace = any_of(
        [
            name.startswith(" "),
            name.endswith(" "),
            *(name.contains(sep) for sep in ("  ", *"\t\n\x0b\x0c\r")),
        ]
    )
    single_spaced = F.trim(F.regexp_replace(name, f"[{WHITE_SPACE}]+", " "))
    return F.when(_is_ascii(name) & ~has_irregular_whitespace, F.lower(name)).otherwise(
        case_folded(single_spaced)
    )


def normalised_code(code: Column) -> Column:
    """Remove padding from a trimmed test code: '0061' and '61.0' become '61'; '61.00' and '0A1' are unchanged."""
    return F.regexp_replace(code, CODE_PADDING_PATTERN, "")


def composed(text: Column) -> Column:
    """Normalise text to Unicode NFC using the ICU library that ships with Spark.

    Spark treats a reflective call as non-deterministic, so select the result before joining or aggregating on it.
    """
    nfc_text = F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False)
    )
    return F.when(~_is_ascii(text), nfc_text).otherwise(text)
