"""Column expressions that decode CSV bytes and parse them into records and fields.

Spark's CSV reader is unsuitable here: it maps columns by position and uses one encoding for all files
in a read, renames duplicate headers, and can't split files with multiline fields.
"""

import codecs

from pyspark.sql import Column
from pyspark.sql import functions as F

UTF_8, LATIN_1 = "utf-8-sig", "latin-1"

# Only a leading quote opens a quoted field; elsewhere it is literal text. So is a carriage return without a line feed.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_RECORD_PATTERN = rf'(?:[^"\r\n]++|(?<![^,\n]){_QUOTED_PATTERN}|"|\r(?!\n))++'
_FIELD_PATTERN = rf",((?:{_QUOTED_PATTERN})?+[^,]*+)"


def build_decoding_table(encoding: str) -> str:
    """Build a byte-to-character table for `encoding`. Undefined bytes fall back to Latin-1."""
    try:
        decoder = codecs.getincrementaldecoder(encoding)
    except LookupError as error:
        raise ValueError(f"{encoding!r} is not a known character set") from error
    characters = [decoder("replace").decode(bytes([byte])) for byte in range(256)]
    if any(len(character) != 1 for character in characters) or characters[:128] != list(
        map(chr, range(128))
    ):
        raise ValueError(f"{encoding!r} is not a single-byte extension of ASCII")
    return "".join(
        chr(byte) if character == "\ufffd" else character
        for byte, character in enumerate(characters)
    )


def detect_encoding(content: Column, fallback: str = LATIN_1) -> Column:
    """Return UTF-8 if all of `content` is valid UTF-8, otherwise `fallback`.

    Checking only a prefix would corrupt later non-ASCII characters, such as the micro sign in a unit.
    """
    return F.when(F.is_valid_utf8(content.cast("string")), UTF_8).otherwise(fallback)


def decode_bytes(content: Column, encoding: Column, fallback: str = LATIN_1) -> Column:
    """Decode bytes as UTF-8 or as the single-byte `fallback`, depending on `encoding`."""
    text = F.decode(content, "ISO-8859-1")
    if replacements := {
        chr(byte): character
        for byte, character in enumerate(build_decoding_table(fallback))
        if character != chr(byte)
    }:
        text = F.translate(text, "".join(replacements), "".join(replacements.values()))
    return F.when(encoding == UTF_8, content.cast("string")).otherwise(text)


def decode_file_text(
    content: Column, encoding: Column, fallback: str = LATIN_1
) -> Column:
    """Decode bytes from the start of a file, stripping any UTF-8 byte-order mark (BOM)."""
    has_bom = (encoding == UTF_8) & F.startswith(content, F.lit(codecs.BOM_UTF8))
    without_bom = F.when(
        has_bom, F.substr(content, F.lit(len(codecs.BOM_UTF8) + 1))
    ).otherwise(content)
    return decode_bytes(without_bom, encoding, fallback)


def split_records(text: Column) -> Column:
    """Split CSV text into records without line terminators. Empty lines are skipped."""
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, ",")
    )


def unquote_field(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape doubled quotes."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
        field
    )


def parse_header(text: Column) -> Column:
    """Return the column names in the first record, including duplicates, or null if there is no record."""
    header = F.regexp_extract(text, _RECORD_PATTERN, 0)
    return F.when(
        header != "",
        F.transform(split_fields(header), lambda field: unquote_field(field)),
    )
