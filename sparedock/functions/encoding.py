"""Decode bytes in encodings that Spark's ``decode`` does not support or fails on."""

from __future__ import annotations

import codecs
from functools import cache

from sparedock.functions.sql import literal

DEFAULT_ENCODING = "cp1252"


def is_utf8(encoding: str) -> bool:
    return codecs.lookup(encoding).name == "utf-8"


@cache
def code_page(encoding: str) -> str:
    """Return the 256 characters of a single-byte encoding, with U+FFFD for undefined bytes."""
    characters = [
        codecs.getincrementaldecoder(encoding)("replace").decode(bytes([byte]))
        for byte in range(256)
    ]
    if any(len(character) != 1 for character in characters) or characters[:128] != list(
        map(chr, range(128))
    ):
        raise ValueError(
            f"{encoding!r} is neither UTF-8 nor a single-byte extension of ASCII"
        )
    return "".join(characters)


def decode_latin1(content: str) -> str:
    """Decode bytes as Latin-1, mapping each byte to the code point with the same value."""
    return f"decode({content}, 'ISO-8859-1')"


def partially_decode(content: str, encoding: str) -> str:
    """Apply the cheap first decoding pass, after which all ASCII characters, including line endings, are correct."""
    return (
        f"make_valid_utf8(CAST({content} AS string))"
        if is_utf8(encoding)
        else decode_latin1(content)
    )


def finish_decoding(partial_text: str, encoding: str) -> str:
    """Apply the second decoding pass, translating the characters where the encoding differs from Latin-1.

    ``translate`` is slow and few lines need it, so this is best applied per line.
    """
    if is_utf8(encoding):
        return partial_text
    char_map = {
        chr(byte): character
        for byte, character in enumerate(code_page(encoding))
        if chr(byte) != character
    }
    if not char_map:
        return partial_text
    from_chars = "".join(char_map)
    to_chars = "".join(char_map.values())
    translated = (
        f"translate({partial_text}, {literal(from_chars)}, {literal(to_chars)})"
    )
    return f"IF({partial_text} RLIKE {literal(f'[{from_chars}]')}, {translated}, {partial_text})"
