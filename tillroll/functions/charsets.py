"""Decode bytes using a declared character set, without raising on malformed input.

UTF-8 and Latin-1 are decoded in the JVM, as are unknown charset names, which fall back to UTF-8.
Only *uncommon* charsets, meaning all others that Python supports, need a Python worker.
"""

import codecs
import encodings
import pkgutil
from encodings.aliases import aliases

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    lit,
    lower,
    make_valid_utf8,
    regexp_replace,
    split,
    trim,
    udf,
    when,
)

DEFAULT_CHARSET = "UTF-8"

_CODECS = {
    name: name for _, name, _ in pkgutil.iter_modules(encodings.__path__)
} | aliases
_LATIN_1_ALIASES = [name for name, codec in _CODECS.items() if codec == "latin_1"]
_UNCOMMON_CHARSETS = [
    name for name, codec in _CODECS.items() if codec not in ("latin_1", "utf_8")
]


def is_uncommon_charset(charset: Column) -> Column:
    """Check whether the charset is known to Python but unsupported by :func:`decode_common`."""
    return _is_one_of(charset, _UNCOMMON_CHARSETS)


def decode_common(data: Column, charset: Column) -> Column:
    """Decode as Latin-1 if declared, otherwise as UTF-8, replacing invalid bytes with U+FFFD."""
    as_utf_8 = make_valid_utf8(data.cast("string"))
    return when(
        _is_one_of(charset, _LATIN_1_ALIASES), F.decode(data, "ISO-8859-1")
    ).otherwise(as_utf_8)


def decode_any(data: Column, charset: Column) -> Column:
    """Decode any charset, sending bytes to the Python worker only for uncommon charsets."""

    @udf("string", useArrow=True)
    def decode(content: bytes | None, encoding: str | None) -> str | None:
        if content is None:
            return None
        try:
            text = bytes(content).decode(encoding, "replace")
        except (LookupError, ValueError):
            return None
        return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")

    return coalesce(
        decode(when(is_uncommon_charset(charset), data), charset),
        decode_common(data, charset),
    )


def decode_as(data: Column, charset: str) -> Column:
    """Decode using a fixed charset, in the JVM where possible."""
    encoding = codecs.lookup(charset).name
    return (decode_common if encoding in ("utf-8", "iso8859-1") else decode_any)(
        data, lit(encoding)
    )


def is_line_splittable(charset: str) -> bool:
    """Check whether raw bytes can be split on LF (false for UTF-16). Raises on an unknown charset."""
    return codecs.lookup(charset).decode(b"\n", "replace")[0] == "\n"


def _is_one_of(charset: Column, names: list[str]) -> Column:
    normalized_name = regexp_replace(lower(trim(charset)), "[^0-9a-z.]+", "_")
    return array_contains(split(lit(" ".join(names)), " "), normalized_name)
