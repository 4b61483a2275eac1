"""Column expressions for blank checks, text normalization, tokenization and string arrays."""

import json
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    arrow_udf,
    btrim,
    coalesce,
    concat_ws,
    from_json,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    sha2,
    trim,
    unhex,
)

# Unicode whitespace plus the separators U+001C to U+001F, for use inside a regex character class.
WHITESPACE_CHARS = r"\p{IsWhite_Space}\x1c-\x1f"
WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def has_text(text: Column | str) -> Column:
    """Return false for null, empty or whitespace-only text. `trim` would only handle spaces."""
    return coalesce(regexp_like(text, lit(f"[^{WHITESPACE_CHARS}]")), lit(False))


def has_elements(values: Column | str) -> Column:
    """Return false for a null or empty array. Null and blank elements still count as elements."""
    return coalesce(array_size(values) > 0, lit(False))


def distinct_non_blank(values: Column | str) -> Column:
    """Return the distinct non-blank elements in order. A null array becomes an empty array."""
    return coalesce(array_distinct(F.filter(values, has_text)), array())


def string_array_literal(values: Sequence[str]) -> Column:
    """Build a constant string array that is a single plan node, regardless of its length."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def digest(text: Column | str) -> Column:
    """Return the binary SHA-256 hash, for comparing long strings without shuffling them."""
    return unhex(sha2(text, 256))


def trim_whitespace(text: Column | str) -> Column:
    """Strip spaces, tabs and line breaks from both ends."""
    return btrim(text, lit(" \t\r\n"))


def replace_whitespace(text: Column | str, replacement: str) -> Column:
    """Replace each run of whitespace with `replacement`."""
    return regexp_replace(text, f"[{WHITESPACE_CHARS}]+", replacement)


def plain_name(name: Column | str) -> Column:
    """Normalize a name by stripping accents, lowercasing and collapsing whitespace."""

    # Spark has no built-in Unicode normalization. The UDF is nested so that it is pickled by value.
    @arrow_udf("string")
    def normalize_nfd(names: pa.Array) -> pa.Array:
        return pc.utf8_normalize(names, "NFD")

    unaccented = regexp_replace(normalize_nfd(name), r"\p{Mn}", "")
    return trim(replace_whitespace(lower(unaccented), " "))


def words(*columns: Column | str) -> Column:
    """Tokenize into lowercase alphanumeric words, keeping duplicates. Nulls yield no tokens."""
    return regexp_extract_all(lower(concat_ws(" ", *columns)), lit(WORD_PATTERN), 0)
