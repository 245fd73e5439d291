"""Reading values out of the JSON payload column `exts`.

A payload value is the string value of a top-level key when `exts` is exactly one
strict JSON object: double-quoted names and strings, no comments, no NaN, nothing
after the closing brace. A missing key, a JSON null, or any other text (empty, `null`,
an array, single quotes, truncated text) gives NULL.

The payload is parsed once per row with `from_json` into a struct of only the keys
asked for, so long unused values (traces, tags) are skipped by the tokenizer rather
than copied. A parser stops at the end of a value and ignores what follows it, so the
text is read as the first element of an array whose second one is a mark of our own:
anything between the object and the mark breaks or lengthens the array. The mark holds a
hash of the text, so that no text can bring its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MARK = "__end"

# Strict JSON: everything Jackson can relax is switched off.
_STRICT_JSON = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}


def parse_payload(exts: Column | str, keys: Sequence[str]) -> Column:
    """Parse `exts` once into an array: a struct with one string field per key, and the end mark."""
    fields = [T.StructField(k, T.StringType()) for k in [*keys, _MARK]]
    col = F.col(exts) if isinstance(exts, str) else exts
    marked = F.concat(F.lit("["), col, F.lit(f',{{"{_MARK}":"'), _text_hash(col), F.lit('"}]'))
    return F.from_json(marked, T.ArrayType(T.StructType(fields)), _STRICT_JSON)


def _text_hash(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def _valid(parsed: Column, text: Column) -> Column:
    return F.coalesce((F.size(parsed) == 2) & F.get(parsed, F.lit(0)).isNotNull()
                      & (F.get(parsed, F.lit(1))[_MARK] == _text_hash(text)), F.lit(False))


def payload_is_object(exts: Column | str = "exts") -> Column:
    """True when `exts` is exactly one strict JSON object (`{}` included); false otherwise, NULL never."""
    col = F.col(exts) if isinstance(exts, str) else exts
    return _valid(parse_payload(col, []), col)


def payload_columns(df: DataFrame, keys: Sequence[str], exts: str = "exts",
                    names: dict[str, str] | None = None) -> DataFrame:
    """Add one string column per payload key (named after the key, or `names[key]`)."""
    names = names or {}
    tmp, ok = "__payload", "__payload_ok"
    col = F.col(exts)
    # The validity flag is its own column so it is evaluated once per row, not once per key.
    out = df.withColumn(tmp, parse_payload(col, keys)).withColumn(ok, _valid(F.col(tmp), col))
    out = out.withColumns({names.get(k, k): F.when(F.col(ok), F.get(F.col(tmp), F.lit(0))[k]) for k in keys})
    return out.drop(tmp, ok)
