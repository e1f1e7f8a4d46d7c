"""Turning raw feed text into typed rows.

Every parser here is a projection of built-in expressions over the raw column, so it is a
narrow, codegen-friendly step that can run on a batch DataFrame or a stream alike. Parsers
add a reason column instead of failing, which lets one pass split accepted rows from a
quarantine of rejected ones.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions.numbers import is_strict_int, strict_int
from ..functions.text import array_item, strip_quotes

REASON = "reason"


def _literal_split(col: Column, sep: str) -> Column:
    """Split at every literal ``sep``, keeping empty and trailing fields."""
    return F.split(col, re.escape(sep), -1)


_FIELD_PATTERNS = {"text": None, "int32": "-?[0-9]+", "int64": "-?[0-9]+"}
_CAST = {"int32": "int", "int64": "bigint"}


def _line_pattern(sep: str, fields: list[tuple[str, str]]) -> str:
    """Anchored pattern of a well-formed line: the declared fields, then anything after a separator."""
    s = re.escape(sep)
    text = f"[^{s}]*" if len(sep) == 1 else "(?:(?!" + s + ").)*"
    parts = [_FIELD_PATTERNS[kind] or text for _, kind in fields]
    return "(?s)^" + s.join(parts) + f"(?:{s}.*)?\\z"


def split_records(df: DataFrame, value: str, sep: str, fields: list[tuple[str, str]]) -> DataFrame:
    """Positional typing of delimited lines without CSV quoting.

    ``fields`` is a list of ``(name, kind)`` with kind ``text``, ``int32`` or ``int64``.
    Fields past the declared ones are ignored. Adds the typed columns and ``reason``:
    ``empty`` for a NULL or empty line, ``too_few_fields``, ``bad_number`` for a numeric
    field that is not exactly ``-?[0-9]+`` within range, or NULL for a good line.

    One anchored regular expression checks the shape of the whole line and one split
    yields the fields; only the range check needs a cast per numeric field.
    """
    raw = F.col(value)
    parts = _literal_split(raw, sep)
    typed, in_range = {}, F.lit(True)
    for i, (name, kind) in enumerate(fields):
        item = array_item(parts, i + 1)
        typed[name] = item if kind == "text" else item.try_cast(_CAST[kind])
        if kind != "text":
            in_range = in_range & typed[name].isNotNull()
    well_formed = raw.rlike(_line_pattern(sep, fields)) & in_range
    reason = (F.when(raw.isNull() | (raw == ""), F.lit("empty"))
              .when(F.size(parts) < len(fields), F.lit("too_few_fields"))
              .when(~well_formed, F.lit("bad_number")))
    return df.withColumns({**typed, REASON: reason})


LEDGER_FIELDS = [("account", "text"), ("created_on", "int32"), ("bill_date", "int32"), ("amount", "int64")]


def parse_ledger_lines(df: DataFrame, value: str = "value", sep: str = ",") -> DataFrame:
    """Ledger lines ``account,created_on,bill_date,amount`` as typed columns plus ``reason``."""
    return split_records(df, value, sep, LEDGER_FIELDS)


# ---------------------------------------------------------------------------------------
# CSV lines (comma separated, each field optionally wrapped in double quotes)

#: A separator and its field, which is quoted as a whole or ends at the next separator.
CSV_FIELD = r'(?s),("(?:[^"]|"")*+"(?=,|\z)|[^,]*)'

BILL_FIELDS = ["company_id", "create_at", "bill_date", "end_amt"]


def _csv_parts(line: Column) -> Column:
    """The fields of a line, still quoted; only lines with quotes need more than a split."""
    quoted = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD), F.lit(1))
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, ",", -1))


def _csv_field(parts: Column, i: int) -> Column:
    item = array_item(parts, i)
    inner = strip_quotes(item)
    # An empty unquoted field is NULL; a quoted empty field is the empty string.
    return F.when(item != "", F.when(inner != item, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(item))


def csv_ingest(df: DataFrame, value: str = "value", names: list[str] | None = None,
               integer_fields: tuple[str, ...] = ("end_amt",), strict: bool = True) -> DataFrame:
    """Parse CSV lines into the named fields.

    Strict mode sets ``reason`` for a NULL or empty line, a field count other than the
    declared one, or an integer field that is not a 64-bit integer. Tolerant mode keeps
    every non-empty line: missing fields and bad integers become NULL and extra fields are
    ignored. Quoted fields may contain the separator and doubled quotes.
    """
    names = names or BILL_FIELDS
    raw = F.col(value)
    parts = _csv_parts(raw)
    cols, ints_ok = {}, F.lit(True)
    for i, name in enumerate(names, start=1):
        text = _csv_field(parts, i)
        if name in integer_fields:
            cols[name] = strict_int(text, 64)
            ints_ok = ints_ok & cols[name].isNotNull()
        else:
            cols[name] = text
    if strict:
        reason = (F.when(raw.isNull() | (raw == ""), F.lit("empty"))
                  .when(F.size(parts) != len(names), F.lit("field_count"))
                  .when(~ints_ok, F.lit("bad_number")))
    else:
        reason = F.when(raw.isNull() | (raw == ""), F.lit("empty"))
    return df.withColumns({**cols, REASON: reason})


def csv_record_ingest(df: DataFrame, value: str, names: list[str]) -> DataFrame:
    """Parse CSV records of text fields, whose quoted fields may also hold line breaks.

    Adds the fields, NULL for an empty unquoted one, and ``reason``: ``empty`` for a NULL or
    empty value, ``malformed`` for another number of fields, a line break outside quotes or a
    quote left open or followed by more text.
    """
    field = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,\r\n]*+)'
    well_formed = F.col(value).rlike(f"^{field}(?:,{field}){{{len(names) - 1}}}\\z")
    parts = _csv_parts(F.col(value))
    reason = F.when(F.coalesce(F.col(value), F.lit("")) == "", F.lit("empty")).when(~well_formed, F.lit("malformed"))
    return df.withColumns({**{n: _csv_field(parts, i) for i, n in enumerate(names, start=1)}, REASON: reason})


# ---------------------------------------------------------------------------------------
# Changelog lines: KIND<sep>v1<sep>v2

CHANGE_KINDS = {"INSERT": 1, "UPDATE_AFTER": 1, "DELETE": -1, "UPDATE_BEFORE": -1}


def changelog_ingest(df: DataFrame, value: str = "value", sep: str = "|",
                     fields: list[tuple[str, str]] | None = None) -> DataFrame:
    """Decode ``KIND|name|score`` style change records.

    Adds ``op`` (the kind as written), ``sign`` (+1 adds a row, -1 removes one), the typed
    fields and ``reason``. The kind must be one of INSERT, DELETE, UPDATE_BEFORE,
    UPDATE_AFTER exactly; at least all declared fields must be present (extra ones are
    ignored); integer fields must be ``-?[0-9]+`` in range.
    """
    fields = fields or [("name", "text"), ("score", "int32")]
    raw = F.col(value)
    parts = _literal_split(raw, sep)
    kind = array_item(parts, 1)
    typed, ok = {}, F.lit(True)
    for i, (name, t) in enumerate(fields, start=2):
        item = array_item(parts, i)
        if t == "text":
            typed[name] = item
        else:
            bits = 32 if t == "int32" else 64
            typed[name] = strict_int(item, bits)
            ok = ok & is_strict_int(item, bits)
    sign = F.when(kind.isin(*[k for k, s in CHANGE_KINDS.items() if s > 0]), F.lit(1)) \
        .when(kind.isin(*[k for k, s in CHANGE_KINDS.items() if s < 0]), F.lit(-1))
    reason = (F.when(raw.isNull(), F.lit("empty"))
              .when(sign.isNull(), F.lit("bad_kind"))
              .when(F.size(parts) < len(fields) + 1, F.lit("too_few_fields"))
              .when(~ok, F.lit("bad_number")))
    return df.withColumns({"op": kind, "sign": sign, **typed, REASON: reason})


# ---------------------------------------------------------------------------------------
# JSON messages

SHOP_ACCOUNT_FIELDS = ["id", "corp_id", "shop_id", "account_id", "init_amt", "cur_amt",
                       "create_at", "revise_at", "remark"]


def json_ingest(df: DataFrame, value: str = "value", doc: str = "doc") -> DataFrame:
    """Parse each message once into a VARIANT column ``doc``; NULL unless it is a JSON object."""
    return df.withColumn(doc, J.parse_object(F.col(value)))


def element_struct(e: Column, names: list[str], raw: Column, prefix: Column) -> Column:
    """An array element as a struct of text fields, or NULL when it is not an object.

    ``raw``/``prefix`` locate the element in the source text so numbers keep their text.
    """
    return F.when(J.json_kind(e) == "OBJECT",
                  F.struct(*[J.field_text_as_written(e, n, raw, prefix).alias(n) for n in names]))


def _element_prefix(key: str, index: Column) -> Column:
    return F.concat(F.lit(f"$.{key}["), index.cast("string"), F.lit("]"))


def typed_elements(doc: Column, names: list[str], raw: Column, key: str = "data") -> Column:
    """The ``key`` array as structs of text fields; non-object elements are dropped."""
    arr = J.elements(doc, key)
    structs = F.transform(arr, lambda e, i: element_struct(e, names, raw, _element_prefix(key, i)))
    return F.filter(structs, lambda s: s.isNotNull())


def explode_elements(df: DataFrame, doc: str, names: list[str], raw: str = "value", key: str = "data",
                     pos: str = "pos") -> DataFrame:
    """One row per object element of the ``key`` array with its 1-based position among all elements.

    A missing, null, empty or non-array ``key`` gives no rows (an inner ``LATERAL`` unnest).
    ``raw`` is the message text the document was parsed from.
    """
    exploded = df.select("*", F.posexplode(J.elements(F.col(doc), key)).alias("_pos0", "_elem"))
    kept = exploded.where(J.json_kind(F.col("_elem")) == "OBJECT")
    prefix = _element_prefix(key, F.col("_pos0"))
    return kept.select(
        *[c for c in df.columns], (F.col("_pos0") + 1).cast("int").alias(pos),
        *[J.field_text_as_written(F.col("_elem"), n, F.col(raw), prefix).alias(n) for n in names])
