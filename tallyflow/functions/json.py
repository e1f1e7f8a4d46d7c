"""JSON handling on Spark's VARIANT type.

Messages are parsed once with ``try_parse_json`` (NULL for invalid or truncated text) and
fields are read with ``try_variant_get``; the JSON type of a value comes from
``schema_of_variant`` (``VOID`` for a JSON null, ``OBJECT<...>``, ``ARRAY<...>``, scalars).
Everything stays a built-in expression, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def key_path(key: str) -> str:
    """A VARIANT path selecting one literal top-level key (no path syntax inside)."""
    if "'" not in key:
        return f"$['{key}']"
    if '"' not in key:
        return f'$["{key}"]'
    raise ValueError(f"key with both quote kinds is not supported: {key!r}")


def json_kind(v: Column) -> Column:
    """The JSON type of a VARIANT: ``OBJECT``, ``ARRAY``, ``VOID`` (JSON null) or a scalar type."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z_]+)", 1)


REPEATED_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def accept_repeated_keys() -> None:
    """Let the session parse objects that name a key twice; the last value counts."""
    SparkSession.active().conf.set(REPEATED_KEYS_CONF, "true")


def parse_object(text: Column) -> Column:
    """The parsed JSON document when ``text`` is a JSON object and nothing else, else NULL.

    Spark's parser stops where the first value ends. So the text is parsed as the first of
    two elements of an array: the second one is in its place only if the text is one value.
    """
    accept_repeated_keys()
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]")))
    alone = F.try_variant_get(both, "$[1]", "variant").isNotNull() & F.try_variant_get(both, "$[2]", "variant").isNull()
    return F.when(alone & text.rlike(r"^\s*\{"), F.try_variant_get(both, "$[0]", "variant"))


def field(v: Column, key: str) -> Column:
    """A top-level field as VARIANT; SQL NULL when the key is missing."""
    return F.try_variant_get(v, key_path(key), "variant")


def scalar_text(v: Column) -> Column:
    """Text of a scalar VARIANT: strings unquoted, numbers and booleans as JSON text.

    A JSON null, an object or an array gives NULL.
    """
    kind = json_kind(v)
    return F.when(~kind.isin("OBJECT", "ARRAY", "VOID"), F.try_variant_get(v, "$", "string"))


def field_text(v: Column, key: str) -> Column:
    """A top-level field as text following :func:`scalar_text`; missing gives NULL."""
    return scalar_text(field(v, key))


def field_identifier(v: Column, key: str) -> Column:
    """A top-level string or number as text, or that of an array's only element; else NULL."""
    val = _unwrap_single(field(v, key))
    return F.when(json_kind(val).isin("STRING", *NUMERIC_KINDS), F.try_variant_get(val, "$", "string"))


def field_number(v: Column, key: str, target: str = "double") -> Column:
    """A top-level numeric field cast to ``target``; strings and other kinds give NULL."""
    raw = field(v, key)
    kind = json_kind(raw)
    numeric = kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE", "DECIMAL")
    return F.when(numeric, F.try_variant_get(raw, "$", target))


def field_integer(v: Column, key: str) -> Column:
    """A top-level JSON integer as 64-bit; fractions, strings and other kinds give NULL."""
    raw = field(v, key)
    kind = json_kind(raw)
    return F.when(kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.try_variant_get(raw, "$", "bigint"))


def _unwrap_single(raw: Column) -> Column:
    """A one-element array becomes its element; any other value stays as it is."""
    single = (json_kind(raw) == "ARRAY") & F.try_variant_get(raw, "$[0]", "variant").isNotNull() \
        & F.try_variant_get(raw, "$[1]", "variant").isNull()
    return F.when(single, F.try_variant_get(raw, "$[0]", "variant")).otherwise(raw)


def _key_text(v: Column, kind: Column, message: Column, key: str) -> Column:
    """Text of an extracted scalar. A VARIANT drops the zeros of ``5.0``, so fractions are read from the message."""
    path = key_path(key)
    fraction = F.coalesce(F.get_json_object(message, f"{path}[0]"), F.get_json_object(message, path))
    return F.when(kind.isin(*FRACTION_KINDS), fraction).otherwise(F.try_variant_get(v, "$", "string"))


def extract_keys(message: Column, keys: list[str]) -> Column:
    """All-or-nothing extraction of top-level keys from an embedded JSON message.

    Returns ``array<string>`` in key order, or NULL when extraction fails. The message
    must be a JSON object; a missing key gives a NULL element; a one-element array gives
    its element; a string or number gives its text. If any requested value is a JSON
    null, an object or another array, the whole extraction fails.
    """
    obj = parse_object(message)
    values, ok = [], F.lit(True)
    for key in keys:
        raw = field(obj, key)
        val = _unwrap_single(raw)
        kind = json_kind(val)
        ok = ok & (raw.isNull() | ~kind.isin("OBJECT", "ARRAY", "VOID"))
        values.append(F.when(raw.isNotNull(), _key_text(val, kind, message, key)))
    return F.when(obj.isNotNull() & ok, F.array(*values))


def elements(v: Column, key: str = "data") -> Column:
    """The array under ``key`` as ``array<variant>``; NULL when missing, null or not an array."""
    return F.try_variant_get(v, key_path(key), "array<variant>")


def with_extracted_keys(df: DataFrame, message: str, keys: list[str], outs: list[str],
                        ok_out: str | None = None, per_key: bool = False) -> DataFrame:
    """DataFrame form of :func:`extract_keys` that adds one text column per key.

    ``ok_out`` names an optional boolean column telling whether extraction succeeded.
    With ``per_key`` each key stands alone (like ``json_tuple``): a bad value blanks only
    its own column instead of the whole extraction.
    The work is staged over several projections (parse, fetch, unwrap, check) so that
    each VARIANT sub-expression is evaluated once and the generated code stays small.
    """
    tmp = [f"_xk{i}" for i in range(len(keys))]
    staged = df.withColumn("_xm", parse_object(F.col(message)))
    staged = staged.withColumns({t: field(F.col("_xm"), k) for t, k in zip(tmp, keys)})
    staged = staged.withColumns({f"{t}u": _unwrap_single(F.col(t)) for t in tmp})
    staged = staged.withColumns({f"{t}k": json_kind(F.col(f"{t}u")) for t in tmp})
    ok = F.col("_xm").isNotNull()
    for t in tmp:
        ok = ok & (F.col(t).isNull() | ~F.col(f"{t}k").isin("OBJECT", "ARRAY", "VOID"))
    staged = staged.withColumn("_xok", ok)

    def usable(t: str):
        if per_key:
            return F.col("_xm").isNotNull() & ~F.col(f"{t}k").isin("OBJECT", "ARRAY", "VOID")
        return F.col("_xok")

    staged = staged.withColumns({
        o: F.when(usable(t) & F.col(t).isNotNull(), _key_text(F.col(f"{t}u"), F.col(f"{t}k"), F.col(message), key))
        for o, t, key in zip(outs, tmp, keys)})
    if ok_out:
        staged = staged.withColumn(ok_out, F.col("_xok"))
    return staged.drop("_xm", "_xok", *tmp, *[f"{t}u" for t in tmp], *[f"{t}k" for t in tmp])


FRACTION_KINDS = ("FLOAT", "DOUBLE", "DECIMAL")
NUMERIC_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE", "DECIMAL")


def field_text_as_written(v: Column, key: str, raw: Column, prefix: Column) -> Column:
    """Like :func:`field_text`, but a number keeps its JSON number text (``237.0`` stays ``237.0``).

    VARIANT stores numbers by value, so for numeric fields the text is read from the raw
    document with ``get_json_object`` at ``prefix + '.' + key``; only rows whose field is a
    number pay for that second look.
    """
    val = field(v, key)
    kind = json_kind(val)
    return (F.when(kind.isin("OBJECT", "ARRAY", "VOID"), F.lit(None).cast("string"))
            .when(kind.isin(*NUMERIC_KINDS), F.call_function("get_json_object", raw, F.concat(prefix, F.lit(f".{key}"))))
            .otherwise(F.try_variant_get(val, "$", "string")))
