"""Payload codec: topic bytes to observation records and back.

Decoding is all or nothing.  A payload decodes when it is UTF-8 text of one
JSON object (NaN allowed as a number, JSON white space around it) whose
present fields fit :data:`~firewx.schema.OBSERVATION_SCHEMA`: integer fields
take integers within 32 bits, float fields any number, string fields strings;
unknown fields are ignored and missing or null ones are null.  Any other
payload is *malformed*: all 13 fields become null and the record is flagged,
so one bad message never stops a job.  A null or empty payload is all-null
but not malformed.

All of it is one ``from_json`` call plus a few column checks, evaluated in the
JVM inside whole-stage code generation; no Python runs per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firewx.schema import OBSERVATION_FIELDS, OBSERVATION_SCHEMA

CORRUPT_FIELD = "_corrupt_record"

# String fields are read as VARIANT so that their JSON type can be checked:
# Spark's JSON reader would otherwise turn a number into its text.
_STRING_PATHS = {("name",), ("sys", "country"), ("weather", "main"),
                 ("weather", "description"), ("weather", "icon")}
# Float fields of the observation, as (parent, field); rain holds float values.
_FLOAT_PATHS = [("main", "temp"), ("main", "humidity"), ("main", "temp_min"), ("main", "temp_max"),
                ("wind", "speed"), ("wind", "gust"), ("coord", "lon"), ("coord", "lat")]


def _with_variants(dtype: T.DataType, path: tuple[str, ...], paths: set) -> T.DataType:
    if isinstance(dtype, T.StructType):
        return T.StructType([
            T.StructField(f.name, _with_variants(f.dataType, path + (f.name,), paths))
            for f in dtype.fields
        ])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_with_variants(dtype.elementType, path, paths))
    if isinstance(dtype, T.MapType) and path in paths:
        return T.MapType(T.StringType(), T.VariantType())
    if path in paths:
        return T.VariantType()
    return dtype


def _parse_schema(paths: set) -> T.StructType:
    return T.StructType(
        [T.StructField(f.name, _with_variants(f.dataType, (f.name,), paths))
         for f in OBSERVATION_SCHEMA.fields]
        + [T.StructField(CORRUPT_FIELD, T.StringType())]
    )


# Main parse: exact Spark types, string fields as VARIANT.
_PARSE_SCHEMA = _parse_schema(_STRING_PATHS)
# Second parse, only for rows holding a NaN or infinite float: float fields as
# VARIANT, to tell a bare NaN (a number) from the string "NaN" (not one).
_FLOAT_PROBE_SCHEMA = _parse_schema(set(_FLOAT_PATHS) | {("rain",)})

_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_FIELD,
    # Single-quoted keys or strings are not JSON.
    "allowSingleQuotes": "false",
}

_JSON_SPACE = " \t\r\n"


def _variant_is_string(v: Column) -> Column:
    """True when a VARIANT value is absent, JSON null or a JSON string."""
    return v.isNull() | F.is_variant_null(v) | (F.schema_of_variant(v) == F.lit("STRING"))


def _variant_not_string(v: Column) -> Column:
    return v.isNull() | (F.schema_of_variant(v) != F.lit("STRING"))


def _variant_text(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def _special(x: Column) -> Column:
    return F.isnan(x) | (F.abs(x) == F.lit(float("inf")))


def _parse_object(text: Column, schema: T.StructType) -> Column:
    return F.from_json(text, schema, _JSON_OPTIONS)


def _single_value(text: Column) -> Column:
    """True when the text holds exactly one JSON value and nothing after it.

    The reader stops after the first value, so ``{..} junk`` or two objects
    would pass a plain parse.  The text is wrapped as ``[<text>,{}]``, which
    must read as an array of exactly two elements: trailing values or
    separators break the parse or add elements, and a stray closing bracket
    ends the array early.  Objects inside are skipped, not built.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(",{}]"))
    return F.size(F.from_json(wrapped, T.ArrayType(T.StructType([])), {"allowSingleQuotes": "false"})) == 2


def _decode_ok(text: Column, parsed: Column) -> Column:
    """True when a present payload decodes by the rule of this module."""
    weather = parsed["weather"]
    strings_ok = (
        _variant_is_string(parsed["name"])
        & _variant_is_string(parsed["sys"]["country"])
        & F.coalesce(F.forall(weather, lambda w: w.isNull() | (
            _variant_is_string(w["main"]) & _variant_is_string(w["description"])
            & _variant_is_string(w["icon"]))), F.lit(True))
    )
    any_special = F.lit(False)
    for parent, field in _FLOAT_PATHS:
        any_special = any_special | F.coalesce(_special(parsed[parent][field]), F.lit(False))
    any_special = any_special | F.coalesce(
        F.exists(F.map_values(parsed["rain"]), lambda v: F.coalesce(_special(v), F.lit(False))),
        F.lit(False))
    probe = _parse_object(text, _FLOAT_PROBE_SCHEMA)
    probe_ok = F.lit(True)
    for parent, field in _FLOAT_PATHS:
        probe_ok = probe_ok & _variant_not_string(probe[parent][field])
    probe_ok = probe_ok & F.coalesce(
        F.forall(F.map_values(probe["rain"]), _variant_not_string), F.lit(True))
    # CASE WHEN evaluates the second parse only for the rare rows that need it.
    floats_ok = F.when(any_special, F.coalesce(probe_ok, F.lit(False))).otherwise(F.lit(True))
    trimmed = F.btrim(text, F.lit(_JSON_SPACE))
    return F.coalesce(
        F.is_valid_utf8(text)
        & trimmed.startswith(F.lit("{")) & trimmed.endswith(F.lit("}"))
        & parsed.isNotNull()
        & parsed[CORRUPT_FIELD].isNull()
        & strings_ok
        & floats_ok
        & _single_value(text),
        F.lit(False),
    )


def _present(value: Column) -> Column:
    return value.isNotNull() & (F.length(value) > 0)


def _observation(parsed: Column) -> Column:
    """The observation struct out of a parse result (string fields read back from VARIANT)."""
    fields = []
    for f in OBSERVATION_SCHEMA.fields:
        c = parsed[f.name]
        if f.name == "name":
            c = _variant_text(c)
        elif f.name == "sys":
            c = F.when(c.isNotNull(), F.struct(*[
                (_variant_text(c[s.name]) if s.name == "country" else c[s.name]).alias(s.name)
                for s in f.dataType.fields
            ]))
        elif f.name == "weather":
            c = F.transform(c, lambda w: F.when(w.isNotNull(), F.struct(
                w["id"].alias("id"), _variant_text(w["main"]).alias("main"),
                _variant_text(w["description"]).alias("description"),
                _variant_text(w["icon"]).alias("icon"))))
        fields.append(c.alias(f.name))
    return F.struct(*fields).cast(OBSERVATION_SCHEMA)


def _once(*cols: Column) -> Column:
    """A one-row generator over ``cols``.

    Catalyst inlines a projected expression into every place that reads it;
    the parse result is read by dozens of checks and field accesses, so each
    would repeat the JSON parse.  Generator output is never inlined, which
    pins each expensive value to one evaluation per record.  The generator is
    narrow (no shuffle), keeps filters on other columns movable below it and
    works on streams.
    """
    return F.inline(F.array(F.struct(*cols)))


def decode_records(df: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Decode a column of payloads; returns ``keep`` columns plus ``malformed`` and ``data``.

    ``data`` is always a struct column of the observation type; it is null
    exactly for null, empty and malformed payloads.  The JSON reader runs
    once per record (and a second, narrower parse only for records holding
    a NaN or infinite float), however many checks read the result.
    """
    keep = keep if keep is not None else [c for c in df.columns if c != value_col]
    text = F.col(value_col).cast("string")
    parsed = df.select(*keep, _once(_present(F.col(value_col)).alias("_present"), text.alias("_t"),
                                    _parse_object(text, _PARSE_SCHEMA).alias("_p")))
    checked = parsed.select(*keep, "_present", "_p", _once(
        _decode_ok(F.col("_t"), F.col("_p")).alias("_ok")))
    ok = F.col("_present") & F.col("_ok")
    return checked.select(*keep, (F.col("_present") & ~F.col("_ok")).alias("malformed"),
                          F.when(ok, _observation(F.col("_p"))).alias("data"))


def expand(df: DataFrame, struct_col: str = "data", keep: list[str] | None = None) -> DataFrame:
    """Turn the observation struct into its 13 top-level columns, one level deep."""
    keep = keep if keep is not None else [c for c in df.columns if c != struct_col]
    return df.select(*keep, *[F.col(struct_col)[n].alias(n) for n in OBSERVATION_FIELDS])


def observation_struct(df: DataFrame) -> Column:
    """The 13 observation columns of a flat table packed back into one struct."""
    return F.struct(*[F.col(n) for n in OBSERVATION_FIELDS])


# Spark writes NaN and infinite floats as quoted strings; the decoder reads a
# quoted "NaN" as a string, so the encoder turns them back into bare tokens.
_FLOAT_KEYS = "temp|humidity|temp_min|temp_max|speed|gust|lon|lat"
_SPECIAL_TOKENS = "NaN|Infinity|-Infinity"


def encode_json(df: DataFrame, obs: Column, keep: list[str], out: str = "json") -> DataFrame:
    """``keep`` plus ``out``: an observation struct encoded as one JSON object text.

    Null fields are omitted.  NaN and infinite floats are written as the bare
    tokens ``NaN``, ``Infinity`` and ``-Infinity``, which the decoder accepts
    as numbers, so decoding the text gives back exactly the same fields.  The
    rain map, whose keys are free text, is encoded on its own so that only its
    values are touched.  A null struct gives a null text.
    """
    staged = df.select(*keep, obs.alias("_o"))
    others = [F.col("_o")[n].alias(n) for n in OBSERVATION_FIELDS if n != "rain"]
    body = F.to_json(F.struct(*others), {"ignoreNullFields": "true"})
    body = F.regexp_replace(body, f'"({_FLOAT_KEYS})":"({_SPECIAL_TOKENS})"', '"$1":$2')
    rain = F.regexp_replace(F.to_json(F.col("_o")["rain"]), f':"({_SPECIAL_TOKENS})"', ":$1")
    staged = staged.select(*keep, "_o", body.alias("_b"), rain.alias("_r"))
    b = F.col("_b")
    spliced = F.when(b == F.lit("{}"), F.concat(F.lit('{"rain":'), F.col("_r"), F.lit("}"))) \
        .otherwise(F.concat(F.expr("substring(_b, 1, length(_b) - 1)"), F.lit(',"rain":'),
                            F.col("_r"), F.lit("}")))
    text = F.when(F.col("_o").isNull(), F.lit(None).cast("string")) \
        .when(F.col("_o")["rain"].isNull(), b).otherwise(spliced)
    return staged.select(*keep, text.alias(out))


def encode_payloads(df: DataFrame, obs: Column, keep: list[str], out: str = "value") -> DataFrame:
    """``keep`` plus ``out``: the observation as UTF-8 JSON bytes for a message value."""
    encoded = encode_json(df, obs, keep, out="_json")
    return encoded.select(*keep, F.col("_json").cast("binary").alias(out))
