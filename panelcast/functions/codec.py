"""JSON encoding and decoding of observation messages.

Payloads are UTF-8 JSON objects with the keys ``Entity``, ``Code``,
``Year`` and the measure key.  Two producer generations write them: the
older writes a bare ``NaN`` token for missing values and escapes
non-ASCII, the newer writes ``null`` and raw UTF-8.  Decoding uses a fixed
schema, never an inferred one.

Decoding is one ``from_json`` per message.  A second, all-text parse runs
only for the rare messages where the typed parse cannot tell what the
payload held (a field that failed to convert, or a NaN/infinite measure,
which may be a bare token or a quoted string).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.cleaning import scrub_code
from panelcast.schemas import CODE_KEY, ENTITY_KEY, MEASURE, YEAR_KEY

# A payload is parsed as the first element of an array.  The element after it
# tells the payload's length, so it is only found in its place when the payload
# is exactly one complete JSON value.
AFTER = "after"


def _schema(year: T.DataType, measure: T.DataType) -> T.ArrayType:
    fields = {ENTITY_KEY: T.StringType(), CODE_KEY: T.StringType(), YEAR_KEY: year, MEASURE: measure, AFTER: T.IntegerType()}
    return T.ArrayType(T.StructType([T.StructField(name, kind) for name, kind in fields.items()]))


TYPED_SCHEMA = _schema(T.IntegerType(), T.DoubleType())
# Every field as text: string tokens lose their quotes, other tokens keep
# their JSON text, and a bare NaN token comes back as the quoted text "NaN".
TEXT_SCHEMA = _schema(T.StringType(), T.StringType())

PARSE_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}

# Number fields as doubles: reads number tokens of any form, but no quoted ones.
NUMBER_SCHEMA = _schema(T.DoubleType(), T.DoubleType())

# A JSON number literal as written in a payload.
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?$"
BARE_NAN_TEXT = '"NaN"'

_TYPED = "__obs"
_TEXT = "__obs_text"


def _wrapped(value: str) -> Column:
    """The payload as first element of an array, and after it its length."""
    return F.concat(F.lit("["), F.col(value).cast("string"), F.lit(f',{{"{AFTER}":'), F.octet_length(value), F.lit("}]"))


def _with_parses(df: DataFrame, value: str) -> DataFrame:
    """``df`` with the payload's typed parse, NULL unless it is one JSON object, and its text parse where needed."""
    text = _wrapped(value)
    typed = df.withColumn(_TYPED, F.from_json(text, TYPED_SCHEMA, PARSE_OPTIONS))
    parsed = F.col(_TYPED)
    whole = (F.size(parsed) == 2) & (F.get(parsed, F.lit(1))[AFTER] == F.octet_length(value))
    typed = typed.withColumn(_TYPED, F.when(whole, F.get(parsed, F.lit(0))))
    obs = F.col(_TYPED)
    measure = obs[MEASURE]
    # the typed parse alone cannot tell a missing field from one it could not convert
    ambiguous = obs.isNotNull() & (
        obs[YEAR_KEY].isNull() | measure.isNull() | F.isnan(measure) | (F.abs(measure) == F.lit(float("inf")))
    )
    return typed.withColumn(_TEXT, F.when(ambiguous, F.get(F.from_json(text, TEXT_SCHEMA, PARSE_OPTIONS), F.lit(0))))


def _beyond_double(value: str) -> Column:
    """Whether the measure is a number too large for a double, not a bare Infinity token.

    Both reach the text parse as a quoted Infinity.
    """
    text = F.col(_TEXT)[MEASURE]
    infinite = text.isin('"Infinity"', '"-Infinity"') & ~F.col(value).cast("string").contains("Infinity")
    return F.coalesce(infinite, F.lit(False))


def _decoded_columns(value: str) -> dict[str, Column]:
    obs, raw = F.col(_TYPED), F.col(_TEXT)
    measure = obs[MEASURE]
    number_token = F.coalesce(raw[MEASURE].rlike(JSON_NUMBER), F.lit(False))
    cases = (
        F.when(_beyond_double(value), measure)
        .when(F.isnan(measure) | ((F.abs(measure) == F.lit(float("inf"))) & ~number_token), F.lit(None).cast("double"))
        .otherwise(measure)
    )
    return {
        "entity": F.when(obs[ENTITY_KEY] != BARE_NAN_TEXT, obs[ENTITY_KEY]),
        "code": scrub_code(obs[CODE_KEY]),
        "year": obs[YEAR_KEY],
        "cases": cases,
    }


def _reject_reason(value: str) -> Column:
    obs, raw = F.col(_TYPED), F.col(_TEXT)
    year_bad = raw[YEAR_KEY].isNotNull() & obs[YEAR_KEY].isNull()
    measure_bad = (
        raw[MEASURE].isNotNull()
        & (raw[MEASURE] != F.lit(BARE_NAN_TEXT))
        & ~(raw[MEASURE].rlike(JSON_NUMBER) & obs[MEASURE].isNotNull())
        & ~_beyond_double(value)
    )
    return (
        F.when(F.col(_TYPED).isNull(), F.lit("not_json"))
        .when(F.coalesce(year_bad | measure_bad, F.lit(False)), F.lit("bad_field"))
    )


def decode_observation(df: DataFrame, value: str = "value", with_reason: bool = False) -> DataFrame:
    """Append ``entity, code, year, cases`` decoded from the payload column.

    * ``entity``: the ``Entity`` text exactly (escaped and raw non-ASCII
      decode alike).
    * ``code``: ``Code`` with double quotes deleted, then NULL for NaN,
      nan or empty; JSON null and a bare NaN token give NULL.
    * ``year``: ``Year`` when it is a JSON integer within 32 bits, else
      NULL (``2016.0`` and ``"2016"`` give NULL).
    * ``cases``: the measure when it is a JSON number of any size; NaN,
      null, strings and absence give NULL.

    A bad field leaves the others intact.  A payload that is NULL or not a
    JSON object decodes to all-NULL fields.  With ``with_reason`` a
    ``reject_reason`` column says why a message is unusable: ``not_json``
    or ``bad_field`` (NULL when it is usable).
    """
    parsed = _with_parses(df, value)
    cols = _decoded_columns(value)
    if with_reason:
        cols["reject_reason"] = _reject_reason(value)
    return parsed.withColumns(cols).drop(_TYPED, _TEXT)


def recover_observation(df: DataFrame, value: str = "value") -> DataFrame:
    """Append ``year, cases`` as :func:`decode_observation` does, but read mistyped numbers too.

    A string that holds only a decimal number counts as that number, and the
    year may be any number of whole value within 32 bits.  Payloads must be
    JSON objects.
    """
    number = F.get(F.from_json(_wrapped(value), NUMBER_SCHEMA, PARSE_OPTIONS), F.lit(0))
    text = F.get(F.from_json(_wrapped(value), TEXT_SCHEMA, PARSE_OPTIONS), F.lit(0))

    def read(name: str) -> Column:
        found = F.coalesce(number[name], F.when(text[name].rlike(DECIMAL_TEXT), text[name].try_cast("double")))
        return F.when(~F.isnan(found), found)

    year = read(YEAR_KEY)
    whole = (year == F.floor(year)) & year.between(-(2**31), 2**31 - 1)
    return df.withColumns({"year": F.when(whole, year.cast("int")), "cases": read(MEASURE)})


def encode_observation(entity: Column, code: Column, year: Column, measure: Column) -> Column:
    """UTF-8 JSON bytes of one observation; NULL fields are written as null."""
    body = F.struct(
        entity.cast("string").alias(ENTITY_KEY),
        code.cast("string").alias(CODE_KEY),
        year.cast("int").alias(YEAR_KEY),
        F.when(~F.isnan(measure.cast("double")), measure.cast("double")).alias(MEASURE),
    )
    return F.to_json(body, {"ignoreNullFields": "false"}).cast("binary")
