"""Column expressions for candle documents.

A candle document is one JSON object per line::

    {"instrument": str, "granularity": str, "candles": [candle, ...]}
    candle = {"complete": bool, "volume": int, "time": str,
              "bid"|"ask"|"mid": {"o", "h", "l", "c": str}}

Lines are parsed once into Spark's VARIANT type, which keeps JSON types exactly
(a number stays distinguishable from a string, an explicit ``null`` from a
missing key) and rejects single quotes, duplicate keys and truncated text. Prices
written as JSON numbers are put in quotes first, since VARIANT would not keep
their text as written.
Validation walks that variant with higher-order functions; flattening casts it
once into a typed struct. Both stay inside the JVM.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedframe.functions.ticks import INT_MAX, INT_MIN
from feedframe.operators.once import with_columns_once

# Granularity codes a document may carry, in the order the feed defines them.
GRANULARITIES = [
    "S5", "S10", "S15", "S30", "M1", "M2", "M4", "M5", "M10", "M15", "M30",
    "H1", "H2", "H3", "H4", "H6", "H8", "H12", "D", "W", "M",
]

# Seconds per candle for the fixed-step granularities (days, weeks and months
# are calendar steps and have no fixed length).
STEP_SECONDS = {
    "S5": 5, "S10": 10, "S15": 15, "S30": 30,
    "M1": 60, "M2": 120, "M4": 240, "M5": 300, "M10": 600, "M15": 900, "M30": 1800,
    "H1": 3600, "H2": 7200, "H3": 10800, "H4": 14400, "H6": 21600, "H8": 28800, "H12": 43200,
}

SIDES_IN_PREFERENCE = ["ask", "bid", "mid"]
PRICE_KEYS = ["o", "h", "l", "c"]
DOC_KEYS = ["instrument", "granularity", "candles"]
CANDLE_KEYS = ["complete", "volume", "time", "bid", "ask", "mid"]

# Reasons a line is rejected, in order of precedence: the first that applies
# anywhere in the document names the line's error.
ERRORS = ["malformed", "unknown_field", "null_field", "bad_granularity", "bad_price"]
_MALFORMED, _UNKNOWN, _NULL, _GRANULARITY, _PRICE = 1, 2, 3, 4, 5
_OK = 9

PRICE_TYPE = "struct<o:string,h:string,l:string,c:string>"
CANDLE_TYPE = (
    f"struct<time:string,volume:bigint,complete:boolean,"
    f"bid:{PRICE_TYPE},ask:{PRICE_TYPE},mid:{PRICE_TYPE}>"
)
DOC_TYPE = f"struct<instrument:string,granularity:string,candles:array<{CANDLE_TYPE}>>"

# A price written as a JSON number. Inside a string the key's quotes are escaped, so only keys match.
PRICE_NUMBER = (
    r'("[ohlc]"[\x20\t\r\n]*:[\x20\t\r\n]*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=[\x20\t\r\n]*[,}])'
)


def framed_document(value: Column) -> Column:
    """The line as the value ``d`` of a JSON object that has one more key, or null when that is not valid JSON.

    The parser stops after the first complete value. If the line goes on after
    it, the frame's own last key is not reached, or others come before it.
    """
    quoted = F.regexp_replace(value, PRICE_NUMBER, '$1"$2"')
    return _as_object(F.try_parse_json(F.concat(F.lit('{"d":'), quoted, F.lit(',"end":0}'))))


def whole_document(framed: Column) -> Column:
    """The VARIANT of a framed line, or null when the line is not exactly one JSON value."""
    return F.when((F.size(framed) == 2) & _get(framed, "end").isNotNull(), _get(framed, "d"))


def _as_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>")


def _as_array(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>")


def _get(m: Column, key: str) -> Column:
    return F.try_element_at(m, F.lit(key))


def _is_json_null(v: Column) -> Column:
    return v.isNotNull() & F.is_variant_null(v)


def _leaf_type(v: Column) -> Column:
    """'STRING', 'BIGINT', 'DECIMAL(p,s)', 'DOUBLE', 'BOOLEAN', 'VOID', ..."""
    return F.schema_of_variant(v)


def _is_scalar_number(t: Column) -> Column:
    return (t == "BIGINT") | (t == "DOUBLE") | (t == "FLOAT") | t.startswith("DECIMAL")


def _unknown_keys(m: Column, allowed: list[str]) -> Column:
    return F.size(F.array_except(F.map_keys(m), F.array(*[F.lit(k) for k in allowed]))) > 0


def _kind(v: Column) -> Column:
    """JSON type of a looked-up value: 'MISSING', 'VOID' (null), 'STRING', 'BIGINT', ..."""
    return F.when(v.isNull(), F.lit("MISSING")).otherwise(_leaf_type(v))


def _text_code(kind: Column) -> Column:
    """A text field: missing is fine, null is a null field, containers are malformed."""
    return (
        F.when(kind == "VOID", _NULL)
        .when(kind.startswith("OBJECT") | kind.startswith("ARRAY"), _MALFORMED)
        .otherwise(_OK)
    )


def _price_code(kind: Column) -> Column:
    return (
        F.when(kind == "MISSING", _OK)
        .when(kind == "VOID", _NULL)
        .when((kind == "STRING") | _is_scalar_number(kind), _OK)
        .otherwise(_MALFORMED)
    )


def side_present(side: Column) -> Column:
    """A side counts when it is not null and at least one price is non-empty."""
    return side.isNotNull() & F.greatest(
        *[F.coalesce(side[k], F.lit("")) != F.lit("") for k in PRICE_KEYS]
    )


def chosen_side_name(ask: Column, bid: Column, mid: Column) -> Column:
    """The first present side in the order ask, bid, mid, or '' when none."""
    return (
        F.when(side_present(ask), F.lit("ask"))
        .when(side_present(bid), F.lit("bid"))
        .when(side_present(mid), F.lit("mid"))
        .otherwise(F.lit(""))
    )


def chosen_side(ask: Column, bid: Column, mid: Column) -> Column:
    return (
        F.when(side_present(ask), ask)
        .when(side_present(bid), bid)
        .when(side_present(mid), mid)
    )


def price_is_number(text: Column) -> Column:
    return F.coalesce(text != F.lit(""), F.lit(False)) & text.try_cast("double").isNotNull()


# Validation runs in stages. Each stage materialises an array of structs, so
# every VARIANT cast or lookup is evaluated once per candle: expressions
# inside a lambda are not shared, and a chain of conditions would otherwise
# repeat the same cast in every branch.


def _stage_objects(c: Column) -> Column:
    return F.struct(F.is_variant_null(c).alias("is_null"), _as_object(c).alias("m"))


def _stage_fields(x: Column) -> Column:
    m = x["m"]
    return F.struct(
        x["is_null"].alias("is_null"),
        m.isNotNull().alias("is_object"),
        _unknown_keys(m, CANDLE_KEYS).alias("unknown"),
        *[_get(m, k).alias(k) for k in ("time", "volume", "complete", "ask", "bid", "mid")],
    )


def _stage_kinds(x: Column) -> Column:
    return F.struct(
        x["is_null"].alias("is_null"),
        x["is_object"].alias("is_object"),
        x["unknown"].alias("unknown"),
        _kind(x["time"]).alias("time_kind"),
        _kind(x["volume"]).alias("volume_kind"),
        F.try_variant_get(x["volume"], "$", "int").alias("volume_int"),
        F.try_variant_get(x["volume"], "$", "string").alias("volume_text"),
        _kind(x["complete"]).alias("complete_kind"),
        *[
            F.struct(
                (x[s].isNull() | F.is_variant_null(x[s])).alias("absent"),
                _as_object(x[s]).alias("m"),
            ).alias(s)
            for s in SIDES_IN_PREFERENCE
        ],
    )


def _side_detail(side: Column) -> Column:
    m = side["m"]
    return F.struct(
        side["absent"].alias("absent"),
        m.isNotNull().alias("is_object"),
        _unknown_keys(m, PRICE_KEYS).alias("unknown"),
        F.array(*[_kind(_get(m, k)) for k in PRICE_KEYS]).alias("kinds"),
        F.when(
            m.isNotNull(),
            F.struct(*[F.coalesce(F.try_variant_get(_get(m, k), "$", "string"), F.lit("")).alias(k) for k in PRICE_KEYS]),
        ).alias("texts"),
    )


def _stage_sides(x: Column) -> Column:
    return F.struct(
        *[x[k].alias(k) for k in ("is_null", "is_object", "unknown", "time_kind", "volume_kind",
                                  "volume_int", "volume_text", "complete_kind")],
        *[_side_detail(x[s]).alias(s) for s in SIDES_IN_PREFERENCE],
    )


def _side_code(side: Column) -> Column:
    prices = F.array_min(F.transform(side["kinds"], _price_code))
    return (
        F.when(side["absent"], _OK)
        .when(~side["is_object"], _MALFORMED)
        .otherwise(F.least(F.when(side["unknown"], _UNKNOWN).otherwise(_OK), prices))
    )


def _candle_code(x: Column) -> Column:
    vk = x["volume_kind"]
    volume = (
        F.when(vk == "MISSING", _OK)
        .when(vk == "VOID", _NULL)
        .when((vk == "BIGINT") & x["volume_int"].isNotNull(), _OK)
        .when((vk == "STRING") & x["volume_text"].rlike(r"\A[0-9]+\z") & x["volume_int"].isNotNull(), _OK)
        .otherwise(_MALFORMED)
    )
    ck = x["complete_kind"]
    complete = F.when(ck == "MISSING", _OK).when(ck == "VOID", _NULL).when(ck == "BOOLEAN", _OK).otherwise(_MALFORMED)
    texts = {s: F.when(x[s]["is_object"], x[s]["texts"]) for s in SIDES_IN_PREFERENCE}
    chosen = chosen_side(texts["ask"], texts["bid"], texts["mid"])
    price_ok = F.when(chosen.isNull(), F.lit(True)).otherwise(
        F.least(*[price_is_number(chosen[k]) for k in PRICE_KEYS])
    )
    return (
        F.when(x["is_null"], _NULL)
        .when(~x["is_object"], _MALFORMED)
        .otherwise(
            F.least(
                F.when(x["unknown"], _UNKNOWN).otherwise(_OK),
                _text_code(x["time_kind"]),
                volume,
                complete,
                *[_side_code(x[s]) for s in SIDES_IN_PREFERENCE],
                F.when(price_ok, _OK).otherwise(_PRICE),
            )
        )
    )


# Shape of a candle that can only fail on the size of its volume or a price: its
# VARIANT schema lists just known keys with the right JSON types and no nulls.
# Each candle is looked at by itself, because the schema of a list hides a null
# in one element behind a value in another.
_SIDE_SHAPE = r"OBJECT<(?:[chlo]: STRING(?:, [chlo]: STRING)*)?>"
_CANDLE_FIELD = rf"(?:(?:ask|bid|mid): {_SIDE_SHAPE}|complete: BOOLEAN|time: STRING|volume: BIGINT)"
CLEAN_CANDLE = rf"\AOBJECT<(?:{_CANDLE_FIELD}(?:, {_CANDLE_FIELD})*)?>\z"


def _is_clean(top: Column) -> Column:
    """Whether a document's keys, types and candles are all as they should be."""
    candles = _get(top, "candles")
    shapes = F.array_distinct(F.transform(_as_array(candles), F.schema_of_variant))
    texts = [_kind(_get(top, k)).isin("MISSING", "STRING") for k in ("instrument", "granularity")]
    return F.coalesce(
        ~_unknown_keys(top, DOC_KEYS) & texts[0] & texts[1]
        & (candles.isNull() | F.forall(shapes, lambda s: s.rlike(CLEAN_CANDLE))), F.lit(False))


def _detailed_code(doc: Column) -> Column:
    """Precedence code found by walking the document key by key."""
    top = _as_object(doc)
    candles = _get(top, "candles")
    gran = _get(top, "granularity")
    staged = F.transform(F.transform(F.transform(F.transform(
        _as_array(candles), _stage_objects), _stage_fields), _stage_kinds), _stage_sides)
    gran_kind = _kind(gran)
    gran_text = F.try_variant_get(gran, "$", "string")
    candles_code = (
        F.when(candles.isNull(), _OK)
        .when(F.is_variant_null(candles), _NULL)
        .when(_as_array(candles).isNull(), _MALFORMED)
        .otherwise(F.coalesce(F.array_min(F.transform(staged, _candle_code)), F.lit(_OK)))
    )
    gran_code = F.when(
        (gran_kind != "MISSING") & (gran_kind != "VOID") & ~F.coalesce(gran_text.isin(GRANULARITIES), F.lit(False)),
        _GRANULARITY,
    ).otherwise(_OK)
    return F.when(top.isNull(), _MALFORMED).otherwise(
        F.least(
            F.when(_unknown_keys(top, DOC_KEYS), _UNKNOWN).otherwise(_OK),
            _text_code(_kind(_get(top, "instrument"))),
            _text_code(gran_kind),
            candles_code,
            gran_code,
        )
    )


def _clean_code(typed: Column) -> Column:
    """Code for a clean document: only the size of a volume, granularity and prices can fail."""
    gran = typed["granularity"]
    gran_ok = gran.isNull() | gran.isin(GRANULARITIES)

    def bad_price(c: Column) -> Column:
        sides = {s: F.when(c[s].isNotNull(), F.struct(*[F.coalesce(c[s][k], F.lit("")).alias(k) for k in PRICE_KEYS]))
                 for s in SIDES_IN_PREFERENCE}
        chosen = chosen_side(sides["ask"], sides["bid"], sides["mid"])
        return F.when(chosen.isNull(), F.lit(False)).otherwise(
            ~F.least(*[price_is_number(chosen[k]) for k in PRICE_KEYS])
        )

    prices_ok = ~F.coalesce(F.exists(typed["candles"], bad_price), F.lit(False))
    too_large = F.coalesce(F.exists(typed["candles"], lambda c: ~c["volume"].between(INT_MIN, INT_MAX)), F.lit(False))
    return F.when(too_large, _MALFORMED).when(~gran_ok, _GRANULARITY).when(~prices_ok, _PRICE).otherwise(_OK)


@cache
def _error_code(doc: str) -> Column:
    """The code of ``doc`` from ``_clean`` and ``_raw``. Building it takes seconds, and each batch of a stream needs it."""
    d = F.col(doc)
    return F.when(d.isNull(), _MALFORMED).when(F.col("_clean"), _clean_code(F.col("_raw"))).otherwise(_detailed_code(d))


def with_error_code(df: DataFrame, doc: str = "_doc", name: str = "_error_code") -> DataFrame:
    """Add the precedence code of the first error kind found anywhere in ``doc``.

    Most lines take the fast path: the shape of each candle and one check over
    the typed candles. Only lines with an unusual shape are walked key by key.
    """
    d = F.col(doc)
    staged = with_columns_once(df, {"_top": _as_object(d), "_raw": F.try_variant_get(d, "$", DOC_TYPE)})
    staged = with_columns_once(staged, {"_clean": _is_clean(F.col("_top"))}).drop("_top")
    return with_columns_once(staged, {name: _error_code(doc)}).drop("_clean")


def error_name(code: Column) -> Column:
    """Error kind for a precedence code, null for a valid document."""
    return F.when(code < _OK, F.element_at(F.array(*[F.lit(e) for e in ERRORS]), code))


def with_candle_error(df: DataFrame, value: str = "value", name: str = "error") -> DataFrame:
    """Add ``_doc`` (the parsed line), ``_raw`` (its typed form, when it has
    one) and the line's rejection reason (null if valid)."""
    framed = with_columns_once(df, {"_framed": framed_document(F.col(value))})
    parsed = with_columns_once(framed, {"_doc": whole_document(F.col("_framed"))}).drop("_framed")
    return with_error_code(parsed).withColumn(name, error_name(F.col("_error_code"))).drop("_error_code")


def with_defaults(d: Column) -> Column:
    """A valid, typed document with defaults filled in.

    Missing keys take defaults: instrument '', granularity 'S5', candles empty;
    per candle time '', volume 0, complete false. A side is null when missing
    or null; a missing price inside a side is ''. A price written as a JSON
    number becomes its text, a volume written as digits its integer.
    """

    def side(p: Column) -> Column:
        return F.when(p.isNotNull(), F.struct(*[F.coalesce(p[k], F.lit("")).alias(k) for k in PRICE_KEYS]))

    def candle(c: Column) -> Column:
        return F.struct(
            F.coalesce(c["time"], F.lit("")).alias("time"),
            F.coalesce(c["volume"].try_cast("int"), F.lit(0)).alias("volume"),
            F.coalesce(c["complete"], F.lit(False)).alias("complete"),
            *[side(c[s]).alias(s) for s in ("bid", "ask", "mid")],
        )

    return F.struct(
        F.coalesce(d["instrument"], F.lit("")).alias("instrument"),
        F.coalesce(d["granularity"], F.lit("S5")).alias("granularity"),
        F.transform(F.coalesce(d["candles"], F.array().cast(f"array<{CANDLE_TYPE}>")), candle).alias("candles"),
    )


def iso_instant(text: Column) -> Column:
    """An ISO-8601 UTC instant (``...Z`` or with an offset) as a timestamp, else null."""
    pattern = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})\z"
    return F.when(F.coalesce(text.rlike(pattern), F.lit(False)), text.try_cast("timestamp"))


def step_seconds(granularity: Column) -> Column:
    """Seconds per candle for fixed-step granularities, null for D, W and M."""
    mapping = F.create_map(*[x for k, v in STEP_SECONDS.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(mapping, granularity)
