"""Validation of scoring requests whose bodies are JSON text.

Rules come from the declared feature specs: a field fails ``missing`` when absent or
null, ``type`` when it is not a number or a numeric string (or not whole for an
integer field) and ``range`` when a well-typed value lies outside its bounds or does not
fit an integer column. A body
that is not a JSON object fails ``invalid_json`` and no field rule is applied.
Parsing is Spark's JSON reader (keys case-sensitive, unknown keys ignored).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A decimal number as text, optionally with an exponent (as Spark renders JSON numbers).
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def body_schema(fields: list[str]) -> str:
    return ", ".join([f"`{f}` string" for f in fields] + ["_corrupt string"])


#: Standard JSON only: no single quotes, no NaN or Infinity.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(body: Column) -> Column:
    """Whether a text is one JSON object and nothing else.

    Spark's reader stops after the first value, so text behind it shows only when the body
    stands inside an array and inside an object: no trailing text fits both."""
    listed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>", STRICT)
    nested = F.from_json(F.concat(F.lit('{"o":'), body, F.lit("}")), "o string, _corrupt string",
                         STRICT | {"columnNameOfCorruptRecord": "_corrupt"})
    opens = body.rlike(r"^[ \t\r\n]*\{")
    return F.coalesce(opens & (F.size(listed) == 1) & nested["_corrupt"].isNull() & nested["o"].isNotNull(), F.lit(False))


def _bound_checks(v: Column, spec) -> tuple[Column, Column]:
    lower, upper = spec["lower"], spec["upper"]
    below = F.lit(False) if lower is None else ((v < lower) if spec["lower_closed"] else (v <= lower))
    if upper is None or upper != upper:
        above = F.lit(False)
    else:
        above = (v > upper) if (spec["upper_closed"] is None or spec["upper_closed"]) else (v >= upper)
    return below, above


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is computed once a row however often ``use`` names it.

    A column named in several places, or in a filter that Spark moves below it, is otherwise
    computed in each of them: with nested rules, a body would be parsed hundreds of times."""
    return F.transform(F.array(value), use)[0]


def check_field(raw: Column, spec) -> Column:
    """The ``error`` code (null if there is none) and the typed ``value`` of one field from its text."""
    f, whole = spec["feature"], spec["dtype"] == "int"

    def rules(num: Column) -> Column:
        type_ok = num.isNotNull() & ~F.isnan(num) & (F.abs(num) != F.lit(float("inf")))
        if whole:
            type_ok = type_ok & (num == F.floor(num))
        below, above = _bound_checks(num, spec)
        fits = F.abs(num) < F.lit(2.0 ** 31) if whole else F.lit(True)
        error = (F.when(raw.isNull(), F.lit(f"{f}:missing")).when(~type_ok, F.lit(f"{f}:type"))
                 .when(below | above | ~fits, F.lit(f"{f}:range")))
        return F.struct(error.alias("error"), F.when(type_ok & fits, num.cast("int") if whole else num).alias("value"))

    return once(F.when(raw.rlike(NUMBER_PATTERN), raw.try_cast("double")), rules)


def whole_number(raw: Column) -> Column:
    """A text as a long; null if it is no whole number or too large."""
    num = F.when(raw.rlike(NUMBER_PATTERN), raw.try_cast("double"))
    return F.when(raw.rlike(r"^[+-]?\d+$"), raw.try_cast("long")).when(
        (num == F.floor(num)) & (F.abs(num) < F.lit(9.0e18)), num.cast("long"))


def validate_bodies(df: DataFrame, specs: list, body: str = "body", extra_fields: tuple = ("applicant_id",)
                    ) -> DataFrame:
    """Add ``errors`` (sorted rule codes), ``accepted`` and one typed column per feature.

    ``specs`` are the feature spec rows (a handful, collected by the caller)."""
    names = [s["feature"] for s in specs]
    parsed = F.from_json(F.col(body), body_schema([*names, *extra_fields]),
                         STRICT | {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE"})

    def of_fields(j: Column) -> Column:
        checked = F.struct(*[check_field(j[s["feature"]], s).alias(s["feature"]) for s in specs])
        return once(checked, lambda c: F.struct(
            F.array_sort(F.array_compact(F.array(*[c[f]["error"] for f in names]))).alias("errors"),
            whole_number(j["applicant_id"]).alias("applicant_id"), *[c[f]["value"].alias(f) for f in names]))

    def of_body(r: Column) -> Column:
        valid = r["j"].isNotNull() & r["j"]["_corrupt"].isNull() & r["is_object"]
        return F.when(valid, of_fields(r["j"]))

    read = F.struct(parsed.alias("j"), is_json_object(F.col(body)).alias("is_object"))
    out = df.withColumn("_checked", once(read, of_body))
    errors = F.coalesce(F.col("_checked")["errors"], F.array(F.lit("invalid_json")))
    out = out.select("*", errors.alias("errors"), *[F.col("_checked")[c].alias(c) for c in ("applicant_id", *names)])
    return out.withColumn("accepted", F.size("errors") == 0).drop("_checked")
