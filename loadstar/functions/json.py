"""JSON access for log payloads.

A payload is parsed once into a variant; fields are then read by path. The rules
follow how the log records are consumed downstream:

* a JSON string gives its decoded text, a number or boolean its JSON text;
* an object or array read as text gives ``''`` (the root-as-text rule);
* JSON null and a missing path give NULL; invalid JSON gives NULL everywhere;
* an integer field is an integer JSON number, or a string of decimal digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstar.functions.text import DIGITS_PATTERN

INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parse(text: Column) -> Column:
    """Parse JSON text into a variant; NULL for invalid JSON."""
    return F.try_parse_json(text)


def with_variant(df: DataFrame, text: str, name: str = "_v") -> DataFrame:
    """Add the parsed form of column ``text`` as ``name``, computed once per row.

    The parser ignores whatever follows a complete value. The text is therefore
    parsed as the first of two elements of an array: trailing text breaks the array
    or changes its length, and gives NULL like all invalid JSON.

    The parse is produced by a one-row generator rather than a projection.
    Predicates on fields of the parsed value (for example a validation status)
    then stay above it, instead of being pushed below and repeating the parse
    in every condition.
    """
    # A repeated key is valid JSON; its last value counts. The parser has no option of its own for it.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    pair = parse(F.concat(F.lit("["), F.col(text), F.lit(",1]")))
    parsed = df.select("*", F.inline(F.array(F.struct(pair.alias("_pair")))))
    whole = at(F.col("_pair"), "$[1]").isNotNull() & at(F.col("_pair"), "$[2]").isNull()
    return parsed.select("*", F.inline(F.array(F.struct(F.when(whole, at(F.col("_pair"), "$[0]")).alias(name))))) \
        .drop("_pair")


def _json_path(path: str) -> str:
    return "$" if path in ("", "$") else (path if path.startswith("$") else f"$.{path}")


def at(v: Column, path: str) -> Column:
    """The variant found at ``path`` (``a.b`` or ``$.a.b``); NULL when missing."""
    return F.try_variant_get(v, _json_path(path), "variant")


def kind(v: Column, path: str = "$") -> Column:
    """Variant type name at ``path``: ``OBJECT<...>``, ``ARRAY<...>``, ``STRING``,
    ``BIGINT``, ``DECIMAL(p,s)``, ``DOUBLE``, ``BOOLEAN`` or ``VOID`` (JSON null)."""
    return F.schema_of_variant(at(v, path))


def is_container(k: Column) -> Column:
    return k.startswith("OBJECT") | k.startswith("ARRAY")


def is_number(v: Column, path: str) -> Column:
    k = kind(v, path)
    return k.startswith("DECIMAL") | k.isin("DOUBLE", "FLOAT", *INTEGER_KINDS)


def root_is_object(v: Column, raw: Column) -> Column:
    """Whether parsed JSON text is an object, judged from its first character.

    Cheaper than asking the variant for its type, which builds a schema of the
    whole document.
    """
    return F.coalesce(v.isNotNull() & raw.rlike(r"\A\s*\{"), F.lit(False))


def root_text(v: Column, raw: Column) -> Column:
    """The JSON root as text: ``''`` for an object or array, NULL for JSON null or
    invalid text, else the scalar's text."""
    container = raw.rlike(r"\A\s*[\{\[]")
    number = F.regexp_extract(raw, r"\A\s*(-?[0-9]\S*)\s*\z", 1)
    return (F.when(v.isNull(), F.lit(None).cast("string"))
             .when(container, F.lit(""))
             .when(number != "", number)
             .otherwise(_scalar_text(v, F.schema_of_variant(v), "$")))


def _scalar_text(v: Column, k: Column, path: str) -> Column:
    # Variant keeps fractional numbers as decimals and renders 39.0 as "39";
    # through a double they keep their written form ("39.0", "23.66").
    jp = _json_path(path)
    fractional = k.startswith("DECIMAL") | k.isin("DOUBLE", "FLOAT")
    return (F.when(fractional, F.try_variant_get(v, jp, "double").cast("string"))
             .otherwise(F.try_variant_get(v, jp, "string")))


def text_at(v: Column, path: str = "$", raw: Column | None = None) -> Column:
    """Value at ``path`` as text, under the root-as-text rule for containers.

    With the ``raw`` JSON text, a number comes as it is written there, if the first
    number under that name is the one at ``path``.
    """
    k = kind(v, path)
    scalar = _scalar_text(v, k, path)
    if raw is not None:
        name = path.rsplit(".", 1)[-1]
        written = F.regexp_extract(raw, rf'"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
        same = written.try_cast("double") == F.try_variant_get(v, _json_path(path), "double")
        scalar = F.when((k != "STRING") & same, written).otherwise(scalar)
    return (F.when(k.isNull() | (k == "VOID"), F.lit(None).cast("string"))
             .when(is_container(k), F.lit(""))
             .otherwise(scalar))


def string_at(v: Column, path: str) -> Column:
    """Value at ``path`` when it is a JSON string, else NULL."""
    return F.when(kind(v, path) == "STRING", F.try_variant_get(v, _json_path(path), "string"))


def int_at(v: Column, path: str, dtype: str = "bigint") -> Column:
    """Integer at ``path``: an integer JSON number or a string of decimal digits
    that fits ``dtype``; NULL otherwise (fractions, exponents, other types)."""
    k = kind(v, path)
    jp = _json_path(path)
    as_text = F.try_variant_get(v, jp, "string")
    return (F.when(k.isin(*INTEGER_KINDS), F.try_variant_get(v, jp, "bigint").try_cast(dtype))
             .when((k == "STRING") & as_text.rlike(DIGITS_PATTERN), as_text.try_cast(dtype)))


def encode_object(fields: dict[str, Column]) -> Column:
    """Compact JSON object text; NULL fields are left out, ``{}`` when all are NULL.

    Non-ASCII characters are written as themselves; quote, backslash and control
    characters are escaped.
    """
    return F.to_json(F.struct(*[c.alias(k) for k, c in fields.items()]))
