"""Typed fields from JSON text.

Each text is parsed once into a VARIANT value with ``try_parse_json``; the
helpers read fields from it by JSON path. Unlike ``from_json`` this keeps a
quoted ``"12"`` readable as a number and keeps every digit of a decimal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON's white space characters: space, tab, line feed, carriage return.
JSON_BLANKS = " \t\n\r"

INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def strip_blanks(text: Column) -> Column:
    """``text`` without surrounding JSON white space."""
    return F.trim(text, F.lit(JSON_BLANKS))


def parse_object(stripped: Column, mark: Column) -> Column:
    """A two-element array of the JSON object in ``stripped`` and ``mark``, as VARIANT; null if the text is nothing but that.

    The parser stops after the first value and ignores what follows it. Inside
    an array it can't: text after the object breaks the array or moves the
    mark, which is a hash of the text, so the text can't hold it.
    """
    return F.when(stripped.startswith("{"), F.try_parse_json(F.concat(F.lit("["), stripped, F.lit(',"'), mark, F.lit('"]'))))


def _whole_object(marked: Column, mark: Column) -> Column:
    """The object of ``marked`` (see ``parse_object``) if ``mark`` comes right after it and last."""
    whole = (F.try_variant_get(marked, "$[1]", "string") == mark) & node(marked, "$[2]").isNull()
    return F.when(whole, node(marked, "$[0]"))


def with_parsed(df: DataFrame, text_col: str, name: str = "_v") -> DataFrame:
    """Adds ``name``: the VARIANT of the JSON object in ``text_col``, parsed once per row.

    A filter on fields of a parsed value would otherwise be pushed below the
    projection that parses it, with the parse copied into every reference
    (a dozen parses per row for a validity check). Producing the value from a
    one-element ``inline`` keeps it a column of its own that filters read.
    """
    stripped = df.withColumn("_stripped", strip_blanks(F.col(text_col)))
    hashed = stripped.withColumn("_mark", F.xxhash64("_stripped").cast("string"))
    marked = with_computed_once(hashed, {"_marked": parse_object(F.col("_stripped"), F.col("_mark"))})
    return with_computed_once(marked, {name: _whole_object(F.col("_marked"), F.col("_mark"))}).drop("_stripped", "_mark", "_marked")


def with_computed_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Adds ``columns``, each evaluated once per row even when later filters read them."""
    row = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(row)))


def node(v: Column, path: str) -> Column:
    """The value at ``path`` as a VARIANT; SQL null when the path is absent."""
    return F.variant_get(v, path, "variant")


def kind(v: Column, path: str) -> Column:
    """The JSON type at ``path``: 'STRING', 'BIGINT', 'OBJECT<...>', 'VOID' for null, ..."""
    return F.schema_of_variant(node(v, path))


def present(v: Column, path: str) -> Column:
    """True when ``path`` exists and is not JSON null."""
    n = node(v, path)
    return n.isNotNull() & ~F.is_variant_null(n)


def is_string(v: Column, path: str) -> Column:
    return F.coalesce(kind(v, path) == F.lit("STRING"), F.lit(False))


def is_object(v: Column, path: str) -> Column:
    return F.coalesce(kind(v, path).startswith("OBJECT"), F.lit(False))


def text(v: Column, path: str) -> Column:
    """The value at ``path`` as text: strings as they are, numbers as decimal text."""
    return F.try_variant_get(v, path, "string")


def integer(v: Column, path: str) -> Column:
    """A 64-bit integer from a JSON integer or a string of decimal digits, else null."""
    k = kind(v, path)
    s = text(v, path)
    return (
        F.when(k.isin(*INTEGER_KINDS), F.try_variant_get(v, path, "bigint"))
        .when((k == "STRING") & s.rlike("^[0-9]+$"), s.try_cast("bigint"))
    )


def money(v: Column, path: str) -> Column:
    """An amount exact to the cent from a JSON number or a numeric string."""
    return F.try_variant_get(v, path, "decimal(18,2)")


def utc_time(v: Column, path: str) -> Column:
    """A timestamp from 'yyyy-MM-dd HH:mm:ss' text, read in the session zone (UTC)."""
    return F.try_to_timestamp(text(v, path), F.lit("yyyy-MM-dd HH:mm:ss"))


def json_text(v: Column, path: str) -> Column:
    """The value at ``path`` re-serialised as JSON text; null when absent or JSON null."""
    n = node(v, path)
    return F.when(n.isNotNull() & ~F.is_variant_null(n), F.to_json(n))
