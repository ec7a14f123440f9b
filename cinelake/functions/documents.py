"""JSON response bodies: validity, typed parsing and serialisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake import schemas


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_json_object(body: str | Column) -> Column:
    """True when the text parses as one JSON object; false for null, truncated text, arrays or scalars."""
    text = _col(body)
    # Spark reads only the first value, so text behind it shows as a broken or longer object around it.
    alone = F.json_object_keys(F.concat(F.lit('{"body":'), text, F.lit(',"~end":0}'))) == F.array(F.lit("body"), F.lit("~end"))
    # Spark also takes single quotes; in JSON they stand only inside double-quoted text.
    outside = F.regexp_replace(text, r'"(?:[^"\\]|\\.)*+"', "")
    quoted = F.contains(text, F.lit("'")) & F.contains(outside, F.lit("'"))
    return F.coalesce(F.json_object_keys(text).isNotNull() & alone & ~quoted, F.lit(False))


def untyped_texts(kind: T.DataType) -> T.DataType:
    """The type with variants in place of texts: read as text, a JSON number or object would pass for one."""
    if isinstance(kind, T.StringType):
        return T.VariantType()
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(untyped_texts(kind.elementType))
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, untyped_texts(f.dataType)) for f in kind])
    return kind


def only_texts(value: Column, kind: T.DataType) -> Column:
    """A value read as ``untyped_texts(kind)`` in its declared type; where text is declared, all else is null."""
    if isinstance(kind, T.StringType):
        return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda v: only_texts(v, kind.elementType))
    if isinstance(kind, T.StructType):
        fields = [only_texts(value.getField(f.name), f.dataType).alias(f.name) for f in kind]
        return F.when(value.isNotNull(), F.struct(*fields))
    return value


def parse(body: str | Column, schema: T.StructType) -> Column:
    """Typed document: fields read by name; absent fields and values of the wrong type are null."""
    doc = F.from_json(_col(body), untyped_texts(schema), {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false"})
    # Inside an array's transform the body is parsed once, however many fields are used.
    return F.transform(F.array(doc), lambda d: only_texts(d, schema))[0]


def parse_detail(body: str | Column) -> Column:
    """A film-detail body as a typed document."""
    return parse(body, schemas.MOVIE_DETAIL)


def parse_person_credits(body: str | Column) -> Column:
    """A person-credits body as a typed document (cast list)."""
    return parse(body, schemas.PERSON_CREDITS)


def parse_top_rated(body: str | Column) -> Column:
    """A top-rated listing page as a typed document."""
    return parse(body, schemas.TOP_RATED_PAGE)


def to_json_keep_nulls(doc: str | Column) -> Column:
    """JSON text with every declared field present (nulls written) and non-ASCII text unescaped."""
    return F.to_json(_col(doc), {"ignoreNullFields": "false"})
