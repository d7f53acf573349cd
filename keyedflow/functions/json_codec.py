"""JSON payloads of the banking records, as Column expressions.

Decoding is strict about JSON types, like a typed object mapper: a field
declared as text must be a JSON string, an integer field a JSON integer, an
instant an ISO-8601 string.  A payload that breaks any of these is a
*reject*; a null value or the JSON literal ``null`` is a *tombstone* (a
delete in a table); everything else is *ok*.  Missing fields and JSON nulls
decode to SQL null, unknown fields are ignored.

Payloads are parsed once into Spark's VARIANT type (``try_parse_json``),
which keeps the JSON type of every value, and once by the typed JSON reader
(``from_json``), which yields the values; all checks run on the JVM and no
Python touches a record.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OK, TOMBSTONE, REJECT = "ok", "tombstone", "reject"

# An ISO-8601 instant in UTC: date, 'T', time to the second, an optional
# fraction, and the 'Z' suffix, e.g. 2018-10-01T10:30:01Z or
# 2026-11-02T10:00:00.100Z.
ISO_INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z$"

# JSON value starting an object, after optional JSON whitespace.
JSON_OBJECT_START = r"^[ \t\n\r]*\{"


@dataclass(frozen=True)
class Field:
    """One JSON field: its name in the payload, its JSON kind, its column name."""

    path: str
    kind: str  # text | int | long | number | instant
    column: str


CUSTOMER_FIELDS = (
    Field("customerId", "text", "customerId"),
    Field("name", "text", "name"),
    Field("age", "int", "age"),
)
ACCOUNT_FIELDS = (
    Field("customerId", "text", "customerId"),
    Field("accountNumber", "long", "accountNumber"),
    Field("lastBankBalance", "number", "lastBankBalance"),
    Field("accountCreationTime", "instant", "accountCreationTime"),
    Field("accountLastUsed", "instant", "accountLastUsed"),
)
CUSTOMER_COLUMNS = [
    "customerId",
    "name",
    "age",
    "accountNumber",
    "lastBankBalance",
    "accountCreationTime",
    "accountLastUsed",
]
ACCOUNT_COLUMNS = [f.column for f in ACCOUNT_FIELDS]


def _json_type(variant: Column, path: str) -> Column:
    """Spark's name for the JSON type at ``path``: STRING, BIGINT, DECIMAL(p,s),
    DOUBLE, BOOLEAN, OBJECT<...>, ARRAY<...>, VOID for JSON null, or SQL null
    when the field is missing."""
    return F.schema_of_variant(F.variant_get(variant, path, "variant"))


def _fits(t: Column, typed: Column, kind: str) -> Column:
    """Whether a text or instant field of JSON type ``t`` (typed value
    ``typed``) is well formed: absent, JSON null, or a JSON string (that
    parses as an ISO-8601 instant, for instants)."""
    absent = t.isNull() | (t == F.lit("VOID"))
    if kind == "text":
        return absent | (t == F.lit("STRING"))
    if kind == "instant":
        return absent | ((t == F.lit("STRING")) & typed.isNotNull())
    raise ValueError(f"no JSON type check for kind {kind!r}")


_SQL_TYPE = {"text": "string", "int": "int", "long": "bigint", "number": "double", "instant": "string"}


def _typed(raw: Column, kind: str) -> Column:
    """A value read by the typed JSON reader, as its SQL type; instants are
    read as text and accepted only in ISO-8601 UTC form."""
    if kind == "instant":
        return F.when(raw.rlike(ISO_INSTANT_PATTERN), raw.try_cast("timestamp"))
    return raw


def _all(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


# Field kinds whose JSON type the typed reader cannot check.
_NEEDS_JSON_TYPE = ("text", "instant")

_V = "_payload"
_R = "_record"
_CORRUPT = "_corrupt"


def _reader_schema(fields: list[tuple[str, str, str | None]], nested: str | None) -> str:
    """DDL of the typed reader for the declared fields (nested object fields
    as a struct), plus the corrupt-record column."""
    top, inner = [], []
    for path, kind, _ in fields:
        name = path.split(".")[-1]
        if nested and path.startswith(nested + "."):
            inner.append(f"`{name}` {_SQL_TYPE[kind]}")
        else:
            top.append(f"`{name}` {_SQL_TYPE[kind]}")
    if nested:
        top.append(f"`{nested.split('.')[-1]}` struct<{', '.join(inner)}>")
    return ", ".join([*top, f"`{_CORRUPT}` string"])


def _end_mark(value: Column) -> Column:
    """Stands behind a payload while it is parsed.  No payload contains its own hash."""
    return F.xxhash64(value).cast("string")


def _parsed(value: Column) -> Column:
    """The payload as the first of two array elements: a parser stops after the first
    complete value, so the mark behind the payload is only found if nothing but the
    record stands before it."""
    return F.try_parse_json(F.concat(F.lit("["), value, F.lit(',"'), _end_mark(value), F.lit('"]')))


def _is_single(parsed: Column, value: Column) -> Column:
    return F.coalesce(F.try_variant_get(parsed, "$[1]", "string") == _end_mark(value), F.lit(False))


def _reader_field(path: str) -> Column:
    parts = path[2:].split(".")
    col = F.col(_R)
    for p in parts:
        col = col.getField(p)
    return col


def _decode(df: DataFrame, value_col: str, fields: list[tuple[str, str, str | None]], nested: str | None) -> DataFrame:
    """Classify and type every payload.

    Values come from one pass of the typed JSON reader, which already
    rejects (flags as corrupt) a wrongly typed number, integer or nested
    object.  The reader turns any JSON value into text, though, so text and
    instant fields are checked against their JSON type from one VARIANT
    parse (``schema_of_variant``), which also rejects input that is not a
    single well-formed JSON value.  Each is computed once per record in its
    own projection.
    """
    # A field that occurs twice counts with its last value, as the reader takes it.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = df.withColumn(_V, _parsed(F.col(value_col))).withColumn(
        _R,
        F.from_json(
            F.col(value_col),
            _reader_schema(fields, nested),
            {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, "allowNonNumericNumbers": "false"},
        ),
    )
    v = F.col(_V)
    typed_cols = {}
    for i, (path, kind, _) in enumerate(fields):
        if kind in _NEEDS_JSON_TYPE:
            typed_cols[f"_t{i}"] = _json_type(v, "$[0]" + path[1:])
        typed_cols[f"_x{i}"] = _typed(_reader_field(path), kind)
    typed = parsed.withColumns(typed_cols)
    top_ok = [
        _fits(F.col(f"_t{i}"), F.col(f"_x{i}"), kind)
        for i, (_, kind, _) in enumerate(fields)
        if kind in _NEEDS_JSON_TYPE
    ]
    value = F.col(value_col)
    record = F.variant_get(v, "$[0]", "variant")
    single = _is_single(v, value)
    tombstone = value.isNull() | F.coalesce(F.is_variant_null(record), F.lit(False))
    is_object = (
        record.isNotNull() & single & value.rlike(JSON_OBJECT_START) & F.col(_R).getField(_CORRUPT).isNull()
    )
    status = (
        F.when(tombstone, F.lit(TOMBSTONE))
        .when(is_object & _all(top_ok), F.lit(OK))
        .otherwise(F.lit(REJECT))
    )
    # Observing decode counts also fences the plan: a later filter on the
    # status cannot be pushed below this point and inlined into the parse.
    checked = typed.withColumn("status", status).observe(
        f"decode-{uuid.uuid4().hex[:8]}",
        F.count_if(F.col("status") == F.lit(OK)).alias("ok"),
        F.count_if(F.col("status") == F.lit(TOMBSTONE)).alias("tombstone"),
        F.count_if(F.col("status") == F.lit(REJECT)).alias("reject"),
    )
    ok_row = F.col("status") == F.lit(OK)
    outputs = [
        F.when(ok_row, F.col(f"_x{i}")).alias(column)
        for i, (_, _, column) in enumerate(fields)
        if column is not None
    ]
    return checked.select(*df.columns, "status", *outputs)


def decode_customer(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``status`` and the seven typed Customer columns, from the JSON payload.

    Payload columns are null unless the status is ok; a null or missing
    ``accountDetails`` nulls the five account columns.
    """
    fields = [(f"$.{f.path}", f.kind, f.column) for f in CUSTOMER_FIELDS]
    for f in ACCOUNT_FIELDS:
        # The nested customerId must be text, but is not a column of its own.
        column = None if f.column == "customerId" else f.column
        fields.append((f"$.accountDetails.{f.path}", f.kind, column))
    return _decode(df, value_col, fields, nested="$.accountDetails")


def decode_account(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``status`` and the five typed AccountDetails columns."""
    fields = [(f"$.{f.path}", f.kind, f.column) for f in ACCOUNT_FIELDS]
    return _decode(df, value_col, fields, nested=None)


# Text that is a JSON number, and one without fraction or exponent.
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
JSON_INTEGER = r"^-?(0|[1-9][0-9]*)$"


def edit_fields(value: Column, edits: Mapping[str, Callable[[Column], Column]]) -> Column:
    """The payload with some of its fields changed.

    ``edits`` maps a field, or ``object.field`` for one inside an object, to a rule
    that takes and returns its VARIANT value.  Missing fields stay missing.  A payload
    that isn't a single JSON object gives null.
    """
    nested: dict[str, dict[str, Callable[[Column], Column]]] = {}
    for path, rule in edits.items():
        outer, _, inner = path.rpartition(".")
        nested.setdefault(outer, {})[inner] = rule

    def edited(fields: Column, rules: Mapping[str, Callable[[Column], Column]]) -> Column:
        def changed(name: Column, old: Column) -> Column:
            new = F.when(F.lit(False), old)
            for field, rule in rules.items():
                new = new.when(name == field, rule(old))
            return new.otherwise(old)

        return F.transform_values(fields, changed)

    def inside(rules: Mapping[str, Callable[[Column], Column]]) -> Callable[[Column], Column]:
        def rule(old: Column) -> Column:
            fields = F.try_variant_get(old, "$", "map<string,variant>")
            return F.coalesce(F.parse_json(F.to_json(edited(fields, rules))), old)

        return rule

    parsed = _parsed(value)
    top = nested.pop("", {}) | {outer: inside(rules) for outer, rules in nested.items()}
    record = F.try_variant_get(F.variant_get(parsed, "$[0]", "variant"), "$", "map<string,variant>")
    return F.when(_is_single(parsed, value), F.to_json(edited(record, top)))


def unquoted(pattern: str) -> Callable[[Column], Column]:
    """A rule for ``edit_fields``: text that matches ``pattern`` becomes the JSON value
    that it spells."""

    def rule(old: Column) -> Column:
        text = F.when(F.schema_of_variant(old) == "STRING", F.try_variant_get(old, "$", "string"))
        return F.when(text.rlike(pattern), F.try_parse_json(text)).otherwise(old)

    return rule


def iso_instant(ts: Column) -> Column:
    """Render a timestamp as an ISO-8601 UTC instant with a Z suffix.

    Whole seconds omit the fraction; otherwise milliseconds (or
    microseconds, when present) are written, as an ``Instant`` prints.
    """
    micros = F.unix_micros(ts)
    frac = F.pmod(micros, F.lit(1_000_000))
    # Render the UTC wall clock whatever the session time zone is.
    utc = F.to_utc_timestamp(ts, F.current_timezone())
    return (
        F.when(ts.isNull(), F.lit(None).cast("string"))
        .when(frac == 0, F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss'Z'"))
        .when(F.pmod(micros, F.lit(1000)) == 0, F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"))
        .otherwise(F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"))
    )


def customer_json(customer_id: Column, name: Column, age: Column, account: Column) -> Column:
    """Serialize a Customer to its JSON wire form.

    Null fields are written as JSON null; instants as ISO-8601 text.
    ``account`` is the AccountDetails struct or null.
    """
    account_out = F.when(
        account.isNotNull(),
        F.struct(
            account.getField("customerId").alias("customerId"),
            account.getField("accountNumber").alias("accountNumber"),
            account.getField("lastBankBalance").alias("lastBankBalance"),
            iso_instant(account.getField("accountCreationTime")).alias("accountCreationTime"),
            iso_instant(account.getField("accountLastUsed")).alias("accountLastUsed"),
        ),
    )
    record = F.struct(
        customer_id.alias("customerId"),
        name.alias("name"),
        age.alias("age"),
        account_out.alias("accountDetails"),
    )
    return F.to_json(record, {"ignoreNullFields": "false"})
