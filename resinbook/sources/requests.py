"""The API request log: body schemas per kind, typing and quarantine.

Every request row carries ``seq`` (arrival order), ``kind``, an optional
``target_id`` and a JSON ``body``.  Bodies are parsed with a declared schema
per kind.  Scalars are read as text and cast afterwards, because clients send
numbers both as JSON numbers and as JSON strings; list and object values read
into a text field arrive as compact JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from resinbook.functions.json_cols import valid_json
from resinbook.sources import schemas

S = T.StringType()

INVOICE_LINE = T.StructType([T.StructField(n, S) for n in (
    "product_id", "quotation_item_id", "item_type", "item_name", "description", "quantity", "unit",
    "unit_price", "discount_percent", "discount_amount", "tax_rate")])

CART_ITEM = T.StructType([T.StructField(n, S) for n in (
    "id", "name", "description", "quantity", "unit", "price", "total", "isService", "category")])

CUSTOMER = T.StructType([T.StructField(n, S) for n in (
    "name", "email", "phone", "company", "projectName", "deliveryAddress", "notes")])

INVOICE_HEADER_FIELDS = (
    "quotation_id", "customer_name", "customer_email", "customer_company", "customer_phone",
    "customer_address", "customer_tax_id", "issue_date", "payment_terms", "subtotal", "tax_rate",
    "tax_amount", "discount_type", "discount_value", "shipping_amount", "total", "notes", "status")


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, S) for n in names]


def _columns_of(schema: T.StructType, *extra: str) -> list[T.StructField]:
    names = [f.name for f in schema.fields] + [e for e in extra if e not in schema.fieldNames()]
    return _strings(*names)


#: Body schema of every kind that carries fields.
BODY_SCHEMAS: dict[str, T.StructType] = {
    "payment": T.StructType(_strings("amount", "payment_date", "payment_method", "reference_number", "notes")),
    "quotation_submit": T.StructType(
        [T.StructField("customer", CUSTOMER), T.StructField("items", T.ArrayType(CART_ITEM))]
        + _strings("subtotal", "vat", "total", "notes")),
    "invoice_create": T.StructType(
        _strings(*INVOICE_HEADER_FIELDS) + [T.StructField("items", T.ArrayType(INVOICE_LINE))]),
    "invoice_patch": T.StructType(
        [f for f in _columns_of(schemas.INVOICES, "amount_paid") if f.name != "items"]
        + [T.StructField("items", T.ArrayType(INVOICE_LINE))]),
    "invoice_mark_paid": T.StructType(_strings("payment_method", "reference_number", "payment_date")),
    "quotation_status": T.StructType(_strings("status")),
    "quotation_notes": T.StructType(_strings("admin_notes")),
    "product_create": T.StructType(_columns_of(schemas.PRODUCTS, "seo_slug")),
    "product_patch": T.StructType(_columns_of(schemas.PRODUCTS, "seo_slug")),
    "product_bulk": T.StructType([T.StructField("productIds", T.ArrayType(S))] + _strings("action", "value")),
    "project_create": T.StructType(_columns_of(schemas.PROJECTS)),
    "project_patch": T.StructType(_columns_of(schemas.PROJECTS)),
    "gallery_create": T.StructType(_columns_of(schemas.GALLERY_ITEMS)),
    "gallery_patch": T.StructType(_columns_of(schemas.GALLERY_ITEMS)),
    "gallery_bulk": T.StructType([T.StructField("itemIds", T.ArrayType(S))] + _strings("action", "value")),
    "user_register": T.StructType(_strings("username", "name", "email")),
    "user_update": T.StructType(_strings("name", "email", "role", "is_active")),
    "login": T.StructType(_strings("username", "succeeded")),
}

#: Kinds whose requests carry no body.
BODYLESS_KINDS = (
    "invoice_view", "invoice_mark_sent", "invoice_duplicate", "invoice_delete", "quotation_view",
    "quotation_convert", "quotation_delete", "notification_read", "product_delete", "project_delete",
    "gallery_delete", "user_delete",
)

KNOWN_KINDS = tuple(BODY_SCHEMAS) + BODYLESS_KINDS

#: Kinds that act on one existing row named by ``target_id``.
TARGETED_KINDS = (
    "payment", "invoice_patch", "invoice_view", "invoice_mark_sent", "invoice_duplicate",
    "invoice_delete", "invoice_mark_paid", "quotation_view", "quotation_convert", "quotation_delete",
    "quotation_status", "quotation_notes", "product_patch", "project_patch", "gallery_patch",
    "product_delete", "project_delete", "gallery_delete", "user_update", "user_delete",
)


def body_is_object(body: Column) -> Column:
    """True when the body is a well-formed JSON object."""
    return valid_json(body) & F.json_object_keys(body).isNotNull()


def of_kind(api_requests: DataFrame, *kinds: str) -> DataFrame:
    """Requests of the given kinds with their body parsed.

    Adds ``b`` (the body struct, all scalars as text), ``keys`` (the body's
    top-level keys, so that a key sent as null can be told from an absent one)
    and ``malformed`` (the body is null or not a JSON object).
    """
    df = api_requests.filter(F.col("kind").isin(*kinds))
    fields: dict[str, T.StructField] = {}
    for kind in kinds:
        for f in BODY_SCHEMAS.get(kind, T.StructType([])).fields:
            fields.setdefault(f.name, f)
    schema = T.StructType(list(fields.values()))
    df = df.withColumn("keys", F.json_object_keys("body")).withColumn("malformed", ~body_is_object(F.col("body")))
    if fields:
        df = df.withColumn("b", F.from_json("body", schema))
    return df


def has_key(name: str) -> Column:
    return F.coalesce(F.array_contains(F.col("keys"), name), F.lit(False))


def field(name: str) -> Column:
    return F.col("b").getField(name)


def typed(value: Column, dtype) -> Column:
    """Casts body text to a type; text that does not parse gives null."""
    return value.try_cast(dtype)


def refusal() -> Column:
    """Why a request row is invalid; null for a valid one."""
    kind = F.col("kind")
    body = F.col("body")
    return (
        F.when(~kind.isin(*KNOWN_KINDS), F.lit("unknown_kind"))
        .when(body.isNull() & ~kind.isin(*BODYLESS_KINDS), F.lit("missing_body"))
        .when(body.isNotNull() & ~valid_json(body), F.lit("malformed_body"))
        .when(F.col("target_id").isNull() & kind.isin(*TARGETED_KINDS), F.lit("missing_target"))
    )


def request_log_ingest(api_requests: DataFrame) -> DataFrame:
    """Validates every request row; one row per input row with ``valid`` and ``reason``."""
    reason = refusal()
    return api_requests.select(
        "seq", "kind", "target_id", "received_at",
        reason.isNull().alias("valid"), reason.alias("reason"))


#: Types of body fields that are not columns of the table that their kind acts on.
_FIELD_TYPES = {"payment_terms": "int", "vat": schemas.MONEY, "price": schemas.MONEY, "isService": "boolean",
                "succeeded": "boolean", "id": "long"}
_KIND_TABLES = {"payment": schemas.INVOICE_PAYMENTS, "quotation_submit": schemas.INVOICES, "invoice": schemas.INVOICES,
                "product": schemas.PRODUCTS, "project": schemas.PROJECTS, "gallery": schemas.GALLERY_ITEMS,
                "user": schemas.ADMIN_USERS, "login": schemas.ADMIN_USERS}


def _typed_value(value: Column, kind: T.DataType, name: str, columns: T.StructType) -> Column:
    """A body value with numbers, dates and flags in their declared types."""
    if isinstance(kind, T.StructType):
        inner = [_typed_value(value.getField(f.name), f.dataType, f.name, columns).alias(f.name) for f in kind.fields]
        return F.when(value.isNotNull(), F.struct(*inner))
    if isinstance(kind, T.ArrayType):
        if isinstance(kind.elementType, T.StructType):
            return F.transform(value, lambda item: _typed_value(item, kind.elementType, name, schemas.INVOICE_ITEMS))
        return F.transform(value, lambda item: typed(item, "long"))
    if name in columns.fieldNames():
        return typed(value, columns[name].dataType)
    return typed(value, _FIELD_TYPES.get(name, "string"))


def typed_requests(api_requests: DataFrame) -> dict[str, DataFrame]:
    """One typed table per kind with its body columns flattened, valid rows only."""
    checked = api_requests.filter(refusal().isNull())
    out = {}
    for kind in KNOWN_KINDS:
        df = checked.filter(F.col("kind") == kind)
        schema = BODY_SCHEMAS.get(kind)
        if schema is not None:
            columns = next((t for start, t in _KIND_TABLES.items() if kind.startswith(start)), T.StructType([]))
            body = [_typed_value(F.col("b").getField(f.name), f.dataType, f.name, columns).alias(f.name)
                    for f in schema.fields]
            df = df.withColumn("b", F.from_json("body", schema)).select(
                "seq", "received_at", "kind", "target_id", "actor_id", "session_id", "client_ip", *body)
        else:
            df = df.drop("body")
        out[kind] = df
    return out


def quarantine(api_requests: DataFrame) -> DataFrame:
    """Invalid request rows with their raw body and the reason."""
    return api_requests.withColumn("reason", refusal()).filter("reason IS NOT NULL")


def ingest_and_publish(api_requests: DataFrame, target: str) -> str:
    """Writes the typed tables and the quarantine into one published run folder."""
    from resinbook.sources.sinks import write_tables
    tables = {f"requests_{k}": v for k, v in typed_requests(api_requests).items()}
    tables["quarantine"] = quarantine(api_requests)
    return write_tables(tables, target)


def json_ingest(spark, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Reads newline-delimited JSON requests from ``path`` with a declared schema.

    Returns (valid rows typed by ``schema``, rejected lines with the raw text
    and the reason 'malformed_body').  Each line is parsed once with
    ``from_json``; a line that is not a JSON object is rejected instead of
    becoming a row of nulls.
    """
    lines = spark.read.text(path).withColumnRenamed("value", "raw")
    parsed = lines.withColumn("ok", body_is_object(F.col("raw"))) \
        .withColumn("doc", F.from_json("raw", schema))
    valid = parsed.filter("ok").select("doc.*")
    rejected = parsed.filter(~F.col("ok")).select("raw", F.lit("malformed_body").alias("reason"))
    return valid, rejected


def partition_request_log(api_requests: DataFrame, target: str) -> str:
    """Writes the request log partitioned by ``kind``, each partition sorted by
    ``seq``, into a published run folder under ``target``.

    Every change job filters the log to one or a few kinds; on this layout the
    filter prunes whole directories instead of scanning the full log, and
    ``table_scan`` reads the folder like the flat file.
    """
    from resinbook.sources.sinks import new_run_folder, publish
    run = new_run_folder(target)
    (api_requests.repartitionByRange("kind", "seq").sortWithinPartitions("kind", "seq")
     .write.partitionBy("kind").parquet(f"{run}/api_requests.parquet"))
    publish(api_requests.sparkSession, run, ["api_requests"])
    return run
