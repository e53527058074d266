"""Reading change events: one JSON message in, typed order fields and a disposition out.

A message is UTF-8 JSON, either a bare event ``{"before", "after", "op", ...}`` or the
same event wrapped as ``{"schema": ..., "payload": {...}}``.  The text is parsed into a
Spark VARIANT, which keeps each value's JSON type, so a number can be told from a number
written as text, a JSON null from a missing field and ``{}`` from a row of nulls.  All of
it runs as built-in expressions; no message can raise and stop a stream.

Every record gets exactly one disposition, the first that applies:

``tombstone``   the value is null or empty
``malformed``   not valid UTF-8, not JSON, not an object, or a ``payload`` that is not an object
``skipped_op``  the event's op is not ``c`` (create) or ``r`` (snapshot read)
``no_row``      ``after`` is absent, null, not an object or empty
``bad_type``    ``order_id`` not an integer, ``amount`` not a number, ``order_date`` not text
``rejected``    the amount is null, absent or below zero
``accepted``    everything else; only these are staged and loaded
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesledger.functions.dates import order_day

OBJECT = "map<string,variant>"
ROW_FIELDS = ["order_id", "sales_rep", "region", "product", "amount", "order_date"]
DISPOSITIONS = ["tombstone", "malformed", "skipped_op", "no_row", "bad_type", "rejected",
                "accepted"]
# Dispositions of records that failed and belong in the dead-letter table.
FAILED_DISPOSITIONS = ["malformed", "bad_type", "rejected"]
LOADED_OPS = ["c", "r"]


def _field(obj: Column, name: str) -> Column:
    return F.try_element_at(obj, F.lit(name))


def _json_type(value: Column) -> Column:
    """Type name of a variant value: STRING, BIGINT, DECIMAL(p,s), DOUBLE, VOID (JSON null)..."""
    return F.schema_of_variant(value)


def _is_number(type_name: Column) -> Column:
    return type_name.isin("BIGINT", "DOUBLE", "FLOAT") | type_name.startswith("DECIMAL")


def _computed_once(df: DataFrame, keep: list[str], **columns: Column) -> DataFrame:
    """``keep`` plus ``columns``, computed in a one-row generator.

    Catalyst pushes a filter through plain projections by inlining their expressions,
    so a later filter on the disposition would parse and unwrap each message once per
    field it reads.  A filter on generated columns stays above the generator, which
    evaluates each expression once per record.
    """
    generated = F.struct(*[value.alias(name) for name, value in columns.items()])
    return df.select(*keep, F.inline(F.array(generated)))


def decode_change_log(log: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decode the ``value`` bytes of a change log and judge each record.

    Keeps ``partition``, ``offset``, ``timestamp``, ``value`` and the columns ``keep`` and adds ``op``,
    ``disposition``, the ``after`` object as a map of variants, the six typed row fields
    (``order_date`` still as text), ``order_date_days`` for integer dates and the JSON
    type names of ``order_id``, ``amount`` and ``order_date``.  Works on batch and
    streaming frames alike and needs no shuffle.  Sets ``spark.sql.variant.allowDuplicateKeys``
    for the session.
    """
    # A repeated name keeps its last value, as JSON readers do.
    log.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.col("value").cast("string")
    # The parser stops after one value and ignores what follows.  Inside an array it stops at the
    # bracket that closes it, so text after the object shows, unless the text itself has one there.
    # Then the text must be valid as a field too.
    array = F.when(F.is_valid_utf8(text), F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))))
    closes_early = text.rlike(r"\}\s*\]")
    field = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    position = ["partition", "offset", "timestamp", "value", *keep]
    parsed = _computed_once(
        log, position, _empty=F.col("value").isNull() | (F.octet_length("value") == 0), _array=array,
        _whole=F.when(closes_early, field.isNotNull()).otherwise(True))
    alone = F.col("_whole") & F.try_variant_get("_array", "$[1]", "variant").isNull()
    opened = _computed_once(parsed, [*position, "_empty"],
                            _top=F.when(alone, F.try_variant_get("_array", "$[0]", OBJECT)))
    unwrapped = _computed_once(
        opened, [*position, "_empty", "_top"],
        _wrapped=F.map_contains_key("_top", "payload"),
        _payload=F.try_variant_get(_field(F.col("_top"), "payload"), "$", OBJECT))
    event = F.when(F.col("_wrapped"), F.col("_payload")).otherwise(F.col("_top"))
    op_value = _field(event, "op")
    fields = _computed_once(
        unwrapped, [*position, "_empty"],
        _malformed=F.col("_top").isNull() | (F.col("_wrapped") & F.col("_payload").isNull()),
        op=F.when(_json_type(op_value) == "STRING", F.try_variant_get(op_value, "$", "string")),
        after=F.try_variant_get(_field(event, "after"), "$", OBJECT),
        _before=F.try_variant_get(_field(event, "before"), "$", OBJECT))
    after = F.col("after")
    typed = fields.select(
        "*",
        _json_type(_field(after, "order_id")).alias("id_type"),
        _json_type(_field(after, "amount")).alias("amount_type"),
        _json_type(_field(after, "order_date")).alias("date_type"),
    )
    id_type, amount_type, date_type = F.col("id_type"), F.col("amount_type"), F.col("date_type")
    amount = F.when(_is_number(amount_type),
                    F.try_variant_get(_field(after, "amount"), "$", "double"))
    before_id = _field(F.col("_before"), "order_id")
    out = typed.select(
        "*",
        F.when(id_type == "BIGINT", F.try_variant_get(_field(after, "order_id"), "$", "bigint"))
        .alias("order_id"),
        *[F.try_variant_get(_field(after, name), "$", "string").alias(name)
          for name in ("sales_rep", "region", "product")],
        amount.alias("amount"),
        F.when(date_type == "STRING", F.try_variant_get(_field(after, "order_date"), "$", "string"))
        .alias("order_date"),
        F.when(date_type == "BIGINT", F.try_variant_get(_field(after, "order_date"), "$", "int"))
        .alias("order_date_days"),
        F.when(_json_type(before_id) == "BIGINT", F.try_variant_get(before_id, "$", "bigint"))
        .alias("before_order_id"),
    )
    bad_id = id_type.isNotNull() & ~id_type.isin("BIGINT", "VOID")
    bad_amount = amount_type.isNotNull() & ~(_is_number(amount_type) | (amount_type == "VOID"))
    bad_date = date_type.isNotNull() & ~date_type.isin("STRING", "VOID")
    disposition = (
        F.when(F.col("_empty"), "tombstone")
        .when(F.col("_malformed"), "malformed")
        .when(F.col("op").isNull() | ~F.col("op").isin(*LOADED_OPS), "skipped_op")
        .when(after.isNull() | (F.size(after) == 0), "no_row")
        .when(bad_id | bad_amount | bad_date, "bad_type")
        .when(F.col("amount").isNull() | (F.col("amount") < 0), "rejected")
        .otherwise("accepted")
    )
    return out.withColumn("disposition", disposition).drop("_empty", "_malformed", "_before")


def accepted_rows(decoded: DataFrame) -> DataFrame:
    """Accepted records as order rows: position, six typed fields, order day parsed."""
    return decoded.where(F.col("disposition") == "accepted").select(
        "partition", "offset", "timestamp",
        "order_id", "sales_rep", "region", "product", "amount",
        F.col("order_date").alias("order_date_text"),
        order_day(F.col("order_date")).alias("order_date"),
    )


def extra_fields(after: Column) -> Column:
    """Fields of ``after`` beyond the six order columns, as text.

    Text values stay as they are, JSON null becomes null and any other value becomes its
    compact JSON text, so a new source column survives without a schema change.
    """
    others = F.map_filter(after, lambda k, v: ~k.isin(*ROW_FIELDS))
    return F.transform_values(
        others,
        lambda k, v: F.when(_json_type(v) == "STRING", F.try_variant_get(v, "$", "string"))
        .when(_json_type(v) == "VOID", F.lit(None).cast("string"))
        .otherwise(F.to_json(v)),
    )
