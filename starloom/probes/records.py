"""Parse network test JSON lines. Malformed lines are flagged or skipped and never fail the job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_and,
    col,
    is_variant_null,
    isnotnull,
    least,
    lit,
    posexplode,
    reverse,
    stack,
    substr,
    when,
)

from starloom.functions.json_values import (
    json_type,
    json_string,
    json_integer,
    parse_prefixed_entries,
    parse_object,
)
from starloom.functions.times import parse_utc_timestamp
from starloom.operators.frames import with_expensive_column

TIME_FIELDS = ["measurement_start_time", "test_start_time"]
DECLARED_FIELDS = [
    "id",
    *TIME_FIELDS,
    "probe_cc",
    "probe_asn",
    "report_id",
    "report_filename",
]


def parse_tests(lines: DataFrame) -> DataFrame:
    """Add the declared fields and an ``accepted`` flag for JSON objects with valid timestamps."""
    string_schema = ", ".join(f"{name} string" for name in DECLARED_FIELDS)
    parsed = with_expensive_column(
        lines, "_record", parse_object(col("line"), string_schema)
    )
    tests = parsed.select(
        *lines.columns, *[f"_record.{name}" for name in DECLARED_FIELDS]
    )
    for name in TIME_FIELDS:
        tests = with_expensive_column(tests, name, parse_utc_timestamp(col(name)))
    return tests.withColumn("accepted", least(*map(isnotnull, TIME_FIELDS)))


def parse_valid_tests(lines: DataFrame) -> DataFrame:
    """Return the valid records with their declared fields, dropping the raw text."""
    return parse_tests(lines).filter("accepted").drop("line", "accepted")


def misfits(lines: DataFrame) -> DataFrame:
    """Return one row per field-level schema violation: ``missing``, ``wrong_type`` or ``bad_time``.

    A line that is not a single JSON object produces one row with the problem ``not_object``.
    """
    variant_schema = ", ".join(f"{name} variant" for name in DECLARED_FIELDS)
    parsed = with_expensive_column(
        lines, "_record", parse_object(col("line"), variant_schema)
    )
    is_object = col("_record").isNotNull()

    stack_args = [lit("line"), when(~is_object, "not_object")]
    for name in DECLARED_FIELDS:
        value = col("_record")[name]
        violation = (
            when(~is_object, None)
            .when(value.isNull() | is_variant_null(value), "missing")
            .when(json_string(value).isNull(), "wrong_type")
        )
        if name in TIME_FIELDS:
            violation = violation.when(
                parse_utc_timestamp(value.cast("string")).isNull(), "bad_time"
            )
        stack_args += [lit(name), violation]

    unpivot_expr = stack(lit(len(stack_args) // 2), *stack_args).alias(
        "field", "problem"
    )
    return parsed.select("object_key", "line_no", unpivot_expr).filter(
        col("problem").isNotNull()
    )


def discover_fields(lines: DataFrame) -> DataFrame:
    """Return each top-level JSON field with its inferred common type and non-null count.

    If a line contains duplicate keys, the last value is used.
    """
    parsed = with_expensive_column(
        lines, "entries", parse_prefixed_entries(col("line"))
    )
    reversed_entries = parsed.select(reverse("entries").alias("entries"))
    type_counts = (
        reversed_entries.withColumn("keys", col("entries.key"))
        .select("keys", posexplode("entries").alias("place", "entry"))
        .filter(array_position("keys", col("entry.key")) == col("place") + 1)
        .groupBy(
            substr("entry.key", lit(2)).alias("field"),
            json_type(col("entry.value")).alias("kind"),
        )
        .count()
    )

    def has_only_types(*type_names: str) -> Column:
        return bool_and(col("kind").isin(*type_names))

    inferred_type = when(has_only_types("integer"), "integer").when(
        has_only_types("integer", "number"), "number"
    )
    for type_name in ["boolean", "object", "array"]:
        inferred_type = inferred_type.when(has_only_types(type_name), type_name)
    non_null_count = F.sum(when(col("kind").isNotNull(), col("count")).otherwise(0))
    return type_counts.groupBy("field").agg(
        inferred_type.otherwise("text").alias("kind"),
        non_null_count.alias("filled_lines"),
    )


def explode_requests(lines: DataFrame) -> DataFrame:
    """Explode ``test_keys.requests`` into one row per request, with the test's id and failure."""
    schema = "id string, test_keys struct<failure string, requests array<string>>"
    parsed = with_expensive_column(lines, "_record", parse_object(col("line"), schema))
    exploded = parsed.select(
        "object_key",
        "line_no",
        "_record.id",
        "_record.test_keys.failure",
        posexplode("_record.test_keys.requests").alias("index", "request"),
    )
    request = parse_object(col("request"), "url string, code variant")
    return with_expensive_column(exploded, "request", request).select(
        "object_key",
        "line_no",
        (col("index") + 1).alias("position"),
        "id",
        "failure",
        "request.url",
        json_integer(col("request.code")).alias("code"),
    )
