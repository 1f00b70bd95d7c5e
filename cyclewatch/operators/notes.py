"""Validate posted analyst notes and attach stored notes to their cases."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    from_json,
    regexp_replace,
    when,
)

from cyclewatch.operators.frames import join_lookup, with_exists_flag

NOTES_ARRAY_TYPE = (
    "array<struct<analyst_name:string,note:string,noted_at:timestamp_ntz>>"
)

# Required fields in the JSON body of a note request.
_BODY_FIELDS = ("anomalyId", "analystName", "note")
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NON_CANONICAL_NUMBER_PATTERN = r"[:,\[]\s*(-0|-?[0-9]+[.eE])"
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)(-?[0-9][0-9.eE+-]*)'


def validate_requests(requests_df: DataFrame, cases_df: DataFrame) -> DataFrame:
    """Deduplicate redelivered note requests and validate each one.

    ``outcome`` is the first match among 'malformed' (not a JSON object), 'missing_field' (absent,
    null or blank), 'unknown_anomaly' and 'accepted'. Accepted requests get their parsed, untrimmed
    ``anomaly_id``, ``analyst_name`` and ``note``; rejected requests get nulls.
    """
    parsed_df = _with_body_fields(
        requests_df.select("request_id", "received_at", "body").distinct()
    )
    id_sql = "try_cast(fields.anomalyId AS bigint)"
    keyed_df = parsed_df.withColumn(
        "anomaly_id", expr(f"if(string({id_sql}) = fields.anomalyId, {id_sql}, NULL)")
    )
    has_missing_field = " OR ".join(
        rf"coalesce(btrim(fields.{name}, ' \t\r\n'), '') = ''" for name in _BODY_FIELDS
    )
    outcome = (
        when(col("fields").isNull(), "malformed")
        .when(expr(has_missing_field), "missing_field")
        .when(~col("is_known"), "unknown_anomaly")
        .otherwise("accepted")
    )
    validated_df = with_exists_flag(
        keyed_df, cases_df, "anomaly_id", "is_known"
    ).withColumn("outcome", outcome)
    return validated_df.selectExpr(
        "request_id",
        "received_at",
        "body",
        "outcome",
        "if(outcome = 'accepted', anomaly_id, NULL) AS anomaly_id",
        "if(outcome = 'accepted', fields.analystName, NULL) AS analyst_name",
        "if(outcome = 'accepted', fields.note, NULL) AS note",
    )


def get_accepted_notes(validated_df: DataFrame) -> DataFrame:
    """Convert accepted requests to notes, using ``received_at`` as the note timestamp."""
    accepted_df = validated_df.filter("outcome = 'accepted'")
    return accepted_df.selectExpr(
        "request_id", "anomaly_id", "analyst_name", "note", "received_at AS noted_at"
    )


def get_rejected_requests(validated_df: DataFrame) -> DataFrame:
    """Return rejected requests with their raw body and rejection reason."""
    return validated_df.filter("outcome != 'accepted'").selectExpr(
        "request_id", "received_at", "body", "outcome AS reason"
    )


def with_notes(
    cases_df: DataFrame, notes_df: DataFrame, key: str = "anomaly_id"
) -> DataFrame:
    """Add a ``notes`` array of all notes matching the case's ``key``, oldest first; empty if there are none."""
    sorted_notes = expr(
        "transform(sort_array(collect_list(struct(noted_at, note_id, analyst_name, note))),"
        " entry -> struct(entry.analyst_name, entry.note, entry.noted_at))"
    )
    # Drop orphaned notes first, or they would be collected into one huge array.
    matched_df = join_lookup(notes_df, cases_df.select(key), key, "semi")
    grouped_df = matched_df.groupBy(key).agg(
        sorted_notes.cast(NOTES_ARRAY_TYPE).alias("notes")
    )
    return cases_df.join(grouped_df, key, "left").withColumn(
        "notes", coalesce("notes", array().cast(NOTES_ARRAY_TYPE))
    )


def _with_body_fields(df: DataFrame) -> DataFrame:
    """Add ``fields``: the top-level body fields as strings, or null unless the body is a single JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect it, the body is
    parsed as the first of two array elements. The second is a sentinel holding the body's hash, which
    the body cannot forge, and is reached only if nothing follows the body's object.

    The parser also normalizes numbers, e.g. 1.10 to 1.1. A body with such a number is parsed again with
    each number quoted and prefixed with the hash. Stripping the hash and quotes then restores the
    number's original text, even inside a nested object or array.
    """
    fields_ddl = ", ".join(f"{name}: string" for name in (*_BODY_FIELDS, "seal"))
    wrapped_body = expr("""'[' || body || ',{"seal":"' || sha2(body, 256) || '"}]'""")
    parsed_df = df.withColumn(
        "_parsed",
        from_json(wrapped_body, f"array<struct<{fields_ddl}>>", _STRICT_JSON_OPTIONS),
    )
    is_object = r"startswith(btrim(body, ' \t\r\n'), '{') AND get(_parsed, 1).seal = sha2(body, 256)"
    quoted_number = expr("""'$1"' || sha2(body, 256) || '$2"'""")
    quoted_body = when(
        col("body").rlike(_NON_CANONICAL_NUMBER_PATTERN),
        regexp_replace("body", _NEXT_NUMBER_PATTERN, quoted_number),
    )
    parsed_df = parsed_df.withColumn(
        "_verbatim", from_json(quoted_body, f"struct<{fields_ddl}>")
    )
    unquote_args = """'"?' || sha2(body, 256) || '([^"]*)"?', '$1'"""
    fields = ", ".join(
        f"coalesce(regexp_replace(_verbatim.{name}, {unquote_args}), _parsed[0].{name}) AS {name}"
        for name in _BODY_FIELDS
    )
    return parsed_df.withColumn(
        "fields", expr(f"if({is_object}, struct({fields}), NULL)")
    ).drop("_parsed", "_verbatim")
