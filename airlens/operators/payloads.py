"""Parsing archived API responses and classifying them.

A response is usable when the request returned HTTP 200 and its body is a
JSON object whose ``results`` member is an array. Anything else is one kind of
failure, checked in this order:

* ``fetch_error``: no status, or a status other than 200;
* ``malformed``: the body is null, empty, truncated, not a JSON object, or has
  anything but white space around that object;
* ``missing_results``: a JSON object whose ``results`` is absent, null or not
  an array.

Bodies are parsed once, on the executors, with ``from_json`` against a
declared schema. A mistyped value inside ``results`` only nulls that value
(Spark keeps the rest of the record), so such a response stays usable. Spark's
JSON functions stop reading after the first value, so a second pass, which skips
over the values without building them, checks that nothing else follows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

OK = "ok"
FETCH_ERROR = "fetch_error"
MALFORMED = "malformed"
MISSING_RESULTS = "missing_results"
KINDS = (OK, FETCH_ERROR, MALFORMED, MISSING_RESULTS)

_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}


def parse_body(body: Column, schema: T.StructType) -> Column:
    """Parse a JSON body against ``schema`` (which holds ``_corrupt_record``)."""
    return F.from_json(body, schema, _PARSE_OPTIONS)


def _results_text(body: Column) -> Column:
    return F.ltrim(F.get_json_object(body, "$.results"))


def is_one_value(body: Column) -> Column:
    """True when the body is exactly one JSON value, with nothing before or behind it.

    Written as the first element of an array, such a body is followed by the second.
    """
    end = "end of body"
    array = F.concat(F.lit("["), body, F.lit(f',"{end}"]'))
    return F.get_json_object(array, "$[1]").eqNullSafe(F.lit(end))


def is_json_object(body: Column, parsed: Column) -> Column:
    """True when the body is exactly one complete JSON object."""
    return parsed.isNotNull() & body.rlike(r"^\s*\{") & is_one_value(body)


def response_kind(status: Column, body: Column, parsed: Column) -> Column:
    """Classify one response as ``ok`` or one kind of failure."""
    corrupt = parsed["_corrupt_record"]
    return (F.when(status.isNull() | (status != 200), F.lit(FETCH_ERROR))
            .when(~F.coalesce(is_json_object(body, parsed), F.lit(False)), F.lit(MALFORMED))
            .when(parsed["results"].isNotNull(), F.lit(OK))
            .when(corrupt.isNull(), F.lit(MISSING_RESULTS))
            .when(F.startswith(_results_text(body), F.lit("[")), F.lit(OK))
            .otherwise(F.lit(MISSING_RESULTS)))


def usable_results(body: Column, parsed: Column, element: T.DataType) -> Column:
    """The ``results`` array of a usable body.

    When the main parse could not type the array itself (its elements are not
    objects), each element is parsed on its own, so that every element still
    yields one row.
    """
    raw = F.from_json(_results_text(body), T.ArrayType(T.StringType()))
    return F.coalesce(parsed["results"],
                      F.transform(raw, lambda e: F.from_json(e, element)))


def classify(responses: DataFrame, body_schema: T.StructType) -> DataFrame:
    """Add ``kind``, ``payload`` (the parsed body) and ``results`` columns.

    ``results`` is the parsed array for usable responses and null otherwise.
    """
    element = body_schema["results"].dataType.elementType
    parsed = parse_body(F.col("body"), body_schema)
    return (responses
            .withColumn("payload", parsed)
            .withColumn("kind", response_kind(F.col("status"), F.col("body"), F.col("payload")))
            .withColumn("results", F.when(F.col("kind") == OK,
                                          usable_results(F.col("body"), F.col("payload"), element))))
