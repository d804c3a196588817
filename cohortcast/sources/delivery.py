"""Validation of a delivery's raw lines before loading."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.coded import DECIMAL, DIGITS, matches
from cohortcast.sources.schemas import file_schema
from cohortcast.sources.text_files import cast_fields

DELIVERED_FILES = ("invites", "invites_eval", "questions", "answers", "members")
ACCEPTED = "ok"

# Regex patterns for the validated fields, by column name and by column type.
_ID_PATTERNS = {"qid": "Q[0-9]++", "uid": "M[0-9]++", "aid": "A[0-9]++"}
_OPTIONAL_IDS = {("answers", "uid")}
_NUMBER_PATTERNS = {"int": f"(?:-?{DIGITS})?", "double": f"(?:{DECIMAL})?"}
_ANY_FIELD_PATTERN = r"[^\t]*+"


def _valid_ids_pattern(file: str) -> str:
    def field_pattern(name: str) -> str:
        pattern = _ID_PATTERNS.get(name, _ANY_FIELD_PATTERN)
        return f"(?:{pattern})?" if (file, name) in _OPTIONAL_IDS else pattern

    return r"\t".join(field_pattern(name) for name in file_schema(file).names)


def _valid_numbers_pattern(file: str) -> str:
    return r"\t".join(
        _NUMBER_PATTERNS.get(field.dataType.simpleString(), _ANY_FIELD_PATTERN)
        for field in file_schema(file)
    )


def _case_by_file(value_fn: Callable[[str], Column | int]) -> Column:
    return F.coalesce(
        *[
            F.when(F.col("file_name") == file, value_fn(file))
            for file in DELIVERED_FILES
        ]
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Validate each line, adding ``status``, ``n_fields`` and, for accepted lines, ``field_values``."""
    status = (
        F.when(~F.col("file_name").isin(*DELIVERED_FILES), "unknown_file")
        .when(F.col("text") == "", "blank")
        .when(
            F.size("fields") != _case_by_file(lambda file: len(file_schema(file))),
            "field_count",
        )
        .when(
            ~_case_by_file(lambda file: matches("text", _valid_ids_pattern(file))),
            "bad_id",
        )
        .when(
            ~_case_by_file(lambda file: matches("text", _valid_numbers_pattern(file))),
            "bad_number",
        )
        .otherwise(ACCEPTED)
    )
    values = F.transform("fields", lambda field: F.when(field != "", field))
    return (
        lines.withColumn("text", F.regexp_replace("line", r"\r\z", ""))
        .withColumn("fields", F.split("text", "\t"))
        .withColumns({"status": status, "n_fields": F.size("fields")})
        .withColumn("field_values", F.when(F.col("status") == ACCEPTED, values))
        .drop("text", "fields")
    )


def accepted_rows(validated: DataFrame, file: str) -> DataFrame:
    """Return one file's accepted lines as typed rows, with their ``line_id``."""
    accepted = validated.filter(
        (F.col("file_name") == file) & (F.col("status") == ACCEPTED)
    )
    return accepted.select("line_id", *cast_fields("field_values", file_schema(file)))


def rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the raw lines that failed validation, with the reason in ``status``."""
    return validated.filter(F.col("status") != ACCEPTED).select(
        "line_id", "file_name", "line", "status"
    )
