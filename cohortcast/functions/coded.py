"""Parsers for the site's encoded text fields. Malformed values parse to null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortcast.functions.arrays import as_column, bind_once

# Regex patterns for the encoded values. Unbounded quantifiers are possessive, which lets the JVM
# match lists of any length without recursion.
DIGITS = "[0-9]{1,9}"
DECIMAL = rf"-?{DIGITS}(?:\.[0-9]++)?(?:[eE][+-]?[0-9]{{1,2}})?"
TIME = f"D{DIGITS}-H{DIGITS}"
EMPTY_LIST = "-1"

# Maps each token prefix to its token kind.
TOKEN_KINDS = {"SW": "char", "W": "word", "T": "topic"}


def matches(text: Column | str, pattern: str) -> Column:
    """Return whether the entire text matches the regex ``pattern``."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def _list_pattern(item_pattern: str) -> str:
    return f"{item_pattern}(?:,{item_pattern})*+"


def parse_day(time: Column | str) -> Column:
    """Extract the day number, e.g. 3865 from ``D3865-H22``."""
    return F.when(
        matches(time, TIME), F.substring_index(time, "-", 1).substr(2, 9).cast("int")
    )


def parse_hour(time: Column | str) -> Column:
    """Extract the hour, e.g. 22 from ``D3865-H22``."""
    return F.when(matches(time, TIME), F.substring_index(time, "H", -1).cast("int"))


def day_of_week(day: Column | str) -> Column:
    """Return the day-of-week index (0 to 6) for a day number."""
    return F.pmod(as_column(day), F.lit(7))


def parse_id_list(text: Column | str, prefix: str, placeholder: bool = True) -> Column:
    """Parse ids such as ``T3,T3,T9`` into [3, 3, 9]. An empty list yields [0], or [] if ``placeholder`` is false."""
    empty = F.array(F.lit(0)) if placeholder else F.array().cast("array<int>")
    ids = F.split(F.replace(text, F.lit(prefix)), ",").cast("array<int>")
    is_valid = matches(text, _list_pattern(prefix + DIGITS))
    return F.when(as_column(text) == EMPTY_LIST, empty).when(is_valid, ids)


def count_ids(text: Column | str, prefix: str) -> Column:
    """Return the length of the :func:`parse_id_list` result without building the array."""
    comma_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(",")))
    return F.when(
        matches(text, f"{EMPTY_LIST}|{_list_pattern(prefix + DIGITS)}"), comma_count + 1
    )


def parse_weight_map(text: Column | str) -> Column:
    """Parse ``T1:0.5,T2:1.5`` into a map. A duplicate topic keeps its first position and its last weight."""

    def to_deduplicated_map(entries: Column) -> Column:
        def get_last_weight(topic: Column) -> Column:
            position_from_end = F.array_position(
                F.reverse(entries["topics"]), topic
            ).cast("int")
            return F.element_at(entries["weights"], -position_from_end)

        topics = F.array_distinct(entries["topics"])
        all_unique = F.size(topics) == F.size(entries["topics"])
        weights = F.when(all_unique, entries["weights"]).otherwise(
            F.transform(topics, get_last_weight)
        )
        return F.map_from_arrays(topics, weights)

    entries = F.struct(
        F.split(F.regexp_replace(text, "T|:[^,]*", ""), ",")
        .cast("array<int>")
        .alias("topics"),
        F.split(F.regexp_replace(text, "T[0-9]+:", ""), ",")
        .cast("array<double>")
        .alias("weights"),
    )
    empty = F.create_map().cast("map<int,double>")
    is_valid = matches(text, _list_pattern(f"T{DIGITS}:{DECIMAL}"))
    return F.when(as_column(text) == EMPTY_LIST, empty).when(
        is_valid, bind_once(entries, to_deduplicated_map)
    )


def parse_vector(text: Column | str, dim: int) -> Column:
    """Parse exactly ``dim`` space-separated decimals into an array."""
    is_valid = matches(text, f" *+{DECIMAL}(?: ++{DECIMAL}){{{dim - 1}}}+ *+")
    return F.when(
        is_valid, F.array_remove(F.split(text, " "), "").cast("array<double>")
    )


def parse_token_kind(token: Column | str) -> Column:
    """Return the token kind: ``char`` for ``SW7``, ``word`` for ``W7`` and ``topic`` for ``T7``."""
    return F.coalesce(
        *[
            F.when(matches(token, prefix + DIGITS), kind)
            for prefix, kind in TOKEN_KINDS.items()
        ]
    )


def parse_token_number(token: Column | str) -> Column:
    """Extract the token's numeric id, e.g. 7 from ``SW7``."""
    is_valid = matches(token, f"(?:{'|'.join(TOKEN_KINDS)}){DIGITS}")
    return F.when(is_valid, F.regexp_extract(token, DIGITS, 0).cast("int"))
