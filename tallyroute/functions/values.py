"""Strict parsers for feed fields and cursor values.

Spark's casts are more lenient than the feed format (they accept a date as a timestamp, or a padded
number), so each parser validates the whole string against its expected pattern before casting.
"""

from dataclasses import dataclass

from tallyroute.schemas import MONEY, TIME

MAX_ID_LENGTH = 30
TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?\z"
NUMBER_PATTERN = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,4})?\z"
INTEGER_PATTERN = r"\A([+-]?\d+)(\.0*)?\z"

# JSON serialization options that match the feed format: microsecond precision and explicit nulls.
JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}


@dataclass(frozen=True)
class ValueType:
    """SQL templates over ``$text`` for the parsed value (null if invalid) and the error code."""

    reader: str
    complaint: str = "NULL"

    def value(self, raw_expr: str) -> str:
        """Return the SQL expression that parses the string expression ``raw_expr``."""
        return self.reader.replace("$text", raw_expr)

    def problem(self, raw_expr: str) -> str:
        """Return the SQL expression for the error code, which is null if ``raw_expr`` is valid or null."""
        error_expr = self.complaint.replace("$text", raw_expr)
        return f"if({raw_expr} IS NOT NULL AND {self.value(raw_expr)} IS NULL, {error_expr}, NULL)"


def _integer_value_type(dtype: str) -> ValueType:
    return ValueType(
        f"try_cast(regexp_extract($text, r'{INTEGER_PATTERN}') AS {dtype})",
        "'bad_number'",
    )


TEXT = ValueType("$text")
SOURCE_ID = ValueType(
    f"if(length($text) <= {MAX_ID_LENGTH}, $text, NULL)", "'too_long'"
)
TIMESTAMP = ValueType(
    f"if($text RLIKE r'{TIMESTAMP_PATTERN}', try_cast($text AS {TIME}), NULL)",
    "'bad_time'",
)
INTEGER = _integer_value_type("int")
LONG = _integer_value_type("bigint")
AMOUNT = ValueType(
    f"if($text RLIKE r'{NUMBER_PATTERN}', try_cast($text AS {MONEY}), NULL)",
    f"if($text RLIKE r'{NUMBER_PATTERN}', 'overflow', 'bad_number')",
)
