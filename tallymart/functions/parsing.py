"""Spark SQL expressions that parse raw text and numbers into clean values, returning null for invalid input.

Each function takes a column name or SQL expression and returns SQL, so cleaning rules can be constants.
"""

# The smallest magnitude that rounds to a trillion.
_IMPLAUSIBLE_AMOUNT = 999_999_999_999.995
# One RFC 4180 field. Possessive quantifiers keep matching time linear on long malformed lines.
_CSV_FIELD = '(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def utc_time(text: str) -> str:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as UTC, regardless of the session time zone."""
    # Casting is twice as fast as using a format string but is lenient, so the regex validates the format.
    epoch_seconds = (
        f"bigint(try_cast({text} AS timestamp_ntz) - timestamp_ntz'1970-01-01')"
    )
    return _if_matches(
        text,
        r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
        f"timestamp_seconds({epoch_seconds})",
    )


def whole_cents(amount: str) -> str:
    """Round an amount half up to cents; return null for NaN and magnitudes of a trillion or more."""
    # round() converts to decimal internally, so skip it for amounts that are already whole cents.
    rounded = f"if(rint({amount} * 100) / 100 = {amount}, {amount}, round({amount}, 2))"
    # Spark orders NaN above every number, and adding zero turns -0.0 into 0.0.
    return f"CASE WHEN abs({amount}) < {_IMPLAUSIBLE_AMOUNT}D THEN {rounded} + 0D END"


def integer(text: str) -> str:
    """Parse digits with an optional minus sign as a 64-bit integer; return null on overflow."""
    return _if_matches(text, r"-?\d++", f"try_cast({text} AS bigint)")


def plain_decimal(text: str) -> str:
    """Parse a double with an optional minus sign and decimal point. Exponents, commas and padding are rejected."""
    return _if_matches(text, r"-?\d++(?:\.\d++)?", f"try_cast({text} AS double)")


def utc_text(timestamp: str) -> str:
    """Format a timestamp as a string that :func:`utc_time` can parse, truncating fractional seconds."""
    return f"string(timestamp_ntz'1970-01-01' + INTERVAL 1 SECOND * unix_seconds({timestamp}))"


def typed_text(text: str, data_type: str) -> str:
    """Parse text in any format Spark accepts for ``data_type``. Timestamps without a time zone are treated as UTC."""
    if data_type == "timestamp":
        return f"from_csv({text}, 'value timestamp', map('timeZone', 'UTC')).value"
    return f"try_cast({text} AS {data_type})"


def csv_cells(line: str) -> str:
    """Split a properly quoted CSV record into raw fields, preserving quotes.

    Spark's ``from_csv`` silently repairs stray quotes, which would let a malformed line pass validation.
    """
    terminated = f"concat({line}, ',')"
    matched = _if_matches(
        terminated,
        f"(?:{_CSV_FIELD},)++",
        f"regexp_extract_all({terminated}, '({_CSV_FIELD}),')",
    )
    return f"""if(contains({line}, '"'), {matched}, split({line}, ','))"""


def csv_text(cell: str) -> str:
    """Unquote a field from :func:`csv_cells`. An empty field becomes null if unquoted, or an empty string if quoted."""
    unquoted = f"""replace(substring({cell}, 2, length({cell}) - 2), '""', '"')"""
    return f"""CASE WHEN startswith({cell}, '"') THEN {unquoted} WHEN {cell} <> '' THEN {cell} END"""


def csv_fields(line: str) -> str:
    """Parse a properly quoted CSV record into unquoted values, converting all empty fields to null."""
    return f"transform({csv_cells(line)}, cell -> nullif({csv_text('cell')}, ''))"


def _if_matches(text: str, pattern: str, value: str) -> str:
    return rf"CASE WHEN {text} RLIKE r'\A{pattern}\z' THEN {value} END"
