"""String expressions: masking, name conversion, search tokens and number text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Search tokens: each Han character alone, or a maximal run of other Unicode
# letters and digits (Java regex syntax, evaluated on lower-cased text).
TOKEN_PATTERN = r"\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+"

# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def mask_name(name: Column) -> Column:
    """First character followed by '**'; NULL stays NULL and '' gives '**'."""
    return F.when(name.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.substring(name, 1, 1), F.lit("**"))
    )


def mask_phone(phone: Column) -> Column:
    """Characters 1-3, '****', characters 8-11; under 11 characters gives '****'."""
    return (
        F.when(phone.isNull(), F.lit(None).cast("string"))
        .when(F.length(phone) < 11, F.lit("****"))
        .otherwise(F.concat(F.substring(phone, 1, 3), F.lit("****"), F.substring(phone, 8, 4)))
    )


def camel_case(name: Column) -> Column:
    """lower_underscore to lowerCamel: 'order_info_info' gives 'orderInfoInfo'.

    The first part is lower-cased; each later non-empty part gets an upper-case
    first character and lower-case rest; empty parts vanish.
    """
    parts = F.split(name, "_", -1)
    head = F.lower(F.element_at(parts, 1))
    tail = F.filter(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), lambda p: p != F.lit(""))
    cap = F.transform(tail, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))))
    return F.concat(head, F.array_join(cap, ""))


def search_tokens(text: Column) -> Column:
    """Lower-cased search tokens of a text, in order, repeats kept; NULL for NULL."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def trim_space(text: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def plain_decimal_or_null(text: Column) -> Column:
    """The trimmed text when it is a plain decimal number, else NULL."""
    t = trim_space(text)
    return F.when(t.rlike(PLAIN_DECIMAL_PATTERN), t)


def truncated_int(text: Column, type_name: str = "int") -> Column:
    """A plain decimal number truncated toward zero; NULL if not one or out of range."""
    t = plain_decimal_or_null(text)
    return F.regexp_extract(t, r"^([+-]?[0-9]+)", 1).try_cast(type_name)


def plain_double(text: Column) -> Column:
    """A plain decimal number as double; NULL otherwise ('1,299.00 CNY' gives NULL)."""
    return plain_decimal_or_null(text).try_cast("double")


def money(text: Column) -> Column:
    """Text read as DECIMAL(18,2); NULL when it is not a number."""
    return text.try_cast("decimal(18,2)")


def share_text(count: Column, total: Column) -> Column:
    """count / total as text with two decimals and no leading zero ('.50', '1.00').

    Rounds half to even on the exact ratio using integer arithmetic, so
    1/200 gives '.00' and 3/200 gives '.02'.  NULL when total is 0 or NULL.
    """
    num = count.cast("long") * F.lit(100)
    q = F.floor(num / total).cast("long")
    twice_rest = (num - q * total) * F.lit(2)
    rounded = (
        F.when(twice_rest > total, q + 1)
        .when((twice_rest == total) & (F.pmod(q, F.lit(2)) == 1), q + 1)
        .otherwise(q)
    )
    whole = F.floor(rounded / F.lit(100)).cast("long")
    cents = F.lpad(F.pmod(rounded, F.lit(100)).cast("string"), 2, "0")
    lead = F.when(whole == 0, F.lit("")).otherwise(whole.cast("string"))
    return F.when(total > 0, F.concat(lead, F.lit("."), cents))


def plain_number_text(number: Column) -> Column:
    """A double written in plain decimal (no exponent, no trailing zeros): 12345678.9, 370.31, 5."""
    fixed = number.try_cast("decimal(38,12)").cast("string")
    plain = F.regexp_replace(F.regexp_replace(fixed, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    return F.coalesce(plain, number.cast("string"))
