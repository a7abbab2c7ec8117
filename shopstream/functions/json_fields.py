"""Column expressions for reading JSON text that arrives as strings.

App logs and order messages are JSON objects sent as text.  String values come
back as their text, numbers in plain decimal, nested values as JSON text, and
JSON ``null`` as NULL.  White space around the object is accepted.

Spark's parsers stop at the end of the first object and ignore what follows.
:func:`marked_text` therefore adds a last key to the object: only if the parser
finds it was the whole text one object, so that one parse both reads and checks it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TEXT_MAP = "map<string,string>"
VARIANT_MAP = "map<string,variant>"
#: The key that a parser finds in :func:`marked_text` of a JSON object.
END_MARK = "end of text"


def marked_text(body: Column) -> Column:
    """The text with the key END_MARK before its last brace; NULL if it doesn't end with one."""
    text = F.rtrim(body, F.lit(" \t\r\n"))
    mark = f'"{END_MARK}":1}}'
    inside = text.substr(F.lit(1), F.length(text) - 1)
    full = F.when(text.rlike(r"^\s*\{\s*\}$"), F.lit("{" + mark)).otherwise(F.concat(inside, F.lit("," + mark)))
    return F.when(text.endswith("}"), full)


def plain_number(value: Column, body: Column) -> Column:
    """A value read from ``body``, without the exponent or the ``.0`` that the parser gives some numbers.

    A value that stands in the body as it is was not rewritten, and stays.
    """
    number = value.rlike(r"^-?[0-9]+\.[0-9]+(E-?[0-9]+)?$")
    rewritten = (value.contains("E") | value.endswith(".0")) & number & ~F.contains(body, value)
    plain = F.regexp_replace(F.format_string("%.18f", value.try_cast("double")), r"\.?0+$", "")
    return F.when(rewritten, plain).otherwise(value)


def json_object_variant(body: Column) -> Column:
    """Parse a JSON object into key -> variant, keeping every value's JSON type."""
    return F.from_json(body, VARIANT_MAP)


def _normalize_literal(name: str) -> str:
    return name.replace("_", "").lower()


def lenient_entries(body: Column) -> Column:
    """The entries of the JSON object in ``body`` with keys normalised for lenient binding, in order.

    Of other text, entries may come too; :func:`is_object` tells them apart.
    """
    return F.transform(
        F.map_entries(F.from_json(marked_text(body), TEXT_MAP)),
        lambda e: F.struct(
            F.lower(F.regexp_replace(e["key"], "_", "")).alias("k"),
            e["value"].alias("v"),
        ),
    )


def is_object(entries: Column) -> Column:
    """Whether the text that :func:`lenient_entries` read was one JSON object and nothing else."""
    return F.coalesce(F.exists(entries, lambda e: e["k"] == F.lit(END_MARK)), F.lit(False))


def lenient_field(entries: Column, field: str) -> Column:
    """Bind one record field from normalised entries; the later of two matches wins.

    ``totalAmount``, ``total_amount`` and ``TOTAL_AMOUNT`` all bind
    ``total_amount``.
    """
    wanted = _normalize_literal(field)
    hits = F.filter(entries, lambda e: e["k"] == F.lit(wanted))
    return F.try_element_at(hits, F.lit(-1))["v"]


def later_pairs(obj: Column) -> Column:
    """The parsed object without repeated keys; the later of two equal keys wins."""
    keys = F.map_keys(obj)
    last = F.filter(
        F.map_entries(obj), lambda e, i: ~F.array_contains(F.slice(keys, i + 2, F.size(keys)), e["key"])
    )
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), obj).otherwise(F.map_from_entries(last))


def stamped_json(obj_variant: Column, key: str, value: Column) -> Column:
    """Serialise a parsed object with ``key`` set to ``value``, replacing any old value.

    Every other key keeps its JSON type (numbers stay numbers, nested objects
    stay nested).  Of a key that repeats, the later value is kept.
    """
    kept = F.map_filter(later_pairs(obj_variant), lambda k, v: k != F.lit(key))
    stamp = F.create_map(F.lit(key), value.cast("variant"))
    return F.to_json(F.map_concat(kept, stamp))


def stamped_object_text(body: Column, key: str, value: Column) -> Column:
    """The JSON object in ``body`` with ``key`` set to the number ``value``.

    ``body`` must already be known to be a JSON object.  When neither the
    text ``"key"`` nor any ``\\u`` escape (which could spell the key) occurs in
    it, the object cannot hold that key, so the pair is inserted after the
    opening brace without parsing; otherwise the object is rebuilt from its
    parsed form (:func:`stamped_json`).
    Surrounding white space is dropped and line breaks between tokens become
    spaces (inside a JSON string they are always escaped), so the result is one line.
    """
    trimmed = F.regexp_replace(F.translate(body, "\r\n", "  "), r"^\s+|\s+$", "")
    plain = ~F.contains(body, F.lit(f'"{key}"')) & ~F.contains(body, F.lit("\\u")) & trimmed.startswith("{")
    inserted = F.concat(F.lit(f'{{"{key}":'), value.cast("string"), F.lit(","), F.substring(trimmed, 2, 1 << 30))
    return F.when(plain, inserted).otherwise(stamped_json(json_object_variant(body), key, value))
