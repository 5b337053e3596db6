"""JSON functions: encoding rows as message text and decoding topic values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Escapes JSON names for the control characters it does not spell out.
_NAMED_ESCAPES = {"\b": "\\b", "\f": "\\f", "\n": "\\n", "\r": "\\r", "\t": "\\t"}
_OTHER_CONTROLS = [chr(i) for i in range(0x20) if chr(i) not in _NAMED_ESCAPES]
_OTHER_CONTROL_CLASS = "[" + "".join(f"\\x{ord(ch):02x}" for ch in _OTHER_CONTROLS) + "]"


def message_json(columns: Sequence[str]) -> Column:
    """Compact UTF-8 JSON text of one object whose members are ``columns`` in order."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]))


def _escape(c: Column) -> Column:
    out = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    out = F.replace(out, F.lit('"'), F.lit('\\"'))
    for raw, escaped in _NAMED_ESCAPES.items():
        out = F.replace(out, F.lit(raw), F.lit(escaped))
    for ch in _OTHER_CONTROLS:
        out = F.replace(out, F.lit(ch), F.lit(f"\\u{ord(ch):04x}"))
    return out


def canonical_json(columns: Sequence[str]) -> Column:
    """One canonical layout for string members: compact, raw UTF-8, minimal escapes.

    Only ``"``, ``\\`` and control characters are escaped (``\\n``, ``\\r``,
    ``\\t``, ``\\b``, ``\\f``, else ``\\u00xx`` in lower case). Spark's JSON
    writer already produces this layout except that it writes the rare
    ``\\u00XX`` escapes in upper case, so rows holding such a character take
    a slower, hand-escaped path and all others keep the writer's output.
    """
    cols = [F.col(c) for c in columns]
    rare = F.concat_ws("", *cols).rlike(_OTHER_CONTROL_CLASS)
    parts: list[Column] = [F.lit("{")]
    for i, (name, c) in enumerate(zip(columns, cols)):
        sep = "," if i else ""
        parts += [F.lit(f'{sep}"{name}":"'), _escape(c), F.lit('"')]
    parts.append(F.lit("}"))
    return F.when(rare, F.concat(*parts)).otherwise(message_json(columns))


def parse_document(text: Column) -> Column:
    """JSON text as a VARIANT document; null when the text is null or not valid JSON.

    The parser stops after the first value. So the text is parsed as the first
    element of an array whose second one is the text's digest: with anything
    after its value, a text is invalid there, or another element comes second.
    """
    digest = F.xxhash64(text)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), digest.cast("string"), F.lit("]")))
    whole = F.filter(F.array(pair), lambda p: F.try_variant_get(p, "$[1]", "bigint") == digest)
    return F.variant_get(F.get(whole, 0), "$[0]", "variant")


def member_checks(doc: Column, members: Sequence[str]) -> Column:
    """True when every one of ``members`` is present in ``doc`` as a JSON string."""
    ok = doc.isNotNull()
    for m in members:
        kind = F.schema_of_variant(F.variant_get(doc, f"$.{m}", "variant"))
        ok = ok & F.coalesce(kind == F.lit("STRING"), F.lit(False))
    return ok


def member_values(doc: Column, members: Sequence[str]) -> list[Column]:
    """The members of ``doc`` as strings, escapes resolved."""
    return [F.variant_get(doc, f"$.{m}", "string").alias(m) for m in members]


def decode_members(text: Column, members: Sequence[str]) -> tuple[Column, list[Column]]:
    """Parse JSON text; return (decodable, member values).

    Decodable means: valid JSON, an object, and every one of ``members`` is
    present as a JSON string. For large inputs parse once into a column with
    ``parse_document`` and apply ``member_checks`` and ``member_values`` to it.
    """
    doc = parse_document(text)
    return member_checks(doc, members), member_values(doc, members)
