"""Document (variant) expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_variant(value: Column) -> Column:
    return value.cast("variant")


def obj(*pairs, **fields) -> Column:
    """A variant object from key/value pairs, leaving out fields whose value is NULL.

    ``obj(a=col1, b=obj(c=col2))`` or ``obj(("key with space", col))``. Values may be scalar
    columns, arrays, structs or other variants. Keys keep their case; the stored object lists
    keys in sorted order, as variant objects always do.
    """
    items = list(pairs) + list(fields.items())
    if not items:
        return F.to_variant_object(F.create_map().cast("map<string,variant>"))
    kv = []
    for key, value in items:
        kv.extend([F.lit(key), _as_variant(value)])
    return F.to_variant_object(F.map_filter(F.create_map(*kv), lambda k, v: v.isNotNull()))


def get(doc: Column | str, path: str, type_: str = "string", strict: bool = True) -> Column:
    """Read ``path`` (``"a"``, ``"a.b"`` or ``"$.a.b"``) from a variant as ``type_``.

    Keys match case-sensitively; a missing key or JSON null gives NULL. ``strict`` raises on a
    value that cannot be cast; otherwise such a value gives NULL.
    """
    doc = F.col(doc) if isinstance(doc, str) else doc
    if not path.startswith("$"):
        path = "$." + path
    fn = F.variant_get if strict else F.try_variant_get
    return fn(doc, path, type_)
