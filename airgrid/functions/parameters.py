"""Resolve a sensor's raw parameter text to one of the six measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airgrid.config import PARAMETER_MEASURES


def raw_parameter_text(parameter: Column, parameter_id: Column) -> Column:
    """The parameter as sent: the object's first non-empty name/param, or the text.

    ``parameter`` wins when not NULL, else ``parameter_id``.  A JSON object
    gives its first non-empty value among ``name`` and ``param``.
    """
    t = F.coalesce(parameter, parameter_id)
    is_object = F.ltrim(t).startswith("{")
    from_object = F.coalesce(
        F.nullif(F.get_json_object(t, "$.name"), F.lit("")),
        F.nullif(F.get_json_object(t, "$.param"), F.lit("")),
    )
    return F.when(is_object, from_object).otherwise(t)


def _lookup(t: Column) -> Column:
    pairs = []
    for k, v in PARAMETER_MEASURES.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), t)


def resolve_measure(text: Column) -> Column:
    """Measure name for parameter text, or NULL for anything outside the six.

    The text is lower-cased and trimmed and looked up as is, then again
    without '.' and '_' (so 'PM2.5' and 'Relative_Humidity' resolve, while
    'ozone', 'humidity', 'so2' and numeric ids do not).
    """
    t = F.lower(F.trim(text, F.lit(" \t\r\n")))
    return F.coalesce(_lookup(t), _lookup(F.translate(t, "._", "")))
