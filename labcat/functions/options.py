"""Free-form options stored as JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_object(text: Column) -> Column:
    """The keys and values of a JSON object, or null when the text is anything else.

    The text is read as the only element of an array, so that anything after
    the object makes it invalid. Repeated keys are all kept, in order.
    """
    items = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,variant>>", _STRICT)
    return F.when(F.size(items) == 1, items[0])
