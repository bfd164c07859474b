"""Looking values up in tables that are part of an expression.

Fitted models bring small tables along: weights of category levels, release times.
Here such a table is one constant array and a lookup is a binary search in it, so
the expression stays the same size however many entries there are, and neither a
join nor Python is needed.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Up to this many entries a chain of comparisons is faster than a search.
CHAIN_ENTRIES = 50


def constant_array(values: list, element_type: str) -> Column:
    """An array of constants; Spark evaluates it once, when it plans the query."""
    return F.from_json(F.lit(json.dumps(values, ensure_ascii=False)), f"array<{element_type}>")


def search(value: Column, values: list, element_type: str, result=lambda place: place) -> Column:
    """How many of the sorted ``values`` are not above ``value``, passed through ``result``; 0 for null.

    Texts must be sorted by their UTF-8 bytes, as Spark compares them.
    """
    sorted_values = constant_array(values, element_type)
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(max(1, len(values).bit_length())))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get(sorted_values, at + step - 1) <= value, at + step).otherwise(at), result)


def look_up(key: Column, table: dict[str, float]) -> Column:
    """The number that ``table`` holds for a text, null if it has none."""
    if len(table) <= CHAIN_ENTRIES:
        found = F.when(F.lit(False), F.lit(0.0))
        for name, number in table.items():
            found = found.when(key == F.lit(name), F.lit(float(number)))
        return found
    names = sorted(table, key=str.encode)
    numbers = constant_array([table[n] for n in names], "double")
    known = constant_array(names, "string")
    return search(key, names, "string", lambda at: F.when(F.get(known, at - 1) == key, F.get(numbers, at - 1)))
