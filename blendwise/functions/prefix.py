"""Longest-prefix matching of keys against a configuration-sized prefix list.

The prefixes come from configuration (a handful of models or products), so
they are folded into one constant map per prefix length, longest first: matching
is a pure projection with no join and no shuffle, and stays in generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def longest_prefix(key: Column, prefixes: Sequence[tuple[str, dict]],
                   types: dict[str, str]) -> dict[str, Column]:
    """Columns describing the longest prefix that starts ``key`` with a
    non-empty rest.

    ``prefixes`` are ``(prefix, payload)`` pairs; the result maps each payload
    field (typed by ``types``) plus ``prefix_length`` to a column that is null
    when no prefix matches.  Equal prefixes keep their listed order.
    """
    by_length: dict[int, dict[str, dict]] = {}
    for prefix, payload in prefixes:
        by_length.setdefault(len(prefix), {}).setdefault(prefix, payload)

    def found(n: int) -> Column:
        entries = [F.struct(*(F.lit(payload[name]).cast(t).alias(name) for name, t in types.items()),
                            F.lit(n).alias("prefix_length")) for payload in by_length[n].values()]
        rows = F.map_from_arrays(F.array(*map(F.lit, by_length[n])), F.array(*entries))
        return F.when(F.length(key) > n, F.try_element_at(rows, F.substring(key, 1, n)))

    none = F.lit(None).cast("struct<" + ",".join(f"{c}:{t}" for c, t in {**types, "prefix_length": "int"}.items()) + ">")
    longest = F.coalesce(*(found(n) for n in sorted(by_length, reverse=True)), none)
    return {name: longest[name] for name in [*types, "prefix_length"]}


def starts_with_any(key: Column, prefixes: Sequence[str]) -> Column:
    """Whether ``key`` starts with one of ``prefixes``, in a form that Parquet scans can use.

    The conditions are paired up as a tree, so many prefixes make no deep expression.
    """
    if len(prefixes) < 2:
        return key.startswith(prefixes[0]) if prefixes else F.lit(False)
    half = len(prefixes) // 2
    return starts_with_any(key, prefixes[:half]) | starts_with_any(key, prefixes[half:])


def rest_after(key: Column, prefix_length: Column) -> Column:
    """The key after a matched prefix, or null when nothing matched."""
    return F.when(prefix_length.isNotNull(), F.substring(key, prefix_length + 1, 2_147_483_647))
