"""Looking tokens up in configured word lists.

A map literal is searched from its start for every token, so its cost grows
with the list.  Here the words are dealt into about as many small maps as there
are words, by checksum; a token is only compared with the few words that share
its checksum.  The whole table is one literal in a narrow projection.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def word_table(values: Mapping[str, Any]) -> list[dict[str, Any]]:
    """``values`` dealt into maps; a word is in the map at crc32(word) mod their number."""
    maps: list[dict[str, Any]] = [{} for _ in range(max(1, len(values)))]
    for word, value in sorted(values.items()):
        maps[zlib.crc32(word.encode()) % len(maps)][word] = value
    return maps


def word_lookup(values: Mapping[str, Any], value_type: str) -> Callable[[Column], Column]:
    """A function from a token column to its value, null for other tokens."""
    maps = word_table(values)
    # Spark folds this into a literal when it plans the query.
    table = F.from_json(F.lit(json.dumps(maps)), f"array<map<string,{value_type}>>")
    return lambda token: F.try_element_at(F.get(table, (F.crc32(token) % len(maps)).cast("int")), token)
