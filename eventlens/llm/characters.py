"""Texts as arrays of code points, and tables that classify them."""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from eventlens.llm.ragged import strings_to_buffers, lengths_to_offsets


@cache
def character_table(character_class: str) -> np.ndarray:
    """For each code point, whether it is in a pattern's class. Tasks are sent the result."""
    points = np.arange(sys.maxunicode + 1, dtype="<u4")
    everything = points.tobytes().decode("utf-32-le", "surrogatepass")
    table = np.zeros(len(points), bool)
    for run in regex.finditer(f"{character_class}+", everything):
        table[run.start() : run.end()] = True
    return table


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts in a row, and the texts' offsets among them."""
    wide = strings_to_buffers(texts)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(wide, "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )
