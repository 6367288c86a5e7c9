"""Label recoding.

Class labels arrive as letters in some files and as codes in others, with stray blanks,
lower case, zero padding and full-width characters.  One column expression recodes them,
in tables and in streams alike, so it needs no dictionary, join or Python worker.
"""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Class letters in code order: code 1 is A, code 2 is B, code 3 is C, code 4 is D.
CLASS_LETTERS = ["A", "B", "C", "D"]


@cache
def _spellings(wanted: str) -> tuple[str, str]:
    """Characters whose compatibility form in upper case is one of ``wanted``, and these.

    Every kind of white space stands for a blank.
    """
    pairs = []
    for c in map(chr, range(0x110000)):
        plain = " " if c.isspace() else unicodedata.normalize("NFKC", c).upper()
        if plain != c and len(plain) == 1 and (plain in wanted or plain == " "):
            pairs.append((c, plain))
    return "".join(c for c, _ in pairs), "".join(p for _, p in pairs)


def recode_column(col: Column, letters: list[str] = CLASS_LETTERS) -> Column:
    """Recode a label: letters stay, codes 1, 2, ... give the letters, anything else is null."""
    if len(letters) > 9:
        raise ValueError("at most 9 codes are handled")
    text = F.trim(F.translate(col, *_spellings("".join(letters) + "0123456789")))
    code = F.regexp_extract(text, f"^0*([1-{len(letters)}])$", 1)
    as_code = F.when(code != "", F.try_element_at(F.array(*[F.lit(x) for x in letters]), code.cast("int")))
    return F.when(text.isin(*letters), text).otherwise(as_code)

