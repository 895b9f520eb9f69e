"""Splitting address text into parts.

Two families live here:

* ``split_at_first_comma`` and ``split_street_city_state`` reproduce the
  position arithmetic of the classic cleaning recipe exactly: the city of a
  property address starts two characters after the first comma (it assumes
  one space), the owner's remainder starts one character after it (so the
  owner city keeps its leading space), and nothing is trimmed. With no comma
  the first part is empty and the last part loses its first character.
* ``split_from_right`` is the tidy variant: parts are counted from the
  right, trimmed, and missing parts are NULL.

Counting is by character, as Spark's ``instr`` and ``substring`` do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from casebook.functions.columns import ColumnLike, _col, strip_space


def split_at_first_comma(c: ColumnLike) -> tuple[Column, Column]:
    """(text before the first comma, text from two characters after it).

    No comma: ("", the text without its first character). NULL: (NULL, NULL).
    """
    s = _col(c)
    pos = F.instr(s, ",")
    head = F.substring(s, F.lit(1), pos - 1)
    tail = F.substring(s, pos + 2, F.length(s))
    return head, tail


def split_street_city_state(c: ColumnLike) -> tuple[Column, Column, Column]:
    """(street, city, state) of "street, city, state" without trimming.

    The remainder after the first comma keeps its leading space, so the city
    does too; the state starts two characters after the second comma.
    """
    s = _col(c)
    first = F.instr(s, ",")
    street = F.substring(s, F.lit(1), first - 1)
    rest = F.when(first > 0, F.substring(s, first + 1, F.length(s))).otherwise(s)
    second = F.instr(rest, ",")
    city = F.substring(rest, F.lit(1), second - 1)
    state = F.substring(rest, second + 2, F.length(rest))
    return street, city, state


def split_from_right(c: ColumnLike, sep: str = ",") -> tuple[Column, Column, Column]:
    """(street, city, state) counted from the right, each part trimmed.

    The last part is the state and the one before it the city; everything
    further left, rejoined with its separators, is the street. Missing parts
    are NULL, so text without a separator gives only a state.
    """
    s = _col(c)
    parts = F.split(s, F.lit(sep), -1)
    n = F.size(parts)
    state = strip_space(F.element_at(parts, -1))
    city = F.when(n >= 2, strip_space(F.element_at(parts, -2)))
    street = F.when(n >= 3, strip_space(F.array_join(F.slice(parts, F.lit(1), n - 2), sep)))
    return street, city, state


def camel_to_snake(name: str) -> str:
    """Header text to a lower snake-case column name.

    ``"UniqueID "`` becomes ``unique_id`` and ``"SalePrice"`` ``sale_price``;
    runs of spaces, dots and dashes become one underscore.
    """
    import re

    text = name.strip()
    text = re.sub(r"[\s.\-/]+", "_", text)
    text = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", text)
    text = re.sub(r"(?<=[A-Z])(?=[A-Z][a-z])", "_", text)
    text = re.sub(r"_+", "_", text).strip("_")
    return text.lower()
