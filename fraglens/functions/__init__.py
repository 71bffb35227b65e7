"""Native column expressions: text cleaning, numeric coercion, score lines."""

from fraglens.functions.score import decode_line, first_key, has_key
from fraglens.functions.text import drop_suffix, segment, strip, to_int, to_long, to_number

__all__ = ["decode_line", "first_key", "has_key", "drop_suffix", "segment", "strip",
           "to_int", "to_long", "to_number"]
