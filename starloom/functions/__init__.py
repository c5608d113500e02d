"""Column expressions used by the models: time, hashed keys and text cleaning."""

from starloom.functions.keys import attribute_hash_key, composite_hash_key, play_hash_key
from starloom.functions.text import (
    array_length_or_zero,
    digits_to_int,
    first_amount,
    first_decimal_literal,
    first_integer,
    join_text_array,
    parse_date,
    strip_space,
    to_integer_exact,
    to_number,
    to_whole_number,
)
from starloom.functions.time import (
    calendar_parts,
    from_epoch_millis,
    from_epoch_millis_truncated,
    from_epoch_seconds,
    utc_second_text,
)

__all__ = [
    "array_length_or_zero", "attribute_hash_key", "calendar_parts", "composite_hash_key",
    "digits_to_int", "first_amount", "first_decimal_literal", "first_integer",
    "from_epoch_millis", "from_epoch_millis_truncated", "from_epoch_seconds",
    "join_text_array", "parse_date", "play_hash_key", "strip_space", "to_integer_exact",
    "to_number", "to_whole_number", "utc_second_text",
]
