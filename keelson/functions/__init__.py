"""Column expressions: text features, row sums and keyed hashes."""

from keelson.functions.keyed_hash import keyed_fold, keyed_hash, keyed_split_label, keyed_unit
from keelson.functions.numeric import row_sum
from keelson.functions.text import (
    equals_flag,
    extract_title,
    keyword_class,
    leading_char,
    letter_code,
    letters,
    recode,
    token_count,
)

__all__ = [
    "equals_flag", "extract_title", "keyed_fold", "keyed_hash", "keyed_split_label",
    "keyed_unit", "keyword_class", "leading_char", "letter_code", "letters", "recode",
    "row_sum", "token_count",
]
