"""Column expressions for strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace plus the separators U+001C to U+001F. U+3000 is the highest such code point.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

HASH_HEX_DIGITS = 15
HASH_RANGE = 16**HASH_HEX_DIGITS


def strip_white_space(text: Column) -> Column:
    """Strip all leading and trailing Unicode whitespace; ``trim`` only removes spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def stable_hash(*cols: Column) -> Column:
    """Return a deterministic 60-bit MD5 prefix of the concatenated columns.

    Nulls are hashed as the string ``None``.
    """
    concatenated = F.concat(
        *(F.coalesce(col.cast("string"), F.lit("None")) for col in cols)
    )
    return F.conv(F.substring(F.md5(concatenated), 1, HASH_HEX_DIGITS), 16, 10).cast(
        "long"
    )
