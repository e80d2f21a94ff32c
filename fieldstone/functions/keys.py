"""Binary row-key expressions.

Keys are built with column expressions only: the 32-bit string hash used by
JVM strings (``h = 31*h + c`` over UTF-16 code units, wrapping, signed) and
big-endian two's-complement packing of integers. Typed columns stay next to
the packed key; filters run on the typed columns, the key serves identity
and layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def java_string_hash(col: Column) -> Column:
    """Signed 32-bit JVM ``String.hashCode`` of a string column (NULL stays NULL).

    Folds ``h = 31*h + u`` over the UTF-16 code units: a character outside the
    basic plane contributes its two surrogate units, exactly as on the JVM.
    Characters are read as code points (``ascii`` of a one-character
    substring), which measured about twice as fast as decoding hex units.
    """
    n = F.char_length(col)

    def step(h: Column, i: Column) -> Column:
        cp = F.ascii(F.substring(col, i, 1)).cast("bigint")
        high = F.lit(0xD800) + F.shiftright(cp - 65536, 10)
        low = F.lit(0xDC00) + (cp - 65536).bitwiseAND(F.lit(0x3FF))
        basic = (h * 31 + cp) % 4294967296
        pair = (((h * 31 + high) % 4294967296) * 31 + low) % 4294967296
        return F.when(cp < 65536, basic).otherwise(pair)

    folded = F.aggregate(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), F.lit(0).cast("bigint"), step)
    unsigned = F.when(n == 0, F.lit(0).cast("bigint")).otherwise(folded)
    signed = F.when(unsigned >= 2147483648, unsigned - 4294967296).otherwise(unsigned)
    return F.when(col.isNotNull(), signed.cast("int"))


def int_to_bytes(col: Column, width: int = 4) -> Column:
    """Big-endian two's-complement bytes of an integer column (``width`` <= 4 bytes)."""
    mask = (1 << (8 * width)) - 1
    return F.unhex(F.lpad(F.hex(col.cast("bigint").bitwiseAND(F.lit(mask))), 2 * width, "0"))
