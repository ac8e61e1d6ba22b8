"""Repeatable synthetic draws keyed by a row id.

``F.randn`` depends on partitioning, so a re-run (or a lost executor's retry) could
change values. These draws depend only on (seed, key): the MD5 digest of
'<seed>:<key>' gives two uniforms from its first two 32-bit words, (word + 0.5) / 2^32,
which the Box-Muller transform turns into one standard normal value.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_32 = float(2 ** 32)


def _uniform(digest: Column, word: int) -> Column:
    hex_word = F.substring(digest, 8 * word + 1, 8)
    return (F.conv(hex_word, 16, 10).cast("double") + 0.5) / F.lit(_TWO_POW_32)


def keyed_normal(key: Column | str, seed: int) -> Column:
    """A standard normal draw that depends only on ``seed`` and the row's ``key``."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    u1, u2 = _uniform(digest, 0), _uniform(digest, 1)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
