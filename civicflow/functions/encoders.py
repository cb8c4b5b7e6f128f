"""Text encoders that turn token arrays into embedding arrays.

The default encoder is signed feature hashing (Weinberger et al., 2009): each
token adds +1 or -1 at an index taken from its MD5 digest, and the vector is
scaled to unit length.  It is lexical, not semantic; any callable mapping a
token-array Column to an ``array<float>`` Column can replace it.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def hashed_vector(toks, dim: int) -> np.ndarray:
    """Signed hashed token counts of one text, of unit length; an array takes an eighth of a list's memory."""
    vec = np.zeros(dim, dtype=np.float64)
    if toks is not None:
        for tok in toks:
            digest = hashlib.md5(tok.encode("utf-8")).digest()
            index = int.from_bytes(digest[:8], "big") % dim
            vec[index] += 1.0 if digest[8] & 1 else -1.0
    n = np.linalg.norm(vec)
    if n > 0:
        vec /= n
    return vec.astype(np.float32)


def hashing_encoder(dim: int = 768):
    """Return an encoder Column -> Column of signed hashed token counts, unit length."""

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def encode(token_arrays: pd.Series) -> pd.Series:
        return token_arrays.map(lambda toks: hashed_vector(toks, dim))

    def encoder(token_column: Column) -> Column:
        return encode(token_column)

    return encoder
