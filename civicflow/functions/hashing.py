"""Content fingerprints computed on the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEEP_NULLS = {"ignoreNullFields": "false"}


def json_object(**fields) -> Column:
    """Compact JSON object with the given keys in the given order; NULL written as null."""
    return F.to_json(F.struct(*[F.col(v).alias(k) if isinstance(v, str) else v.alias(k)
                                for k, v in fields.items()]), KEEP_NULLS)


def json_md5(**fields) -> Column:
    """Lower-case hex MD5 of :func:`json_object`."""
    return F.md5(json_object(**fields))


def sha256_hex(c) -> Column:
    return F.sha2(F.col(c) if isinstance(c, str) else c, 256)
