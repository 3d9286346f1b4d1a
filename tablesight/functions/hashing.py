"""Reproducible splits by a hash of a row key.

A row is in the training part when the first 8 hex digits of the MD5 digest of
its key (written as decimal text), read as an unsigned number, modulo 10 are
below 8. The result depends on the key only, never on partitioning or order,
unlike ``randomSplit``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_bucket(key: Column, buckets: int = 10) -> Column:
    head = F.substring(F.md5(key.cast("string")), 1, 8)
    return (F.conv(head, 16, 10).cast("long") % F.lit(buckets)).cast("int")


def is_train(key: Column, train_buckets: int = 8, buckets: int = 10) -> Column:
    return hash_bucket(key, buckets) < F.lit(train_buckets)


def split_label(key: Column, train_buckets: int = 8, buckets: int = 10) -> Column:
    return F.when(is_train(key, train_buckets, buckets), F.lit("train")).otherwise(F.lit("test"))
