"""Jobs over single securities and the positions that hold them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdwise.operators import securities
from holdwise.plans.common import deliveries_of, filled_exports_of, lines_of
from holdwise.session import fresh_dir


def positions_by_account_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each single holding through its household's exports: since when, how it changed, when it went."""
    return securities.position_history(lines_of(spark, folder), deliveries_of(spark, folder), filled_exports_of(spark, folder))


def security_master(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The reference table of all securities ever held, written to ``path``, which must not exist yet."""
    path = path or fresh_dir(spark, "security_master")
    securities.security_master(lines_of(spark, folder), deliveries_of(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)
