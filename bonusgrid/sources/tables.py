"""Loading the input tables with explicit schemas.

Every double column passes through ``nan_to_null`` on load: the pricing rules
treat a NaN exactly like a missing value, and Spark's NaN semantics
(``NaN >= 1`` is true, ``greatest(0, NaN)`` is NaN) would otherwise leak into
filters.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from bonusgrid import schemas
from bonusgrid.functions.rounding import nan_to_null
from bonusgrid.session import join_path


def clean_doubles(df: DataFrame) -> DataFrame:
    """Replace NaN by null in every double column."""
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, DoubleType)]
    if not doubles:
        return df
    return df.withColumns({c: nan_to_null(F.col(c)) for c in doubles})


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read one Parquet table with a declared schema, projected to its columns."""
    df = spark.read.schema(schema).parquet(path)
    return clean_doubles(df.select([f.name for f in schema.fields]))


# Session setting, off by default: deal feed lines over this many partitions as
# they are read. For files with few row groups, which Spark cannot split.
LINE_PARTITIONS = "spark.bonusgrid.feedLines.partitions"


@dataclass
class Tables:
    """The input tables of one environment, read lazily from a folder.

    ``overrides`` replaces single tables, e.g. a feed_lines stream or a
    results table that a job keeps elsewhere.
    """

    spark: SparkSession
    root: str
    overrides: dict[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        df = read_table(self.spark, join_path(self.root, f"{name}.parquet"), schemas.TABLE_SCHEMAS[name])
        partitions = self.spark.conf.get(LINE_PARTITIONS, None) if name == "feed_lines" else None
        return df.repartition(int(partitions)) if partitions else df

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        merged = dict(self.overrides)
        merged[name] = df
        return Tables(self.spark, self.root, merged)

    feed_files = property(lambda self: self.table("feed_files"))
    feed_lines = property(lambda self: self.table("feed_lines"))
    area_places = property(lambda self: self.table("area_places"))
    area_collections = property(lambda self: self.table("area_collections"))
    tariffs = property(lambda self: self.table("tariffs"))
    calculations = property(lambda self: self.table("calculations"))
    market_rules = property(lambda self: self.table("market_rules"))
    cost_internal = property(lambda self: self.table("cost_internal"))
    cost_provision = property(lambda self: self.table("cost_provision"))
    campaigns = property(lambda self: self.table("campaigns"))
    recipients = property(lambda self: self.table("recipients"))
    bonus_history = property(lambda self: self.table("bonus_history"))


def load_tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)
