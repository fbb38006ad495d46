"""Frequency encoding: a product is represented by its share of all records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lapsewatch.runtime import broadcast_if_small

SHARES_SCHEMA = "insur_type string, insur_type_freq double"


def product_shares(records: DataFrame) -> DataFrame:
    """Build a lookup table of each product's share of the records with a non-null product.

    The result stays a DataFrame because a free-text column has unbounded cardinality.
    """
    counts = records.filter("insur_type IS NOT NULL").groupBy("insur_type").count()
    total = counts.agg(F.sum("count")).scalar()
    return broadcast_if_small(
        counts.select("insur_type", (col("count") / total).alias("insur_type_freq"))
    )


def with_product_share(records: DataFrame, shares: DataFrame) -> DataFrame:
    """Add ``insur_type_freq``, which is null for a null or unseen product."""
    return records.join(shares, "insur_type", "left").select(
        records["*"], "insur_type_freq"
    )
