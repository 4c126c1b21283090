"""Read and parse payment extracts delivered as delimited text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.dates import date_key
from reelmart.functions.numbers import MONEY_TYPE, null_to_zero, parse_money

PAYMENT_FIELDS = ("payment_id", "payment_date", "rental_id", "amount")
TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def read_payment_text(
    spark: SparkSession, path: str, delimiter: str = ",", header: bool = False
) -> DataFrame:
    """Read delimited files containing ``PAYMENT_FIELDS`` and cast the fields with :func:`cast_payment_fields`."""
    schema = ", ".join(f"{field} string" for field in PAYMENT_FIELDS)
    return cast_payment_fields(
        spark.read.schema(schema).csv(
            path, sep=delimiter, header=header, mode="FAILFAST"
        )
    )


def cast_payment_fields(raw_df: DataFrame) -> DataFrame:
    """Cast payment fields from strings to their target types.

    A malformed id or timestamp fails the job, since a payment cannot be loaded without them. An amount
    that is not a plain decimal number is coerced to 0 and flagged with ``amount_coerced``.
    """
    raw_timestamp = F.col("payment_date")
    parsed_timestamp = F.when(
        raw_timestamp.rlike(TIMESTAMP_PATTERN), raw_timestamp.try_cast("timestamp_ntz")
    )
    rental_id = _require_parsed("rental_id", F.col("rental_id").try_cast("bigint"))
    typed_df = raw_df.select(
        _require_parsed("payment_id", F.col("payment_id").try_cast("bigint")).alias(
            "payment_id"
        ),
        _require_parsed("payment_date", parsed_timestamp).alias("payment_date_actual"),
        F.when(F.col("rental_id") != "", rental_id).alias("rental_id"),
        parse_money("amount").alias("amount"),
    )
    return typed_df.select(
        "payment_id",
        "payment_date_actual",
        date_key("payment_date_actual").alias("payment_date_key"),
        "rental_id",
        null_to_zero("amount").cast(MONEY_TYPE).alias("payment_amount"),
        F.col("amount").isNull().alias("amount_coerced"),
    )


def _require_parsed(field: str, parsed: Column) -> Column:
    return F.coalesce(
        parsed,
        F.raise_error(F.concat_ws(" ", F.lit(f"Unreadable {field}:"), F.col(field))),
    )
