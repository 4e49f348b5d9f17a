"""Readers and writers for the input feeds, stored tables and extracts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from foodlens.sources.schemas import EXTRA_SCHEMAS, INPUT_SCHEMAS


def _nan_to_null(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL so that means, maxima and sorts skip missing values."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, DoubleType):
            c = F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c).alias(field.name)
        cols.append(c)
    return df.select(*cols)


def table_path(root: str, name: str) -> str:
    """Location of a table stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               schema: StructType | None = None, keep_nan: bool = False) -> DataFrame:
    """Scan a Parquet table with a fixed schema (the input schema by default).

    NaN becomes NULL unless ``keep_nan`` asks for the rows as they are.
    """
    schema = schema or (INPUT_SCHEMAS | EXTRA_SCHEMAS).get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    table = reader.parquet(table_path(root, name))
    return table if keep_nan else _nan_to_null(table)


@dataclass
class Inputs:
    """The six input feeds, read lazily with their fixed schemas."""

    census: DataFrame
    food_access: DataFrame
    unemployment: DataFrame
    insecurity: DataFrame
    zips: DataFrame
    partners: DataFrame

    def by_table(self) -> dict[str, DataFrame]:
        return {
            "county_census": self.census,
            "food_access": self.food_access,
            "unemployment_monthly": self.unemployment,
            "insecurity_yearly": self.insecurity,
            "zip_indicators": self.zips,
            "partner_orgs": self.partners,
        }


def read_inputs(spark: SparkSession, root: str, keep_nan: bool = False) -> Inputs:
    """Read the six feeds stored as ``<root>/<feed>.parquet``."""
    return Inputs(
        census=read_table(spark, root, "county_census", keep_nan=keep_nan),
        food_access=read_table(spark, root, "food_access", keep_nan=keep_nan),
        unemployment=read_table(spark, root, "unemployment_monthly", keep_nan=keep_nan),
        insecurity=read_table(spark, root, "insecurity_yearly", keep_nan=keep_nan),
        zips=read_table(spark, root, "zip_indicators", keep_nan=keep_nan),
        partners=read_table(spark, root, "partner_orgs", keep_nan=keep_nan),
    )


def write_table(df: DataFrame, root: str, name: str) -> str:
    """Create or wholly replace the stored table ``name`` under ``root``."""
    path = table_path(root, name)
    df.write.mode("overwrite").parquet(path)
    return path


# Spaces at either end stay, and a quote inside a field is doubled, as reporting tools expect.
_CSV = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}


def export_csv(df: DataFrame, path: str) -> str:
    """Write a headered CSV extract (a folder of part files), nulls as empty fields."""
    df.write.mode("overwrite").options(**_CSV, nullValue="", emptyValue="").csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an extract back with its schema (so ZIP codes keep leading zeros)."""
    return spark.read.schema(schema).options(**_CSV, multiLine=True).csv(path)
