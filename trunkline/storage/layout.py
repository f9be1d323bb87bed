"""File layout statistics for partitioned folders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import LongType, StructField, StructType


def get_partition_file_stats(
    spark: SparkSession, folder: str, partition_field: StructField
) -> DataFrame:
    """Return the data file count (`files`) and size (`stored_bytes`) per partition without opening any files."""
    files_df = spark.read.format("binaryFile").load(folder)
    if partition_field.name not in files_df.columns:
        schema = StructType([partition_field, StructField("length", LongType())])
        files_df = spark.createDataFrame([], schema)
    return files_df.groupBy(
        col(partition_field.name)
        .cast(partition_field.dataType)
        .alias(partition_field.name)
    ).agg(count("*").alias("files"), F.sum("length").alias("stored_bytes"))
