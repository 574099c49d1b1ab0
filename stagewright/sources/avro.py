"""Avro output for the staging layer (schema embedded in the files, no partitioning).

The data source is addressed by its class name, which works whether or not the short name
``avro`` is registered in the deployment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stagewright.sources.staging import ERROR_IF_EXISTS, publish

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def write_avro(df: DataFrame, path: str, mode: str = ERROR_IF_EXISTS) -> bool:
    """Write ``df`` as Avro. By default an existing path is refused and left as it was."""

    def write(target: str, spark_mode: str) -> None:
        df.write.format(AVRO_FORMAT).mode(spark_mode).save(target)

    return publish(df.sparkSession, path, write, mode)


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format(AVRO_FORMAT).load(path)
