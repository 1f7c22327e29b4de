"""LIBSVM labelled points: ``<label> 1:<code> 2:<price>``.

Doubles are written as Spark's text form of a double, which reads back to
the same value, so a line gives its row's label, code and price exactly.
Spark's ``libsvm`` source reads the lines back; the format carries no
category information, so the nominal marking of slot 0 is restored from the
dictionary.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def libsvm_lines(encoded: DataFrame) -> DataFrame:
    """``line_id, line`` with one labelled point per encoded row."""
    line = F.concat_ws(
        " ",
        F.col("label").cast("string"),
        F.concat(F.lit("1:"), F.col("code").cast("string")),
        F.concat(F.lit("2:"), F.col("price").cast("string")),
    )
    return encoded.select("line_id", line.alias("line"))


def write_libsvm(encoded: DataFrame, path: str) -> None:
    """Write the labelled points as a text folder that must not exist yet."""
    libsvm_lines(encoded).select("line").write.mode("errorifexists").text(path)


def nominal_metadata(labels: list[str], names: tuple[str, str] = ("code_index", "price")) -> dict:
    """Spark ML attribute metadata: slot 0 nominal over ``labels``, slot 1 numeric."""
    return {
        "ml_attr": {
            "attrs": {
                "nominal": [{"idx": 0, "name": names[0], "vals": list(labels)}],
                "numeric": [{"idx": 1, "name": names[1]}],
            },
            "num_attrs": 2,
        }
    }


def read_libsvm(spark: SparkSession, path: str, labels: list[str]) -> DataFrame:
    """Read labelled points as ``label, features`` (vector, 2 features, slot 0 nominal)."""
    points = spark.read.format("libsvm").option("numFeatures", 2).load(path)
    return points.select(
        "label", F.col("features").alias("features", metadata=nominal_metadata(labels))
    )


def points_as_arrays(points: DataFrame) -> DataFrame:
    """``label, features`` with the vector as ``ARRAY<DOUBLE>``."""
    return points.select("label", vector_to_array("features").alias("features", metadata=points.schema["features"].metadata))
