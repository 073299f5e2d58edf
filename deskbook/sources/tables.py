"""Reading source tables, loading CSV seeds and storing results.

Sources are read under their declared schema, never inferred, so a change in
the files shows up as a read error instead of silently retyped columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskbook.schemas import SOURCE_SCHEMAS
from deskbook.session import new_run_dir


def read_source(spark: SparkSession, data_dir: str, name: str,
                schema: T.StructType | None = None) -> DataFrame:
    """Scan ``{data_dir}/{name}.parquet`` under the table's declared schema."""
    schema = schema or SOURCE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None,
                mode: str = "overwrite") -> DataFrame:
    """Store ``df`` as Parquet at ``path``, replacing the previous copy, and read it back.

    Reading the stored copy back cuts the lineage: later jobs scan the table
    instead of recomputing its plan.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def store_for_reuse(df: DataFrame, name: str) -> DataFrame:
    """Write what several later steps read to a new folder, so that they don't repeat the work."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL under ``name``; it is computed whenever it is read."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def write_seed_csv(df: DataFrame, path: str, decimal_places: dict[str, int] | None = None,
                   trailing: str = " ") -> None:
    """Write ``df`` as a headered UTF-8 CSV seed in which every value is followed by ``trailing``.

    Values are written in plain form (decimals with ``decimal_places`` digits);
    NULL becomes an empty field. This is how hand-edited seeds often look, and
    it is what :func:`load_seed` must read back unchanged.
    """
    decimal_places = decimal_places or {}
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.name in decimal_places:
            text = F.format_number(c, decimal_places[field.name])
            text = F.regexp_replace(text, ",", "")
        else:
            text = c.cast("string")
        cols.append(F.when(c.isNull(), F.lit(None)).otherwise(F.concat(text, F.lit(trailing)))
                    .alias(field.name))
    (df.select(*cols).write.mode("overwrite")
       .option("header", True)
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .option("encoding", "UTF-8")
       .csv(path))


def load_seed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Load a headered CSV seed under an explicit schema.

    White space after a value is ignored, so ``'0.2500 '`` reads as 0.2500
    rather than NULL; an empty field is NULL; a value that does not parse under
    its type fails the load (``FAILFAST``) instead of turning into NULL.
    """
    rows = (spark.read.schema(schema)
            .option("header", True)
            .option("ignoreTrailingWhiteSpace", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("mode", "FAILFAST")
            .option("encoding", "UTF-8")
            .csv(path))
    # the reader leaves white space that stands between quotes
    return rows.withColumns({f.name: F.rtrim(f.name) for f in schema.fields if isinstance(f.dataType, T.StringType)})
