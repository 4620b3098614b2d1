"""Reading the input tables and writing catalog tables.

Input tables live as Parquet under one data root (``<root>/<name>.parquet``).
Outputs are stored in the session's warehouse, which a cluster shares, and are
found in the catalog under their names. A table is replaced by storing its new
rows beside the old ones (see :mod:`sources.versions`) and then switching the
name to them, so a job can read the table that it replaces, and a stop at any
moment leaves the old or the new rows whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlake.sources.schemas import MEASURES, SCHEMAS
from demandlake.sources.versions import newest_folder, replace_whole


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (or as stored if undeclared)."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "readings")


#: How text is quoted: a quote inside stands twice, and commas, line breaks and outer spaces survive.
_CSV = {
    "header": True, "quote": '"', "escape": '"', "nullValue": "", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read CSV files with a header line; empty fields become NULL, and so do NaN measures.

    With a schema, the header must state its columns, and a value of another type stops the
    job instead of being lost. A quoted field may span lines, so one task reads a whole file,
    row by row: a large delivery should come as many files.
    """
    reader = spark.read.options(**_CSV, multiLine=True)
    if schema is None:
        return nan_measures_to_null(reader.option("inferSchema", True).csv(path))
    reader = reader.options(mode="FAILFAST", enforceSchema=False, timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
    return nan_measures_to_null(reader.schema(schema).csv(path))


def write_csv(df: DataFrame, path: str, rows_per_file: int = 500_000) -> None:
    """Write a frame as CSV files that :func:`read_csv` reads back; NULL and empty text become an empty field.

    No file has more than ``rows_per_file`` rows, since each is read by one task.
    """
    df.write.options(**_CSV, maxRecordsPerFile=rows_per_file, emptyValue="", timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(path)


def nan_measures_to_null(df: DataFrame, cols=MEASURES) -> DataFrame:
    """Replace NaN by NULL in the given double columns that the frame has."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in present})


def table_location(spark: SparkSession, name: str) -> str:
    """Storage path of an output table: a folder named for it in the session warehouse."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}"


def write_table(df: DataFrame, name: str) -> DataFrame:
    """Store a frame under a name, in place of what was there, and return the stored table."""
    spark = df.sparkSession
    replace_whole(df, table_location(spark, name))
    return open_table(spark, name)


def open_table(spark: SparkSession, name: str) -> DataFrame:
    """The stored table of that name, also in a session whose catalog does not know it yet.

    The catalog holds a view of the newest finished rows, which one statement switches.
    """
    folder = newest_folder(spark, table_location(spark, name))
    if folder is None:
        raise ValueError(f"no table {name} is stored")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{folder}`")
    return spark.table(name)


def create_table(spark: SparkSession, name: str, schema, if_exists: str = "error") -> None:
    """Create an empty typed table; ``if_exists`` is 'error', 'ignore' or 'replace'."""
    exists = newest_folder(spark, table_location(spark, name)) is not None
    if exists and if_exists == "error":
        raise ValueError(f"table {name} already exists")
    if not exists or if_exists == "replace":
        write_table(spark.createDataFrame([], schema), name)


def clone_schema(spark: SparkSession, src: str, dst: str) -> None:
    """Create an empty table shaped like ``src``, replacing ``dst``."""
    empty = spark.table(src).where("false")
    write_table(empty, dst)


def backup_table(spark: SparkSession, src: str, dst: str) -> DataFrame:
    """Copy every row of ``src`` into a table of the same shape."""
    return write_table(spark.table(src), dst)


def describe_schema(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, name and Spark SQL type name."""
    rows = [(i + 1, f.name, f.dataType.simpleString().lower()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count per named frame, as (table_name, n)."""
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"), "n")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
