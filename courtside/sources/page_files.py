"""Match pages saved as files, read as captures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.schema import CAPTURE_SCHEMA

# Page files that one task reads. Spark plans a few small files a task, since it
# counts each as some megabytes; starting such a task takes longer than its work.
FILES_PER_TASK = 1_000


def list_page_files(spark: SparkSession, path: str, url_base: str) -> DataFrame:
    """url, game_id and content (bytes) of every page file in ``path`` and below.

    A page file is named by the number of its game: ``123.html`` is the page
    ``url_base`` + ``123``. Other files are left out.
    """
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.html", recursiveFileLookup="true")
        .load(path)
    )
    # Fetched as one text: an array costs a call for every name.
    join = spark.sparkContext._jvm.org.apache.hadoop.util.StringUtils.join
    listed = [name for name in join("\n", files._jdf.inputFiles()).split("\n") if name]
    tasks = max(spark.sparkContext.defaultParallelism, -(-len(listed) // FILES_PER_TASK))
    files = files.coalesce(tasks)
    number = F.regexp_extract("path", r"/([0-9]+)\.html$", 1)

    def named(rows: DataFrame, *more: str) -> DataFrame:
        return rows.where(number != "").select(
            F.concat(F.lit(url_base), number).alias("url"), number.try_cast("long").alias("game_id"), *more
        )

    # Spark lists empty files but never reads them, so they are the names without content.
    names = spark.createDataFrame([(name,) for name in listed], "path string")
    empty = named(names).join(named(files), "url", "left_anti")
    return named(files, "content").unionByName(empty.withColumn("content", F.lit(b"")))


def read_page_files(
    spark: SparkSession, path: str, url_base: str = "", charset: str = "UTF-8"
) -> DataFrame:
    """One capture per ``.html`` file in ``path`` and the folders below it.

    The file ``123.html`` is the page ``url_base`` + ``123``, fetched with
    status 200 when the file was last written. capture_id is a hash of the
    file's path. ``charset`` is UTF-8, where broken bytes become U+FFFD, or any
    other that Spark's ``decode`` knows (ISO-8859-1, US-ASCII, UTF-16).
    """
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.html", recursiveFileLookup="true")
        .load(path)
    )
    if charset.upper() == "UTF-8":
        html = F.make_valid_utf8(F.col("content").cast("string"))
    else:
        html = F.decode("content", charset)
    captures = files.select(
        F.xxhash64("path").alias("capture_id"),
        F.concat(F.lit(url_base), F.regexp_extract("path", r"([^/]+)\.html$", 1)).alias("url"),
        F.lit(200).alias("status"),
        F.col("modificationTime").alias("fetched_at"),
        html.alias("html"),
    )
    return captures.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CAPTURE_SCHEMA])
