"""An index of the words in all text files, and what each file is about."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.functions.text import letter_tokens
from lakeforge.session import new_work_dir
from lakeforge.sources.tables import read_table

SHARDS = 64
INDEX_SCHEMA = "word string, file_path string, occurrences bigint, lines bigint, first_line bigint, shard int"


def word_postings(lines: DataFrame) -> DataFrame:
    """(word, file_path, occurrences, lines, first_line): in which files each word stands, how often and where first.

    A line's words are sorted before they are counted, so a word's first one in a line counts the line and all is
    added up in one aggregation, most of it before the shuffle.
    """
    words = lines.select("file_path", "line_no", F.array_sort(letter_tokens(F.col("value"))).alias("words"))
    each = words.select("file_path", "line_no", "words", F.posexplode("words").alias("pos", "word"))
    new = (F.col("pos") == 0) | (F.get("words", F.col("pos") - 1) != F.col("word"))
    return each.select("word", "file_path", "line_no", new.alias("new")).groupBy("word", "file_path").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_if("new").alias("lines"), F.min("line_no").alias("first_line"))


def _shard(word: F.Column) -> F.Column:
    return F.pmod(F.xxhash64(word), F.lit(SHARDS)).cast("int")


def write_index(lines: DataFrame, path: str) -> DataFrame:
    """Write the index of ``lines``, replacing an earlier one, and return it.

    Words are dealt into folders by hash and sorted there, so a lookup opens one folder and skips most of its row groups.
    """
    postings = word_postings(lines).withColumn("shard", _shard(F.col("word")))
    postings.repartition("shard").sortWithinPartitions("shard", "word", "file_path").write.mode("overwrite").partitionBy("shard").parquet(path)
    return lines.sparkSession.read.schema(INDEX_SCHEMA).parquet(path).drop("shard")


def look_up(spark: SparkSession, path: str, word: str) -> DataFrame:
    """The files that contain ``word``, in any case."""
    wanted = word.lower()
    shard = spark.range(1).select(_shard(F.lit(wanted))).first()[0]
    return (spark.read.schema(INDEX_SCHEMA).parquet(path).where((F.col("shard") == shard) & (F.col("word") == wanted)).drop("shard"))


def text_search_index(spark: SparkSession, root: str) -> DataFrame:
    """The whole word index of the text files, as written."""
    return write_index(read_table(spark, root, "text_lines"), new_work_dir(spark, "text_index"))


def keywords(postings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words of each file that are frequent there and rare in other files.

    A word scores its occurrences times the logarithm of all files over the files that contain it; a word of all files scores nothing.
    """
    files = postings.select(F.count_distinct("file_path")).first()[0]
    spread = postings.groupBy("word").agg(F.count(F.lit(1)).alias("files")).where(F.col("files") < files)
    scored = postings.join(spread, "word").withColumn("score", F.round(F.col("occurrences") * F.log(F.lit(float(files)) / F.col("files")), 6))
    best = Window.partitionBy("file_path").orderBy(F.desc("score"), "word")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("file_path", "rank", "word", "occurrences", "score"))


def file_keywords(spark: SparkSession, root: str) -> DataFrame:
    """The ten most characteristic words of every text file."""
    return keywords(text_search_index(spark, root))


# Expected-result SQL (DuckDB).
TEXT_SEARCH_INDEX_SQL = """
WITH w AS (SELECT file_path, line_no, unnest(regexp_extract_all(lower(value), '[a-z]+')) AS word FROM text_lines)
SELECT word, file_path, CAST(count(*) AS BIGINT) AS occurrences, CAST(count(DISTINCT line_no) AS BIGINT) AS lines, min(line_no) AS first_line
FROM w GROUP BY ALL
"""

FILE_KEYWORDS_SQL = f"""
WITH i AS ({TEXT_SEARCH_INDEX_SQL}),
f AS (SELECT word, count(*) AS files FROM i GROUP BY ALL),
s AS (SELECT file_path, word, occurrences, round(occurrences * ln((SELECT count(DISTINCT file_path) FROM i) / files), 6) AS score
      FROM i JOIN f USING (word) WHERE files < (SELECT count(DISTINCT file_path) FROM i))
SELECT file_path, CAST(row_number() OVER k AS INTEGER) AS rank, word, occurrences, score
FROM s WINDOW k AS (PARTITION BY file_path ORDER BY score DESC, word) QUALIFY row_number() OVER k <= 10
"""
