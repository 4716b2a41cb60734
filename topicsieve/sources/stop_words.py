"""Load stop words as small sets of lowercase strings, which are embedded in the query plan as literals."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from topicsieve.runtime.sizing import collect_small


def load_english_stop_words() -> frozenset[str]:
    """Load Spark's default English stop words. Requires an active session."""
    return frozenset(StopWordsRemover.loadDefaultStopWords("english"))


def collect_stop_words(df: DataFrame) -> frozenset[str]:
    """Collect lowercased stop words from a DataFrame's `word` column."""
    return frozenset(
        row.word.lower()
        for row in collect_small(df.filter("word IS NOT NULL").distinct())
    )


def read_stop_words(spark: SparkSession, path: str) -> frozenset[str]:
    """Read stop words from a text file with one word per line."""
    return collect_stop_words(spark.read.text(path).selectExpr("trim(value) AS word"))
