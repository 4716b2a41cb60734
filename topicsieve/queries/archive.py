"""Access to the archive's tables and the derived datasets used by the queries."""

import logging
import uuid
from dataclasses import replace
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import substring_index, unix_micros, xxhash64

from topicsieve.operators.evaluation import majority_verdicts, with_verdicts
from topicsieve.operators.records import filter_by_catalog, parse_records, with_words
from topicsieve.operators.scores import current_scores, parse_scores
from topicsieve.plans.corpus import Corpus
from topicsieve.runtime.files import HadoopFileSystem
from topicsieve.runtime.scratch import create_scratch_folder, get_shared_folder
from topicsieve.runtime.session import meanwhile
from topicsieve.runtime.sizing import repartition_small_scan
from topicsieve.sources import schemas
from topicsieve.sources.catalog import write_catalog
from topicsieve.sources.outputs import Run
from topicsieve.sources.score_files import write_score_files
from topicsieve.sources.stop_words import collect_stop_words
from topicsieve.sources.text_folders import write_text_folders

log = logging.getLogger(__name__)

OUTPUT_FOLDER_SETTING = "spark.topicsieve.outputDir"

_WEEK_IN_MICROSECONDS = 168 * 3600 * 10**6


class Archive:
    """Reader for a folder that stores each table as `<name>.parquet`."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return self._spark.read.schema(schemas.SCHEMAS_BY_TABLE[name]).parquet(
            f"{self._data_dir}/{name}.parquet"
        )

    @cached_property
    def catalog(self) -> DataFrame:
        return self.table("collections")

    @cached_property
    def stop_words(self) -> frozenset[str]:
        return collect_stop_words(self.table("stop_words"))

    def lines(self) -> DataFrame:
        """Return the tweet lines of collections in the catalog."""
        return filter_by_catalog(
            repartition_small_scan(self.table("tweet_lines")), self.catalog
        )

    def records(self) -> DataFrame:
        return parse_records(self.lines())

    def keyed_records(self) -> DataFrame:
        """Return records with a `row_key` hashed from file path and row index, avoiding a content key's shuffle."""
        relative_path = substring_index(
            "_metadata.file_path", "/tweet_lines.parquet", -1
        )
        row_key = xxhash64(relative_path, "_metadata.row_index")
        lines = self.table("tweet_lines").withColumn("row_key", row_key)
        return parse_records(
            filter_by_catalog(repartition_small_scan(lines), self.catalog)
        )

    def is_old(self) -> Column:
        """Return a predicate matching lines delivered at least a week before the latest delivery."""
        last_delivery = (
            self.table("tweet_lines")
            .selectExpr("coalesce(unix_micros(max(delivered_at)), 0)")
            .first()[0]
        )
        return unix_micros("delivered_at") <= last_delivery - _WEEK_IN_MICROSECONDS

    def words(self) -> DataFrame:
        """Tokenize every record and return its `collection_id`, `record_id` and `words`."""
        return with_words(self.records()).select("collection_id", "record_id", "words")

    def tweets(self) -> Corpus:
        return Corpus(self.catalog, self.records(), self.stop_words)

    def webpages(self) -> Corpus:
        pages = filter_by_catalog(
            repartition_small_scan(self.table("webpages")), self.catalog
        )
        records = pages.selectExpr(
            "collection_id", "record_id", "page_text AS raw_text"
        )
        return Corpus(self.catalog, records, self.stop_words)

    def models(self) -> DataFrame:
        """Return the saved models of collections in the catalog."""
        return filter_by_catalog(self.table("saved_models"), self.catalog)

    def saved_scores(self) -> DataFrame:
        return parse_scores(repartition_small_scan(self.table("score_lines")))

    def current_scores(self) -> DataFrame:
        return current_scores(self.saved_scores())

    def verdicts(self) -> DataFrame:
        return majority_verdicts(self.table("judgments"))

    def judged_baskets(self) -> DataFrame:
        """Return each record's basket with a nullable `verdict` column."""
        return Corpus(
            self.catalog,
            with_verdicts(self.records(), self.verdicts()),
            self.stop_words,
        ).baskets("verdict")

    def catalog_file(self) -> str:
        """Write the catalog as the JSON file that the file-based jobs read, and return its path."""
        path = f"{create_scratch_folder(self._spark)}/collections.json"
        write_catalog(self.catalog, path)
        return path

    def text_folders(self) -> str:
        """Write all tweet lines to text folders, and return the root folder."""
        folder = create_scratch_folder(self._spark)
        write_text_folders(self.table("tweet_lines"), folder)
        return folder

    def score_files(self) -> str:
        """Write all score lines to score files, and return the root folder."""
        folder = create_scratch_folder(self._spark)
        write_score_files(self.table("score_lines"), folder)
        return folder

    def tweets_from_files(self) -> Corpus:
        """Return the same corpus as `tweets`, read from a JSON catalog and text folders."""
        with meanwhile(self._spark, self.text_folders) as folders_future:
            catalog_path = self.catalog_file()
            stop_words = self.stop_words
        return Corpus.from_files(
            self._spark, catalog_path, folders_future.result(), stop_words
        )


def output_root(spark: SparkSession) -> str:
    """Return the root folder for query outputs."""
    return spark.conf.get(OUTPUT_FOLDER_SETTING, None) or get_shared_folder(spark)


def new_run(spark: SparkSession, time: datetime | None = None) -> Run:
    """Create a run with a new, empty output folder."""
    run = Run(f"{output_root(spark)}/output-{uuid.uuid4().hex}")
    HadoopFileSystem(spark).make_folder(run.folder)
    log.info("writing outputs below %s", run.folder)
    return replace(run, time=time) if time else run
