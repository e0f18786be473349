"""The search index by day: days add up, fail whole, and can be indexed again."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from conftest import data_dir
from glowcart.operators.daily_index import add_days, open_days
from glowcart.operators.logs import with_log_date
from glowcart.sources.tables import fresh_dir

COLUMNS = ("day", "field", "docs", "tokens", "terms")


@pytest.fixture(scope="module")
def logs(spark):
    return with_log_date(spark.read.parquet(data_dir("sf0.001") + "/log_messages.parquet")).select("log_id", "log_date", "message")


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.read.parquet(data_dir("sf0.001") + "/lemma_lexicon.parquet")


def _index(spark, batches, lexicon) -> str:
    folder = fresh_dir(spark, "index-test")
    for batch in batches:
        add_days(batch, folder, "log_id", "message", "log_date", "processed_message", lexicon)
    return folder


def test_postings_stay_with_their_documents(spark, logs, lexicon):
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        index = open_days(spark, _index(spark, [logs], lexicon), "log_id")
    finally:
        spark.conf.set(merging, before)
    held = index.postings.select("log_id", F.input_file_name().alias("file")).distinct()
    assert held.count() == held.select("log_id").distinct().count() > 0
