"""Tables that jobs write on their way."""

import time
from pathlib import Path

from pyspark.sql import functions as F

from domainsignals.session import SHUFFLE_CLEANUP, Scratch, written


def test_a_written_table_leaves_no_shuffle_files(spark):
    folders = [Path(str(d)) for d in spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()]
    files = lambda: {f for d in folders for f in d.rglob("shuffle_*")}
    before, setting = files(), spark.conf.get(SHUFFLE_CLEANUP, None)
    counts = spark.range(1000).repartition(3).groupBy((F.col("id") % 7).alias("k")).count()
    tables = [written(counts, "counts"), Scratch(spark, "counts").keep(counts)]
    until = time.time() + 20
    while files() - before and time.time() < until:
        time.sleep(0.2)
    assert not files() - before
    assert spark.conf.get(SHUFFLE_CLEANUP, None) == setting
    assert [t.count() for t in tables] == [7, 7]
