"""Disk that finished steps give back, and the pages of kept results."""

import glob
import tempfile
from urllib.parse import urlparse

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from marketpulse.llm.blocks import saved
from marketpulse.session import staged


def test_kept_results_leave_no_shuffle_files(spark):
    folder = spark.sparkContext.getConf().get("spark.local.dir", tempfile.gettempdir())
    files = lambda: set(glob.glob(f"{folder}/**/blockmgr-*/*/shuffle_*.data", recursive=True))
    before = files()
    counts = spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count()
    kept = [saved(counts), staged(counts, "counts")]
    assert not files() - before
    assert [df.count() for df in kept] == [10, 10]


def first_page_bytes(file: str) -> int:
    """Size of a file's first data page before compression, from the header in front of it."""
    with open(file, "rb") as f:
        f.seek(pq.ParquetFile(file).metadata.row_group(0).column(0).data_page_offset)
        header = f.read(16)
    at, numbers = 0, []
    while len(numbers) < 2:  # the page's type and its size, each a marker and a number of seven bits a byte
        at, shift, value = at + 1, 0, 0
        while True:
            value |= (header[at] & 127) << shift
            at, shift = at + 1, shift + 7
            if header[at - 1] < 128:
                break
        numbers.append(value >> 1)
    return numbers[1]


def test_large_rows_have_pages_of_their_own(spark):
    rows = spark.range(8).repartition(1).select(F.repeat(F.col("id").cast("string"), 3 << 19).alias("text"))
    kept = staged(rows, "large", large_rows=True)
    assert [first_page_bytes(urlparse(f).path) < 2 * (3 << 19) for f in kept.inputFiles()] == [True]
    assert sorted(r.text[0] for r in kept.collect()) == list("01234567")
