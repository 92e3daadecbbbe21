"""Helpers shared by the corpus operators: reading, writing and keying rows."""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voucherlake.session import job_dir

_PACKAGE = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
TEXT_HASH = "_text_hash"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read corpus table ``name`` under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared job folder and return the stored table.

    Cuts the lineage: a lost executor costs a re-read, not a re-run.
    """
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of vocabulary file ``name`` in ``folder`` (default: $TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; other letters stay as they are.

    Pure ASCII text takes the built-in ``lower``, which is much faster than
    a per-character translation and gives the same result there.
    """
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _UPPER.lower()))


# A byte table: A-Z in lower case, every other ASCII character but letters and digits as a space.
_WORDS_ONLY = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def spaced_words(raw: bytes) -> bytes:
    """A UTF-8 text of the same length with only its words left, in lower case, and spaces between them."""
    return raw.translate(_WORDS_ONLY)


def with_text_hash(docs: DataFrame) -> DataFrame:
    """Add a hash of the text; with ``doc_id`` it names a row's content.

    Repeated rows share the name, and so rightly share their results, while
    different texts under a repeated or null ``doc_id`` stay apart.
    """
    return docs.withColumn(TEXT_HASH, F.xxhash64(F.coalesce(F.col("text"), F.lit(""))))


def same_row(left: DataFrame, right: DataFrame) -> Column:
    """Join condition on ``doc_id`` and text hash; null ids match each other."""
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (left[TEXT_HASH] == right[TEXT_HASH])


def keeps_columns(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """For steps from documents to documents: other columns come back as they were, whatever their names."""
    @wraps(step)
    def run(docs: DataFrame, *args, **kwargs) -> DataFrame:
        names = docs.columns
        plain = [name if name in ("doc_id", "text", "n_chars") else f"column_{i}" for i, name in enumerate(names)]
        return step(docs.toDF(*plain), *args, **kwargs).toDF(*names)
    return run


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the row is in the held-out fold of a CRC32 split of its id.

    Rows without an id are never learned from.
    """
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(True))


def ship_code(spark: SparkSession) -> None:
    """Send this package to the executors, whose Python tasks import it.

    Done once per Spark application; a cluster needs no installation.
    """
    sc = spark.sparkContext
    if any(name.startswith("voucherlake-") for name in sc._python_includes):
        return
    path = os.path.join(tempfile.mkdtemp(), f"voucherlake-{sc.applicationId}.zip")
    with zipfile.ZipFile(path, "w") as out:
        for folder, _, names in os.walk(_PACKAGE):
            for name in names:
                if name.endswith(".py"):
                    file = os.path.join(folder, name)
                    out.write(file, os.path.relpath(file, os.path.dirname(_PACKAGE)))
    sc.addPyFile(path)
