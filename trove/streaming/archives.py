"""Add the messages of zip files to a corpus as the files arrive in a folder."""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trove.sources.archives import archive_lines, parse_lines

_FILES = "path string, modificationTime timestamp, length long, content binary"


def ingest_archives(spark: SparkSession, folder: str, table: str, checkpoint: str, member_suffix: str = "textmsgcorpus",
                    max_files_per_trigger: int = 1000, available_now: bool = True):
    """Start (or resume) reading all zip files below ``folder``; returns the StreamingQuery.

    An archive is known by its path within the folder and is read once, however old
    it is when it arrives.  It must appear whole: move it into the folder when it is
    complete.  Accepted lines and the reasons why archives could not be used go to one
    table, whose log takes each micro-batch once, also when it is repeated after a
    failure; :func:`archive_corpus` and :func:`unusable_archives` read it.
    """
    # files of any age: the source would leave out those a week older than the newest
    files = (spark.readStream.format("binaryFile").schema(_FILES).option("pathGlobFilter", "*.[zZ][iI][pP]")
             .option("recursiveFileLookup", "true").option("maxFileAge", "36500d")
             .option("maxFilesPerTrigger", max_files_per_trigger).load(folder))
    root = urlparse(folder).path.rstrip("/") + "/"
    lines = parse_lines(archive_lines(files, member_suffix)).where("label is not null or error is not null")
    name = F.expr("substring(archive, instr(archive, root) + length(root))")
    rows = lines.withColumn("root", F.lit(root)).withColumn("archive", name).drop("root")
    out = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return (out.trigger(availableNow=True) if available_now else out.trigger(processingTime="10 seconds")).start(table)


def archive_corpus(spark: SparkSession, table: str) -> DataFrame:
    """Accepted lines so far: ``archive, line_no, label, text``."""
    return spark.read.parquet(table).where("error is null").select("archive", "line_no", "label", "text")


def unusable_archives(spark: SparkSession, table: str) -> DataFrame:
    """Archives that gave no lines, with the reason: ``archive, error``."""
    return spark.read.parquet(table).where("error is not null").select("archive", "error")
