"""Files under class folders: manifest, labelled corpus, mixed-encoding decode.

Input frames have the shape of Spark's ``binaryFile`` source
(``path, modified_at, content``); :func:`scan_binary_files` produces one from
a folder tree.  The path is used as stored (``binaryFile``'s ``path`` column is
not URL-encoded, unlike ``_metadata.file_path``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trove.functions.text import normalize_text


def scan_binary_files(spark: SparkSession, root: str, with_content: bool = True) -> DataFrame:
    """Every file below ``root`` as ``path, modified_at, size[, content]``.

    Note: ``binaryFile`` skips names starting with ``_`` or ``.``.
    """
    df = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    cols = [F.col("path"), F.col("modificationTime").alias("modified_at"), F.col("length").alias("size")]
    if with_content:
        cols.append(F.col("content"))
    return df.select(*cols)


def _below_root(path: Column, root: str) -> Column:
    prefix = root.rstrip("/") + "/"
    return F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30))


def file_manifest(files: DataFrame, root: str) -> DataFrame:
    """One row per file: ``path, depth, size, modified_at`` (depth 1 = directly in root)."""
    rel = _below_root(F.col("path"), root)
    return files.select(
        "path",
        F.size(F.split(rel, "/")).cast("int").alias("depth"),
        F.octet_length("content").cast("bigint").alias("size"),
        "modified_at",
    ).filter(F.col("depth") >= 1)


def class_of(path_col: Column, root: str) -> Column:
    """First folder below ``root``; null for files directly in ``root`` or outside it."""
    rel = _below_root(path_col, root)
    return F.when(F.instr(rel, "/") > 0, F.substring_index(rel, "/", 1))


def category_files(files: DataFrame, root: str, exts=(".txt",)) -> DataFrame:
    """Files below class folders whose lower-cased name ends with one of ``exts``:
    ``path, label, content``."""
    label = class_of(F.col("path"), root)
    name = F.lower(F.substring_index(F.col("path"), "/", -1))
    ext_ok = F.lit(False)
    for e in exts:
        ext_ok = ext_ok | name.endswith(e.lower())
    return files.select("path", label.alias("label"), "content").filter(
        F.col("label").isNotNull() & ext_ok
    )


def _fallback_decoder(encoding: str):
    chain = []
    for enc in ("utf-8-sig", encoding, "gb18030", "latin-1"):
        if enc and enc.lower() not in [c.lower() for c in chain] and enc.lower() not in ("utf-8", "utf8"):
            chain.append(enc)

    # whole files: without Arrow, few of them are in memory at once
    @F.udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("charset", T.StringType())]), useArrow=False)
    def _decode(content: bytes | None) -> tuple[str | None, str | None]:
        if content is not None:
            for enc in chain:
                try:
                    return bytes(content).decode(enc), enc
                except (UnicodeDecodeError, LookupError):
                    continue
        return None, None

    return _decode


def decode_text(content, encoding: str = "utf-8") -> Column:
    """Struct ``(text, charset)``: the first of utf-8, utf-8-sig, ``encoding``,
    gb18030, latin-1 that decodes strictly.

    Valid UTF-8 (most files) is decoded by the JVM; only the contents of the other
    files are sent to a Python decoder, since Spark has no GB18030 codec.
    """
    c = F.col(content) if isinstance(content, str) else content
    native = F.struct(c.cast("string").alias("text"), F.lit("utf-8").alias("charset"))
    return F.when(F.is_valid_utf8(c), native).otherwise(_fallback_decoder(encoding)(F.when(~F.is_valid_utf8(c), c)))


def folders_to_corpus(files: DataFrame, root: str, exts=(".txt",), classes=(), min_chars: int = 2,
                      max_chars: int | None = None, limit_per_class: int | None = None,
                      encoding: str = "utf-8") -> DataFrame:
    """Labelled corpus ``path, label, text`` from files in class folders.

    Decode, normalise (no BOM, NUL/CR/LF to space, white-space runs to one
    space, stripped), cut to ``max_chars`` code points (0/None: no cut), drop
    texts under ``min_chars``, keep ``classes`` (empty: all), then keep the
    first ``limit_per_class`` files per label by path (0/None: no limit).
    """
    cat = category_files(files, root, exts)
    if classes:
        cat = cat.filter(F.col("label").isin(*list(classes)))
    text = normalize_text(decode_text("content", encoding).getField("text"))
    if max_chars:
        text = F.substring(text, 1, int(max_chars))
    out = cat.select("path", "label", text.alias("text")).filter(F.char_length("text") >= int(min_chars or 0))
    if limit_per_class:
        from trove.operators.ordering import top_n_per_group

        out = top_n_per_group(out, ["label"], [F.col("path")], int(limit_per_class))
    return out


def class_folder_shares(files: DataFrame, root: str) -> DataFrame:
    """Files and bytes per class folder (any depth, any extension) and the
    percentage of all class-folder bytes, rounded half to even to one decimal."""
    from trove.functions.numeric import round_half_even

    per = (
        files.select(class_of(F.col("path"), root).alias("label"), F.octet_length("content").alias("b"))
        .filter(F.col("label").isNotNull())
        .groupBy("label")
        .agg(F.count("*").alias("files"), F.sum("b").cast("bigint").alias("bytes"))
    )
    total = per.agg(F.sum("bytes").alias("total"))
    # one-row total: cross join with a single row is a broadcast of one value
    return per.crossJoin(F.broadcast(total)).select(
        "label",
        "files",
        "bytes",
        F.when(F.col("total") > 0, round_half_even(F.col("bytes") * 100.0 / F.col("total"), 1)).alias("pct"),
    )
