"""Finding the licence of every file, with DataFrame operations only.

Notices in headers and the texts of licence files are compared with licence templates by
the cosine of their sparse TF-IDF vectors. Files without a notice of their own inherit the
licence of the nearest directory above them that has a licence file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.license_templates import TEMPLATES
from shoplens.session import fresh_dir

# A line is a notice if it names a licence, a copyright or a permission.
NOTICE = r"(?i)licen[sc]e|copyright|all rights reserved|permission|public domain|redistribution"
LICENSE_FILE = r"(?i)^(licen[sc]e|copying|notice|unlicense)([.-].*)?$"

# Lines of a comment at the top of a file, and comments whose lines carry no mark.
COMMENT_LINE = r"^\s*($|//|/?\*|#|--|;|%|<!--|\.\.( |$))"
COMMENT_BLOCK = r"(?s)^\s*(?:#![^\n]*\n\s*)?(/\*.*?\*/|<!--.*?-->|\"\"\".*?\"\"\"|'''.*?''')"
OWNER_LINE = r"(?im)^.*(copyright\s+(\(c\)|©|\d)|all rights reserved).*$"
# How much a passage says about its file: a whole licence file, a whole header, a part.
WHOLE, HEADER, PART = 0, 1, 2


def default_templates(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(TEMPLATES, "license string, text string")


def terms(text: Column) -> Column:
    """Lower-case words and the pairs of neighbours among them, which tell versions apart."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    count = F.greatest(F.size(words) - 1, F.lit(0))
    # A lambda that looked up neighbours in ``words`` would split the text again for each word.
    pairs = F.zip_with(F.slice(words, 1, count), F.slice(words, 2, count),
                       lambda first, second: F.concat_ws(" ", first, second))
    return F.concat(words, pairs)


def _vectors(texts: DataFrame, key: str, weights: DataFrame, unknown: Column) -> DataFrame:
    """``key``, ``term`` and ``value``: TF-IDF vectors of length 1. Terms without a weight
    get ``unknown``."""
    counts = (texts.select(key, F.explode(terms(F.col("text"))).alias("term"))
              .groupBy(key, "term").agg(F.count(F.lit(1)).alias("n"))
              .join(weights, "term", "left")
              .withColumn("value", F.col("n") * F.coalesce("weight", unknown)))
    norms = counts.groupBy(key).agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("norm"))
    return counts.join(norms, key).select(key, "term", (F.col("value") / F.col("norm")).alias("value"))


def match_templates(texts: DataFrame, templates: DataFrame, min_cosine: float) -> DataFrame:
    """The best template for each different ``text``: ``text``, ``license``, ``cosine``; texts
    below ``min_cosine`` are left out. Of equally good templates the first by name wins."""
    # Long texts are told apart by a digest, so that they don't travel with each of their terms.
    texts = texts.select("text", F.sha2("text", 256).alias("digest"))
    numbered = templates.select(F.xxhash64("license", "text").alias("template"), "license", "text")
    count = templates.count()
    weights = (numbered.select("template", F.explode(F.array_distinct(terms(F.col("text")))).alias("term"))
               .groupBy("term").agg(F.log((1 + count) / (1 + F.count(F.lit(1)))).alias("weight"))
               .withColumn("weight", F.col("weight") + 1))
    unknown = F.log(F.lit(1.0 + count)) + 1
    known = _vectors(numbered, "template", weights, unknown).withColumnRenamed("value", "other")
    cosines = (_vectors(texts, "digest", weights, unknown).join(known, "term")
               .groupBy("digest", "template").agg(F.sum(F.col("value") * F.col("other")).alias("cosine"))
               .where(F.col("cosine") >= min_cosine)
               .join(numbered.select("template", "license"), "template"))
    best = F.min(F.struct((-F.round("cosine", 9)).alias("order"), "license"))
    return (cosines.groupBy("digest").agg(best.alias("best")).join(texts, "digest")
            .select("text", "best.license", (-F.col("best.order")).alias("cosine")))


def header(text: Column) -> Column:
    """The comment at the top of a file without its marks and the lines that name owners."""
    lines = F.split(text, r"\R")
    end = F.array_position(F.transform(lines, lambda line: line.rlike(COMMENT_LINE)), False)
    marked = F.when(end == 0, text).otherwise(
        F.array_join(F.slice(lines, 1, F.greatest(end - 1, F.lit(0)).cast("int")), "\n"))
    block = F.regexp_extract(text, COMMENT_BLOCK, 1)
    comment = F.when(F.length(block) > F.length(marked), block).otherwise(marked)
    return F.regexp_replace(F.regexp_replace(comment, OWNER_LINE, ""), r"(?m)^[ \t]*[/*#;%.<!'\"-]+", "")


def directory(path: str | Column) -> Column:
    """The directory of a path; empty for files at the top."""
    return F.regexp_replace(path, "/?[^/]*$", "")


def find_licenses(files: DataFrame, templates: DataFrame | None = None,
                  min_cosine: float = 0.7) -> DataFrame:
    """One row per file: ``path``, ``license``, ``cosine``, ``license_path``, ``inherited``.

    ``files`` has ``path`` (separated by ``/``) and ``text``. A file's own licence is that of
    the template which fits best: of licence files the whole text, else the comment at the top,
    else one of its paragraphs or any line naming a licence. "All rights reserved" counts only
    if nothing else fits. Without one, the file takes the licence of the licence file in the nearest
    directory above it. Files without any, and those with a null path or text and nothing to
    inherit, have null in all other columns and ``inherited`` false. Repeated rows stay.
    """
    templates = default_templates(files.sparkSession) if templates is None else templates
    name = F.element_at(F.split("path", "/"), -1)
    is_license_file = F.coalesce(name.rlike(LICENSE_FILE), F.lit(False))
    lines = F.filter(F.split("text", r"\R"), lambda line: line.rlike(NOTICE))
    top = header(F.col("text"))
    parts = F.filter(F.split(top, r"\n\s*\n"), lambda part: part.rlike(NOTICE))

    def ranked(texts: Column, rank: int) -> Column:
        return F.transform(texts, lambda t: F.struct(F.lit(rank).alias("rank"), t.alias("text")))

    passages = F.concat(
        ranked(F.when(is_license_file, F.array("text")).otherwise(F.array().cast("array<string>")), WHOLE),
        ranked(F.filter(F.array(top), lambda t: t.rlike(NOTICE)), HEADER),
        ranked(F.array_distinct(F.concat(lines, parts)), PART))
    # Finding passages costs most, and three steps need them: they are written once.
    folder = fresh_dir(files.sparkSession, "license-passages")
    files.select("path", F.inline(passages)).write.parquet(folder)
    found = files.sparkSession.read.parquet(folder)
    # The same notice stands in very many files: each is compared once.
    matches = match_templates(found.select("text").distinct(), templates, min_cosine)
    own = (found.join(matches, "text").groupBy("path")
           .agg(F.min(F.struct((F.col("license") == "All-rights-reserved").alias("last"), "rank",
                               (-F.col("cosine")).alias("order"), "license")).alias("own")))
    known = own.select("path", "own.license", (-F.col("own.order")).alias("cosine"))
    # One licence file speaks for a directory: the first by name that has a licence.
    by_directory = (known.where(name.rlike(LICENSE_FILE)).groupBy(directory("path").alias("above"))
                    .agg(F.min(F.struct("path", "license", "cosine")).alias("given")))
    # Directories are far fewer than files; each looks at all those above it.
    directories = files.select(directory("path").alias("directory")).distinct()
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(
        F.slice(parts, 1, n), "/"))
    nearest = (directories.select("directory", F.explode(F.array_distinct(above)).alias("above"))
               .join(by_directory, "above").groupBy("directory")
               .agg(F.max_by("given", F.length("above")).alias("given")))
    joined = (files.select("path", directory("path").alias("directory"))
              .join(known, "path", "left").join(nearest, "directory", "left"))
    lacks = F.col("license").isNull()
    return joined.select(
        "path",
        F.coalesce("license", "given.license").alias("license"),
        F.coalesce("cosine", "given.cosine").alias("cosine"),
        F.when(lacks, F.col("given.path")).otherwise(F.col("path")).alias("license_path"),
        (lacks & F.col("given").isNotNull()).alias("inherited"))
