"""Licence detection by canonical text digest, using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tourcube.llm import frames
from tourcube.llm.licence_texts import DIGESTS, iter_known_wordings

# Maps spelling variants to their canonical form. AGPL is expanded because it would be
# indistinguishable from "a GPL" once spaces are stripped.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "agpl": "affero gpl",
    "authoris": "authoriz",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "whilst": "while",
}

_LINE_PREFIX = r"[^\p{L}\p{N}\n(©]*+"
# Require a symbol, year or placeholder to avoid matching wrapped sentences that mention copyright.
_COPYRIGHT_LINE = (
    r"(?:copyright[ \t:]*+(?:\(c\)|[©<\[{]|\d{4})|©|\(c\)[ \t]*+\d{4})[^\n]*+"
    rf"(?:\n{_LINE_PREFIX}all rights reserved)?"
)
_LIST_MARKER = r"\(?(?:\d{1,2}[.)]|[a-z]\))[ \t]"


def scan_licences(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Return each document's `doc_id`, canonical `digest`, `text_licence` and `licences`.

    `text_licence` is the licence matching the full text, if any. `licences` is sorted
    alphabetically and also includes licences matching a full paragraph or line. Matching ignores
    case, punctuation, whitespace, list markers, copyright lines and spelling variants. Any other
    difference prevents a match, so a modified or negated licence is not mistaken for the original.

    `catalogue` replaces the built-in catalogue and has a `licence` and `text` for each wording. If
    several licences share a wording, all are listed and the first is used as `text_licence`.

    Null and empty texts match nothing, and long texts are not truncated. Results are deduplicated
    by id (including null) and digest. Empty input returns no rows. Other columns are ignored.
    """
    if catalogue is None:
        digests = F.broadcast(_built_in_digests(docs.sparkSession))
    else:
        digests = frames.materialise(_known_digests(catalogue).distinct())

    lines = F.col("lines")
    parts = F.array_remove(
        F.array_union(F.split(lines, "\n\n"), F.split(lines, "\n")), lines
    )
    candidates = (
        docs.select(
            frames.doc_id(), canonical_lines(frames.sanitise_text()).alias("lines")
        )
        .select("doc_id", _digest(lines).alias("digest"), parts.alias("parts"))
        .select(
            "doc_id",
            "digest",
            F.explode(F.array_prepend("parts", F.lit(None))).alias("part"),
        )
        .select(
            "doc_id",
            "digest",
            F.isnull("part").alias("entire"),
            F.coalesce(_digest(F.col("part")), "digest").alias("wording"),
        )
    )
    return (
        candidates.join(digests, "wording", "left")
        .filter(F.col("entire") | F.col("licence").isNotNull())
        .groupBy("doc_id", "digest")
        .agg(
            F.min(F.when(F.col("entire"), F.col("licence"))).alias("text_licence"),
            F.array_sort(F.collect_set("licence")).alias("licences"),
        )
    )


def read_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Read a catalogue from a folder of `<licence>.txt` files, such as the SPDX licence list."""
    licence = F.regexp_replace("_metadata.file_name", r"\.txt$", "").alias("licence")
    return spark.read.text(folder, wholetext=True).select(
        licence, F.col("value").alias("text")
    )


def canonical_lines(text: Column) -> Column:
    """Normalise text to the lowercase letters and digits used for matching, keeping line breaks."""
    text = F.regexp_replace(F.lower(text), r"\r\n?", "\n")
    text = F.regexp_replace(
        text, rf"(?md)^{_LINE_PREFIX}(?:{_COPYRIGHT_LINE}|{_LIST_MARKER})", ""
    )
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    return F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", "")


def _digest(lines: Column) -> Column:
    return F.sha2(F.replace(lines, F.lit("\n")), 256)


def _built_in_digests(spark: SparkSession) -> DataFrame:
    wordings = frames.create_literal_df(
        spark, iter_known_wordings(), "licence string, text string"
    )
    precomputed_digests = frames.create_literal_df(
        spark, DIGESTS, "licence string, wording string"
    )
    return _known_digests(wordings).union(precomputed_digests)


def _known_digests(catalogue: DataFrame) -> DataFrame:
    digest = _digest(canonical_lines(frames.sanitise_text())).alias("wording")
    return catalogue.select("licence", digest).filter(
        F.col("wording") != _digest(F.lit(""))
    )
