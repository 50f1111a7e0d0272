"""Secrets in documents, told apart by who owns them.

A credential that many repositories of many owners carry is an example from a
manual or a template; one that a single owner has looks live. The scan hashes
every candidate, counts the distinct repositories and owners of each hash over
the whole corpus, and uses the counts in two ways: every find gets a standing,
and unnamed random-looking strings count as secrets only if one owner has them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.spans import all_matches, count_of, listed
from tidewater.llm.store import keep, read

KINDS = {
    "assign": r"""(?=[pstaPSTA])(?i:passw(?:or)?d|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?[A-Za-z0-9+/_.=-]++""",
    "access": r"AKIA[A-Z0-9]{12,}+",
    "hex": r"(?<![0-9a-f])[0-9a-f]{32,}+",
}
# Long strings of letters and digits that no name introduces.
UNNAMED = {"unnamed": r"(?:(?<![A-Za-z0-9+/_-])|\G)[A-Za-z0-9+/_-]{24,}+"}
VALUE = r"""^[A-Za-z_]+["']?\x20*[:=]\x20*["']?(.*)$"""
ORDER = [*KINDS, *UNNAMED]
WIDELY_COPIED_OWNERS = 3


def _value(x: Column) -> Column:
    """What is secret in a match: for an assignment, the assigned value."""
    return F.when(x["kind"] == "assign", F.regexp_extract(x["value"], VALUE, 1)).otherwise(x["value"])


def _looks_random(value: Column) -> Column:
    return value.rlike("[0-9].*[0-9].*[0-9]") & value.rlike("[A-Z]") & value.rlike("[a-z]")


def _apart(spans: Column, others: Column) -> Column:
    """The spans that overlap none of the others."""
    return F.filter(spans, lambda x: ~F.exists(others, lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"])))


def find_secrets(documents: DataFrame, repository: Column, owner: Column) -> DataFrame:
    """All secrets of every document with the standing of each.

    Columns: doc_id, base (spans of the named kinds) and spans (those and the
    unnamed strings that one owner has), each an array of kind, start, end,
    value_hash and standing: ``copied`` if at least three owners have the
    value, ``owned`` if one has it, else ``shared``. A null repository or
    owner counts as one of its own. Null texts count as empty. Repeated rows
    give repeated rows and don't change the standing.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    holds = {"assign": lambda v: F.length(F.regexp_extract(v, VALUE, 1)) >= 8}
    found = documents.select(
        F.col("doc_id").cast("long"),
        F.coalesce(repository.cast("string"), F.lit("")).alias("repository"),
        F.coalesce(owner.cast("string"), F.lit("")).alias("owner"),
        all_matches(text, KINDS, holds).alias("base"),
        all_matches(text, UNNAMED, {"unnamed": _looks_random}, "[0-9]").alias("more"),
    )
    hashed = lambda spans: F.transform(
        spans, lambda x: F.struct(x["kind"], x["start"], x["end"], F.sha2(_value(x), 256).alias("value_hash"))
    )
    found = keep(found.withColumn("more", hashed(_apart(F.col("more"), F.col("base")))).withColumn("base", hashed(F.col("base"))), "secrets")
    each = found.select("doc_id", "repository", "owner", F.explode(F.concat("base", "more")).alias("span"))
    # A value that very many documents have shrinks to one row per repository before it meets in one place.
    holders = each.select("span.value_hash", "repository", "owner").distinct()
    standing = holders.groupBy("value_hash").agg(
        F.countDistinct("owner").alias("owners"), F.countDistinct("repository").alias("repositories")
    )
    known = (
        each.select("doc_id", "span.value_hash").distinct().join(standing, "value_hash")
        .groupBy("doc_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("value_hash", F.struct("owners", "repositories")))).alias("known"))
    )

    def with_standing(spans: str) -> Column:
        def one(x: Column) -> Column:
            n = F.col("known")[x["value_hash"]]
            kind = F.when(n["owners"] >= WIDELY_COPIED_OWNERS, "copied").when(n["owners"] == 1, "owned").otherwise("shared")
            return x.withField("standing", kind)

        return F.transform(spans, one)

    out = found.join(known, "doc_id", "left").select("doc_id", with_standing("base").alias("base"), with_standing("more").alias("more"))
    return out.select("doc_id", "base", F.concat("base", F.filter("more", lambda x: x["standing"] == "owned")).alias("spans"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of all documents; a source is the owner and its languages are its repositories."""
    docs = read(spark, base_dir, "documents", "doc_id", "text", "source", "lang")
    found = find_secrets(docs, F.concat_ws("/", "source", "lang"), F.col("source"))
    standing = lambda name: F.size(F.filter("spans", lambda x: x["standing"] == name)).cast("long")
    return found.select(
        "doc_id",
        *[count_of(F.col("base"), k).alias(f"n_{k}") for k in KINDS],
        F.sha2(listed(F.col("base"), ORDER), 256).alias("base_sha256"),
        listed(F.col("spans"), ORDER).alias("spans"),
        standing("owned").alias("n_owned"),
        standing("copied").alias("n_copied"),
    )
