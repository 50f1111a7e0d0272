"""Personal data in documents, by known forms and by the contexts that these teach.

E-mail addresses, IP addresses, card and phone numbers have a form of their
own. They are the seeds of a bootstrap: the word before a seed is a pattern,
and a pattern is as good as the share of its occurrences that introduce an
identifier. Patterns and identifiers form a graph whose scores are computed in
turns; a pattern that scores high discloses identifiers of unknown form, such
as account or ticket numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.spans import all_matches, count_of, listed, masked
from tidewater.llm.store import keep, read

PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A word without digits, then a token with a digit or at sign and the numbers that follow it.
INTRODUCED = {"context": r"(?<!\S)[^\s0-9@]++\s++[^\s0-9@]*+[0-9@]\S*+(?:\x20[(]?[0-9][0-9().-]*+)*+"}
ORDER = [*PATTERNS, *INTRODUCED]
# Years, amounts and other short numbers say little about anybody, whatever stands before them.
IDENTIFIER = r"@|[0-9](?:[^A-Za-z0-9]*[A-Za-z0-9]){4}|[A-Za-z0-9](?:[^A-Za-z0-9]*[A-Za-z0-9]){3}[^A-Za-z0-9]*[0-9]"
MIN_SEEDS = 3
CONFIDENCE = 0.8
TURNS = 3

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


HOLDS = {
    "ip": lambda v: v.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
    "card": lambda v: F.length(_digits(v)).between(12, 19) & F.call_function("luhn_check", _digits(v)),
    "phone": lambda v: F.length(_digits(v)).between(9, 15),
}


def _good_contexts(documents: DataFrame, uses: DataFrame) -> DataFrame:
    """The words that introduce identifiers with high confidence: column word.

    ``uses`` has a row per introduced token: word, value, seed (it is of a
    known form) and likely (it may be an identifier at all). In every turn, the
    identifiers found so far make patterns of more words before them.
    """
    edges = uses.groupBy("word", "value").agg(F.count("value").alias("n"), F.max("seed").alias("seed"), F.max("likely").alias("likely"))
    edges = keep(edges.where("likely"), "contexts")
    patterns = edges.groupBy("word").agg(F.count("value").alias("values")).where(F.col("values") >= MIN_SEEDS)
    patterns = keep(patterns.select("word"), "patterns")
    words = documents.select(F.explode(F.split(F.lower(F.col("text").cast("string")), r"\s+")).alias("word"))
    # Counted before the join, so that a frequent word is one row per task. The kept tables have known
    # sizes: the planner broadcasts small ones, and splits the frequent keys of the other joins.
    seen = keep(words.groupBy("word").agg(F.count("word").alias("seen")).join(patterns, "word"), "patterns")
    edges = keep(edges.join(seen, "word"), "contexts")
    scores = edges.select("value", F.col("seed").cast("double").alias("score")).distinct()
    for _ in range(TURNS):
        share = F.sum(F.col("n") * F.col("score")) / (F.first("seen") + 1)
        known = F.count(F.when(F.col("score") >= CONFIDENCE, 1)).alias("known")
        good = edges.join(scores, "value").groupBy("word").agg(F.least(share, F.lit(0.999)).alias("confidence"), known)
        good = keep(good.where((F.col("known") >= MIN_SEEDS) & (F.col("confidence") > 0)), "patterns")
        unsure = F.exp(F.sum(F.log(1 - F.coalesce("confidence", F.lit(0.0)))))
        scores = (
            edges.join(good, "word", "left").groupBy("value")
            .agg(F.when(F.max("seed"), 1.0).otherwise(1 - unsure).alias("score"))
        )
    return good.where(F.col("confidence") >= CONFIDENCE).select("word")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Spans of personal data: doc_id, base (known forms) and spans (those and the disclosed ones).

    Each is an array of kind, start, end and value; positions count code
    points. Null texts count as empty. Repeated rows of a doc_id give repeated
    rows with the same spans; rows without one only have the known forms. Columns other than doc_id and text are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = documents.select(
        F.col("doc_id").cast("long"), all_matches(text, PATTERNS, HOLDS, "[0-9@]").alias("base"), all_matches(text, INTRODUCED, {}, "[0-9@]").alias("more")
    )
    found = keep(found, "personal-data")
    value = F.regexp_extract("x.value", r"^\S+\s+([\s\S]*)$", 1)
    tokens = found.select("doc_id", "base", F.explode("more").alias("x")).select(
        "doc_id",
        F.lower(F.regexp_extract("x.value", r"^\S+", 0)).alias("word"),
        value.alias("value"),
        (F.col("x.end") - F.length(value)).alias("start"),
        F.col("x.end").alias("end"),
        F.exists("base", lambda b: (b["start"] < F.col("x.end")) & (F.col("x.end") - F.length(value) < b["end"])).alias("seed"),
        value.rlike(IDENTIFIER).alias("likely"),
    )
    good = _good_contexts(documents, tokens)
    span = F.struct(F.lit("context").alias("kind"), "start", "end", "value")
    disclosed = tokens.where("likely and not seed").join(good, "word").groupBy("doc_id").agg(F.collect_set(span).alias("more"))
    out = found.select("doc_id", "base").join(disclosed, "doc_id", "left")
    return out.select("doc_id", "base", F.when(F.col("more").isNull(), F.col("base")).otherwise(F.concat("base", "more")).alias("spans"))


def _cut(text: Column, spans: Column, mask: str) -> Column:
    """``text`` with ``mask`` in place of every span, as long as its value stands there."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(state: Column, x: Column) -> Column:
        here = (x["start"] >= state["at"]) & (F.substring(text, x["start"] + 1, x["end"] - x["start"]) == x["value"])
        before = F.substring(text, state["at"] + 1, x["start"] - state["at"])
        after = F.struct(x["end"].alias("at"), F.concat(state["parts"], F.array(before, F.lit(mask))).alias("parts"))
        return F.when(here, after).otherwise(state)

    rest = lambda state: F.concat(F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text)))
    return F.aggregate(F.array_sort(spans), start, add, rest)


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """Replace personal data in ``text`` by its kind, such as ``[email]``; all else stays.

    A null text stays null. What only its context disclosed becomes ``[id]``
    at that place alone; rows without a doc_id keep it.
    """
    spans = F.filter("spans", lambda x: x["kind"] == "context")
    disclosed = find_personal_data(documents).select("doc_id", F.transform(spans, lambda x: F.struct(x["start"], x["end"], x["value"])).alias("_spans"))
    disclosed = disclosed.where(F.size("_spans") > 0).dropDuplicates(["doc_id"])
    out = documents.join(disclosed, "doc_id", "left")
    out = out.withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(_cut(F.col("text"), F.col("_spans"), "[id]")))
    text = F.col("text")
    for kind, pattern in PATTERNS.items():
        text = masked(text, pattern, f"[{kind}]", HOLDS.get(kind, lambda v: v.isNotNull()))
    return out.withColumn("text", F.when(F.col("text").rlike("[0-9@]"), text).otherwise(F.col("text"))).select(documents.columns)


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data of all documents: counts by kind and the position of every find."""
    found = find_personal_data(read(spark, base_dir, "documents", "doc_id", "text"))
    return found.select(
        "doc_id",
        *[count_of(F.col("base"), k).alias(f"n_{k}") for k in PATTERNS],
        F.sha2(listed(F.col("base"), ORDER), 256).alias("base_sha256"),
        listed(F.col("spans"), ORDER).alias("spans"),
    )
