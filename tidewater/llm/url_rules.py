"""URL filter by pattern rules, indexed by their rarest literal token.

Checking every rule's regular expression on every URL does not scale with the
rule list. Each rule is filed under the literal token of its pattern that is
rarest in the corpus; a URL looks up its own tokens and runs the expressions
of only those rules.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.store import read

TOKEN = "[A-Za-z0-9]+"


@dataclass(frozen=True)
class Rule:
    """A verdict (``allow`` or ``block``) for URLs that fit a pattern.

    A site pattern is a host and the beginning of a path, such as
    ``example.com/en/``; it fits the host and its subdomains. Any other
    pattern starts with ``*`` and is searched in host and path together;
    there ``*`` stands for any text and ``^`` for a character that is neither
    letter nor digit, or for the start or the end.
    """

    verdict: str
    pattern: str

    @property
    def is_site(self) -> bool:
        return not self.pattern.startswith("*")

    @property
    def expression(self) -> str:
        if self.is_site:
            return r"(?:^|^[^/]*\.)" + re.escape(self.pattern)
        parts = {"*": ".*", "^": "(?:[^A-Za-z0-9]|^|$)"}
        return "".join(parts.get(c) or re.escape(c) for c in self.pattern[1:])

    @property
    def tokens(self) -> list[str]:
        """The tokens that every fitting URL has in full: those with a border on both sides."""
        text = "^" + self.pattern if self.is_site else self.pattern[1:]
        return re.findall(f"(?<=[^A-Za-z0-9*]){TOKEN}(?=[^A-Za-z0-9*])", text)


SITE_RULES = (
    Rule("allow", "com/"),
    Rule("block", "example.com/en/"),
    Rule("allow", "www.example.com/en/"),
    Rule("block", "net/es/"),
    Rule("block", "net/fr/"),
)
# Pages that hold no prose of their own: adverts, trackers, accounts, carts and binary files.
PAGE_RULES = tuple(
    Rule("block", p)
    for p in (
        "*^ads^", "*^adserver^", "*^tracking^", "*^doubleclick^", "*^login^", "*^signin^", "*^wp-login.php^", "*^cart^",
        "*^checkout^", "*.exe^", "*.zip^", "*.iso^", "*.apk^",
    )
)


class RuleIndex:
    """Rules by the token that is rarest according to ``counts``; rules without a token are always tried."""

    def __init__(self, rules: Iterable[Rule], counts: dict[str, int]):
        self.by_token: dict[str | None, list[tuple[Rule, re.Pattern[str]]]] = {None: []}
        for rule in rules:
            token = min(rule.tokens, key=lambda t: (counts.get(t, 0), t), default=None)
            self.by_token.setdefault(token, []).append((rule, re.compile(rule.expression, re.DOTALL)))

    def judge(self, host: str, path: str) -> tuple[str | None, str, str | None]:
        """The site rule that fits (else null), the verdict, and the page pattern that fits (else null).

        The longest fitting site rule decides. Without one, a fitting page
        pattern decides, the longest first; a URL that nothing fits is allowed.
        """
        target = host + path
        tokens = {None, *re.findall(TOKEN, target)}
        fits = [r for t in tokens for r, regex in self.by_token.get(t, ()) if regex.search(target)]
        site, page = (
            max((r for r in fits if r.is_site is kind), key=lambda r: (len(r.pattern), r.pattern), default=None) for kind in (True, False)
        )
        decides = site or page
        return site and site.pattern, decides.verdict if decides else "allow", page and page.pattern


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    end = min((i for c in "/?#" if (i := rest.find(c)) >= 0), default=len(rest))
    host = re.sub("[A-Z]+", lambda m: m[0].lower(), rest[:end])
    return host, re.split("[?#]", rest[end:], maxsplit=1)[0]


def judge_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add host, path, rule, verdict and page_pattern to every row with a ``url``.

    A null URL, or one without ``://``, has an empty host and path and is
    allowed. Rows are treated one by one, so repeated rows and other columns
    stay; existing columns named like an added one are replaced.
    """
    wanted = sorted({t for r in rules for t in r.tokens})
    # One count for each token of the rules: as small as the rule list.
    tokens = F.explode(F.array_distinct(F.regexp_extract_all("url", F.lit(f"({TOKEN})"), 1))).alias("token")
    counts = pages.select(tokens).where(F.col("token").isin(wanted)).groupBy("token").count()
    index = RuleIndex(rules, {r["token"]: r["count"] for r in counts.collect()})
    names = ["host", "path", "rule", "verdict", "page_pattern"]

    @F.pandas_udf(", ".join(f"{n} string" for n in names))
    def judged(url: pd.Series) -> pd.DataFrame:
        parts = [split_url(u) for u in url]
        return pd.DataFrame([(*p, *index.judge(*p)) for p in parts], columns=names)

    out = pages.withColumn("_judged", judged(F.col("url").cast("string")))
    return out.select(*[c for c in pages.columns if c not in names], "_judged.*")


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's URL may be used, by the site rules and then the page rules."""
    judged = judge_urls(read(spark, base_dir, "pages", "page_id", "url"), SITE_RULES + PAGE_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "page_pattern")
