"""URL filtering with allow and block rules that are indexed by their rarest literal token.

Each rule is indexed by whichever of its tokens occurs in the fewest input URLs. Joining URL tokens
to this index yields candidate rules, and only their regular expressions are evaluated.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.errors import OptionError
from txrisk.frames import create_local_df
from txrisk.llm.scratch import stored
from txrisk.runtime import materialize

ALLOW, BLOCK = "allow", "block"

# Keywords that indicate gambling, adult, pharmacy, spam and tracking hosts.
BLOCKED_HOST_KEYWORDS = (
    "ads",
    "adserver",
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "gambling",
    "malware",
    "phishing",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "warez",
    "xxx",
)

_TOKEN_PATTERN = "[a-z0-9]+"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Added to every URL's tokens so that rules without a literal token are still evaluated.
_CATCH_ALL_TOKEN = ""


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``.

    In either pattern, ``*`` matches any characters within that URL component and ``^`` matches any
    position not inside an alphanumeric run. Hosts are case-insensitive; paths are case-sensitive.
    Among matching rules, the highest ``priority`` wins, then the longest, then block over allow.
    """

    verdict: str
    host: str
    path: str = ""
    priority: int = 0

    def __post_init__(self) -> None:
        if (
            self.verdict not in (ALLOW, BLOCK)
            or "/" in self.host
            or self.path[:1] not in ("", "/")
        ):
            raise OptionError(
                "A rule allows or blocks; its host has no slash and its path starts with one."
            )

    @property
    def text(self) -> str:
        """The lowercased host pattern concatenated with the path pattern."""
        return _ascii_lower(self.host) + self.path

    def expression(self) -> str:
        """Return the regular expression that matches this rule against ``host + path``."""
        host_regex = _wildcard_to_regex(_ascii_lower(self.host), "[^/]*")
        path_regex = _wildcard_to_regex(self.path, ".*")
        return rf"(?s)\A(?:[^/]*\.)?{host_regex}(?=/|\z){path_regex}"

    def tokens(self) -> list[str]:
        """Return the literals that every matching URL must contain as whole tokens."""
        pattern = _ascii_lower(self.text) + ("*" if self.path else "")
        return sorted(
            set(re.findall(rf"(?<![a-z0-9*]){_TOKEN_PATTERN}(?![a-z0-9*])", pattern))
        )


def build_host_keyword_rules(
    keywords: Sequence[str] = BLOCKED_HOST_KEYWORDS,
) -> list[UrlRule]:
    """Return rules that block hosts containing any of ``keywords``, unless a site rule matches."""
    return [UrlRule(BLOCK, f"*^{keyword}^*", priority=-1) for keyword in keywords]


def apply_url_rules(
    pages_df: DataFrame, rules: Sequence[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Return each page's ``host``, ``path``, winning ``rule``, ``priority`` and ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased;
    the path runs from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    If no rule matches, ``rule`` is null and the verdict is ``default``. Every input row produces
    one output row, even if its ``page_id`` is null or duplicated.
    """
    url_pattern = r"://([^/?#]*)([^?#]*)"
    url = F.coalesce("url", F.lit(""))
    urls_df = pages_df.select(
        "page_id",
        _ascii_lower_column(F.regexp_extract(url, url_pattern, 1)).alias("host"),
        F.regexp_extract(url, url_pattern, 2).alias("path"),
    )
    host_and_path = F.concat("host", "path")
    url_tokens = F.array_distinct(
        F.regexp_extract_all(
            _ascii_lower_column(host_and_path), F.lit(_TOKEN_PATTERN), 0
        )
    )
    url_tokens_df = urls_df.withColumn(
        "token", F.explode(F.array_append(url_tokens, _CATCH_ALL_TOKEN))
    )

    matches_df = url_tokens_df.join(
        build_rule_index(rules, url_tokens_df), "token"
    ).where(F.regexp_like(host_and_path, "expression"))
    precedence = F.struct(
        "priority", F.length("rule").alias("length"), "verdict", "rule"
    )
    join_key = F.struct(*urls_df.columns).alias("key")
    best_matches_df = materialize(
        matches_df.groupBy(join_key).agg(F.max(precedence).alias("fit"))
    )
    verdict = F.coalesce("fit.verdict", F.lit(default)).alias("verdict")
    joined_df = urls_df.select(join_key).join(best_matches_df, "key", "left")
    return joined_df.select("key.*", "fit.rule", "fit.priority", verdict)


def build_rule_index(rules: Sequence[UrlRule], url_tokens_df: DataFrame) -> DataFrame:
    """Index each rule by whichever of its tokens is least frequent in ``url_tokens_df``.

    The index is written to Parquet, so Spark broadcasts it only if its actual size is below the
    session's broadcast join threshold.
    """
    rule_tokens_df = create_local_df(
        url_tokens_df.sparkSession,
        [
            (token, rule.text, rule.expression(), rule.verdict, rule.priority)
            for rule in rules
            for token in rule.tokens() or [_CATCH_ALL_TOKEN]
        ],
        "token string, rule string, expression string, verdict string, priority int",
    )
    token_counts_df = (
        url_tokens_df.join(rule_tokens_df, "token", "left_semi")
        .groupBy("token")
        .count()
    )
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    index_df = (
        rule_tokens_df.join(token_counts_df, "token", "left")
        .groupBy("rule", "expression", "verdict", "priority")
        .agg(F.min_by("token", sort_key).alias("token"))
    )
    return stored(index_df, "url-rules")


def _wildcard_to_regex(pattern: str, wildcard_regex: str) -> str:
    replacements = {"*": wildcard_regex, "^": "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"}
    return "".join(replacements.get(char) or re.escape(char) for char in pattern)


def _ascii_lower(text: str) -> str:
    return text.translate(str.maketrans(_UPPER_CASE, _UPPER_CASE.lower()))


def _ascii_lower_column(text: Column) -> Column:
    return F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())
