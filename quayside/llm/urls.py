"""URL filtering using only built-in Spark functions.

Each rule compiles to a regular expression and the literal tokens that any matching URL must contain. Rules are indexed
by whichever of their tokens occurs in the fewest URLs of the corpus. An equi-join on token finds the candidate rules
for each URL, and only those are evaluated, so the cost per URL barely grows with the number of rules.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    count,
    explode,
    inline,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    substring_index,
    translate,
    when,
)

from quayside.llm.columns import string_or_empty
from quayside.operators.joins import join_aggregate

URL_PATTERN = r"://([^/?#]*)([^?#]*)"
TOKEN_PATTERN = "[a-z0-9]+"
# Added to every URL's tokens and used as the join key for rules with no literal token.
WILDCARD_TOKEN = ""

# (verdict, pattern) pairs for gambling, pharmacy spam, adult content, advertising, account pages and downloads.
DEFAULT_PATTERN_RULES = (
    ("block", "casino"),
    ("block", "poker"),
    ("block", "bets"),
    ("block", "betting"),
    ("block", "cheap*pills"),
    ("block", "viagra"),
    ("block", "payday-loans"),
    ("block", "porn"),
    ("block", "xxx"),
    ("block", "://ads."),
    ("block", "/adserver/"),
    ("block", "/wp-admin/"),
    ("block", "/wp-login.php"),
    ("block", "/login?"),
    ("block", "/cart/*checkout"),
    ("block", ".exe"),
    ("block", ".apk"),
    ("block", ".torrent"),
)


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str]]
) -> DataFrame:
    """Create a DataFrame from a short list of (``verdict``, ``rule``) pairs. Read long lists from storage instead."""
    rule_structs = array(*(struct(lit(verdict), lit(rule)) for verdict, rule in rules))
    return spark.range(0, 1, 1, 1).select(
        inline(rule_structs.cast("array<struct<verdict: string, rule: string>>"))
    )


def classify_urls(
    pages: DataFrame, site_rules: DataFrame, pattern_rules: DataFrame
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, ``verdict`` and the deciding site ``rule`` or ``pattern``.

    Both rule tables have ``verdict`` (allow or block) and ``rule`` columns; rows where either is null are ignored.

    A site rule such as ``example.net/en/`` matches that host and its subdomains by path prefix. A pattern matches
    anywhere in the URL, case-insensitively, with ``*`` as a wildcard. Patterns match whole words only, so ``bets``
    does not match ``alphabets``. Site rules take precedence over patterns, then longer rules over shorter ones, then
    block over allow. Unmatched URLs are allowed. A null URL, or one without ``://``, has an empty host and path.
    """
    page_urls = pages.select("page_id", string_or_empty("url").alias("url"))
    url_tokens = (
        page_urls.select("url")
        .distinct()
        .select("url", explode(_tokenize(col("url"))).alias("token"))
    )
    rules = (
        _compile_sites(site_rules)
        .unionByName(_compile_patterns(pattern_rules))
        .dropna()
    )

    match_target = when(
        col("is_site"), concat(extract_host("url"), extract_path("url"))
    ).otherwise(_ascii_lower(col("url")))
    matches = join_aggregate(
        url_tokens, _index_by_rarest_token(rules, url_tokens), ["token"]
    ).filter(regexp_like(match_target, col("regex")))
    precedence = struct("is_site", length("rule").alias("length"), "verdict", "rule")
    best_matches = matches.groupBy("url").agg(F.max(precedence).alias("winner"))
    return join_aggregate(page_urls, best_matches, ["url"], "left").select(
        "page_id",
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
        when(col("winner.is_site"), col("winner.rule")).alias("rule"),
        coalesce("winner.verdict", lit("allow")).alias("verdict"),
        when(~col("winner.is_site"), col("winner.rule")).alias("pattern"),
    )


def extract_host(url: Column | str) -> Column:
    """Extract the text between the first ``://`` and the next ``/``, ``?`` or ``#``, lowercasing ASCII letters."""
    return _ascii_lower(regexp_extract(url, URL_PATTERN, 1))


def extract_path(url: Column | str) -> Column:
    return regexp_extract(url, URL_PATTERN, 2)


def _index_by_rarest_token(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each rule with its least frequent ``token``, preferring the longest token on ties."""
    rule_tokens = rules.withColumn("token", explode("tokens"))
    frequencies = url_tokens.groupBy("token").agg(count("*").alias("urls"))
    sort_key = struct(coalesce("urls", lit(0)), -length("token"), "token")
    rule_token_counts = rule_tokens.join(frequencies, "token", "left")
    return rule_token_counts.groupBy("is_site", "verdict", "rule", "regex").agg(
        min_by("token", sort_key).alias("token")
    )


def _compile_sites(rules: DataFrame) -> DataFrame:
    host = _ascii_lower(substring_index("rule", "/", 1))
    path = regexp_extract("rule", "(?s)/.*", 0)
    path_regex = when(path == "", r"(?:/|\z)").otherwise(_escape_regex(path))
    # The path is matched as a prefix, so its last word may be partial and cannot be used as a token.
    literal_text = concat(host, regexp_replace(path, r"[A-Za-z0-9]+\z", ""))
    return _compile_rules(
        rules,
        True,
        concat(lit(r"^(?:[^/]*\.)?"), _escape_regex(host), path_regex),
        literal_text,
    )


def _compile_patterns(rules: DataFrame) -> DataFrame:
    whole_word_regex = regexp_replace(
        _escape_regex(_ascii_lower(col("rule"))),
        TOKEN_PATTERN,
        "(?<![a-z0-9])$0(?![a-z0-9])",
    )
    # Atomic groups commit each literal part to its first match, keeping the time linear for any number of wildcards.
    regex = concat(
        lit("(?s)^(?>.*?"),
        replace(whole_word_regex, lit(r"\*"), lit(")(?>.*?")),
        lit(")"),
    )
    return _compile_rules(rules.filter(col("rule") != ""), False, regex, col("rule"))


def _compile_rules(
    rules: DataFrame, is_site: bool, regex: Column, literal_text: Column
) -> DataFrame:
    return rules.select(
        lit(is_site).alias("is_site"),
        "verdict",
        "rule",
        regex.alias("regex"),
        _tokenize(literal_text).alias("tokens"),
    )


def _tokenize(text: Column) -> Column:
    return array_union(
        regexp_extract_all(_ascii_lower(text), lit(TOKEN_PATTERN), 0),
        array(lit(WILDCARD_TOKEN)),
    )


def _escape_regex(text: Column) -> Column:
    return regexp_replace(text, r"\p{Punct}", r"\\$0")


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
