"""URL filtering with allowlist/blocklist rules and association rules mined from labelled URLs.

FP-growth finds the sets of URL tokens associated with the "blocked" label. Both rule types are
matched through an inverted index: each URL is joined on its host suffixes and tokens, so only the
rules indexed under those keys are evaluated. Everything runs in the JVM.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.constants import create_literal_df
from kerbline.functions.logic import all_of
from kerbline.llm.runtime import materialise, join_lookup
from kerbline.operators.joins import broadcast_if_small
from kerbline.operators.reuse import set_aside

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BLOCKED_LABEL = "label:blocked"
_MINED_RULE_SCHEMA = (
    "tokens array<string>, key string, support double, confidence double"
)


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` to ``/``, ``?`` or ``#``, lowercasing ASCII only."""
    return F.translate(
        _extract_url_part(url, 1), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()
    )


def url_path(url: Column) -> Column:
    """Extract the path, up to ``?`` or ``#``. Without ``://``, host and path are empty."""
    return _extract_url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Extract distinct alphanumeric tokens, prefixed by URL component, e.g. ``host:casino``."""

    def tokenise(component: str, group: int) -> Column:
        tokens = F.regexp_extract_all(
            F.lower(_extract_url_part(url, group)), F.lit(r"[\p{L}\p{N}]+"), 0
        )
        return F.transform(
            tokens, lambda token: F.concat(F.lit(f"{component}:"), token)
        )

    return F.array_distinct(
        F.concat(tokenise("host", 1), tokenise("path", 2), tokenise("query", 3))
    )


def create_listed_rules(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Pairs like ``("block", "example.org/es/")`` as rows of ``host``, ``path`` and ``verdict``."""
    rows = []
    for verdict, rule in rules:
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must {ALLOW} or {BLOCK}, got {verdict!r}")
        host, slash, path = rule.partition("/")
        rows.append({"host": host.lower(), "path": slash + path, "verdict": verdict})
    return create_literal_df(spark, rows, "host string, path string, verdict string")


def mine_rules(
    labelled_df: DataFrame,
    min_support: float = 0.001,
    min_count: int = 10,
    min_confidence: float = 0.8,
    basket_tokens: int = 10,
) -> DataFrame:
    """Mine the sets of ``tokens`` that predict a block from rows of ``url`` and ``blocked``.

    A rule's ``support`` is the fraction of all rows that contain its tokens and are blocked. It
    must reach ``min_support`` and cover at least ``min_count`` rows. Its ``confidence`` is the
    fraction of matching rows that are blocked. Supersets of another rule are pruned. ``key`` is
    the rule's rarest token, used as its inverted index key.

    ``basket_tokens`` affects performance only, not the result. One long, heavily duplicated URL
    would make every subset of its tokens frequent, so FP-growth input is capped at that many of
    each URL's most predictive tokens. Longer URLs also go through a level-wise Apriori search,
    and every rule is counted against untruncated URLs. Duplicate rows are counted, rows with null
    labels are ignored, and empty input produces no rules.
    """
    examples = labelled_df.filter(F.col("blocked").isNotNull()).select(
        F.monotonically_increasing_id().alias("example"),
        url_tokens(F.col("url")).alias("has"),
        F.col("blocked").cast("boolean"),
    )
    with set_aside(examples) as examples:
        total_rows = examples.count()
        min_hits = max(min_support * total_rows, min_count, 1)
        if total_rows < min_hits:
            return create_literal_df(labelled_df.sparkSession, [], _MINED_RULE_SCHEMA)
        count_aggs = (F.count("*").alias("rows"), F.count_if("blocked").alias("hits"))
        is_frequent = F.col("hits") >= min_hits
        confidence = F.col("hits") / F.col("rows")
        meets_thresholds = is_frequent & (confidence >= min_confidence)

        postings = examples.select("example", "blocked", F.explode("has").alias("key"))
        with (
            set_aside(
                postings.groupBy("key").agg(*count_aggs).filter(is_frequent)
            ) as frequent_tokens,
            set_aside(_build_baskets(postings, frequent_tokens)) as baskets,
            set_aside(baskets.groupBy("has").agg(*count_aggs)) as basket_counts,
            set_aside(
                _mine_frequent_itemsets(baskets, basket_tokens, min_hits)
            ) as itemsets,
        ):
            count_fn = partial(
                _count_itemsets, baskets=basket_counts, frequent=frequent_tokens
            )
            long_baskets = basket_counts.filter(F.size("has") > basket_tokens).select(
                "has"
            )
            levels = _iter_apriori_levels(
                long_baskets, count_fn, grows=is_frequent & ~meets_thresholds
            )
            itemset_counts = reduce(
                DataFrame.unionByName,
                levels,
                count_fn(itemsets.filter(meets_thresholds)),
            )
            metrics = (
                (F.col("hits") / total_rows).alias("support"),
                confidence.alias("confidence"),
            )
            rules = (
                itemset_counts.filter(meets_thresholds)
                .select("tokens", "key", *metrics)
                .distinct()
            )
            with set_aside(rules) as rules:
                return materialise(_drop_redundant_rules(rules), "url-rules")


def classify_urls(
    pages: DataFrame, listed_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule`` and ``confidence`` to pages.

    ``pages`` must have ``page_id`` and ``url``. A listed rule matches its host and all subdomains
    by path prefix. The longest match takes precedence, and ties resolve to block. If no listed
    rule matches, a page is blocked when its URL contains all tokens of a mined rule. The
    highest-confidence mined rule is reported.

    A URL that is null or has no ``://`` gets an empty host and path, and is allowed. All rows are
    preserved, including those with null or duplicate ids, as are all columns other than these six.
    Either rule table may be empty; a table too large to broadcast uses a shuffle join.
    """
    url = F.col("url")
    join_keys = {"page_id": F.col("page_id"), "url": F.col("url")}
    urls = pages.select(*join_keys)

    max_depth = listed_rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    parsed_urls = urls.withColumns(
        {"own_host": url_host(url), "own_path": url_path(url)}
    )
    suffixes = (
        F.substring_index("own_host", ".", -depth) for depth in range(1, max_depth + 1)
    )
    parsed_urls = parsed_urls.withColumn(
        "host", F.explode(F.array_distinct(F.array(*suffixes)))
    )
    host_matches = parsed_urls.join(
        broadcast_if_small(listed_rules.select("host", "path", "verdict")), "host"
    )
    rule = F.concat("host", "path")
    listed_matches = host_matches.filter(
        F.col("own_path").startswith(F.col("path"))
    ).select(
        *join_keys,
        F.struct(F.length(rule), "verdict", rule.alias("rule")).alias("listed"),
    )
    mined_matches = _match_rules(
        urls.withColumn("has", url_tokens(url)), mined_rules
    ).select(
        *join_keys,
        F.struct("confidence", F.array_join("tokens", " ").alias("rule")).alias(
            "mined"
        ),
    )

    matches_by_page = listed_matches.unionByName(
        mined_matches, allowMissingColumns=True
    ).groupBy(*join_keys)
    best_matches = matches_by_page.agg(
        F.max("listed").alias("listed"), F.max("mined").alias("mined")
    ).select(
        *join_keys,
        "listed.rule",
        F.coalesce("listed.verdict", F.lit(BLOCK)).alias("verdict"),
        F.col("mined.rule").alias("mined_rule"),
        "mined.confidence",
    )
    classified = join_lookup(
        pages.withColumns({"host": url_host(url), "path": url_path(url)}),
        best_matches,
        join_keys,
    )
    return classified.withColumn("verdict", F.coalesce("verdict", F.lit(ALLOW)))


def _extract_url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group), F.lit(""))


def _build_baskets(postings: DataFrame, frequent: DataFrame) -> DataFrame:
    """Return each example's label and frequent tokens (``has``), by descending block rate."""
    scored_token = F.struct((F.col("hits") / F.col("rows")).alias("share"), "key")
    by_example = postings.join(broadcast_if_small(frequent), "key").groupBy(
        "example", "blocked"
    )
    ranked = by_example.agg(
        F.sort_array(F.collect_list(scored_token), asc=False).alias("ranked")
    )
    return ranked.select(F.col("ranked.key").alias("has"), "blocked")


def _mine_frequent_itemsets(
    baskets: DataFrame, max_tokens: int, min_count: float
) -> DataFrame:
    """Run FP-growth on truncated baskets, returning ``tokens``, ``rows`` and ``hits``."""
    num_baskets = baskets.count()
    if num_baskets < min_count:
        itemsets = create_literal_df(
            baskets.sparkSession, [], "items array<string>, freq long"
        )
    else:
        label = F.array_compact(F.array(F.when(F.col("blocked"), _BLOCKED_LABEL)))
        items = baskets.select(
            F.concat(F.slice("has", 1, max_tokens), label).alias("items")
        )
        itemsets = (
            FPGrowth(minSupport=(min_count - 0.5) / num_baskets).fit(items).freqItemsets
        )
    tokens = F.array_sort(F.array_remove("items", _BLOCKED_LABEL)).alias("tokens")
    hits = F.max(F.when(F.array_contains("items", _BLOCKED_LABEL), F.col("freq")))
    return itemsets.groupBy(tokens).agg(F.max("freq").alias("rows"), hits.alias("hits"))


def _count_itemsets(
    sets: DataFrame, baskets: DataFrame, frequent: DataFrame
) -> DataFrame:
    """Compute exact ``rows`` and ``hits`` for each itemset, with its rarest token as ``key``."""
    token_counts = sets.select("tokens", F.explode("tokens").alias("key")).join(
        frequent, "key"
    )
    keyed_itemsets = token_counts.groupBy("tokens").agg(
        F.min_by("key", F.struct("rows", "key")).alias("key")
    )
    totals = (F.sum(name).alias(name) for name in ("rows", "hits"))
    return _match_rules(baskets, keyed_itemsets).groupBy("tokens", "key").agg(*totals)


def _iter_apriori_levels(
    baskets: DataFrame, count_fn: Callable[[DataFrame], DataFrame], grows: Column
) -> Iterator[DataFrame]:
    """Yield the candidate itemsets for minimal rules, with their counts, in increasing size.

    A k-itemset is a candidate only if all its (k-1)-subsets satisfy ``grows``. It is retained only
    if each token excludes an allowed URL that the other tokens match: otherwise the itemset and
    all its supersets have at least the same confidence without that token. Tokens that always
    co-occur are therefore never combined.
    """
    if baskets.isEmpty():
        return
    distinct_tokens = baskets.select(F.explode("has").alias("key")).distinct()
    level = materialise(
        count_fn(distinct_tokens.select(F.array("key").alias("tokens"))), "url-sets"
    )
    allowed_count = F.col("rows") - F.col("hits")
    tokens = F.col("tokens")
    next_token = F.explode(
        F.filter("has", lambda token: token > F.array_max(tokens))
    ).alias("added")
    subset = F.explode(
        F.transform(tokens, lambda token: F.array_except(tokens, F.array(token)))
    )
    while not level.isEmpty():
        yield level
        frontier = level.filter(grows)
        extended = (
            _match_rules(baskets, frontier.select(tokens, "key"))
            .select(tokens, next_token)
            .distinct()
        )
        extended = extended.select(
            F.array_append(tokens, F.col("added")).alias("tokens")
        )
        matched_subsets = extended.select(tokens, subset.alias("subset")).join(
            frontier.select(tokens.alias("subset"), allowed_count.alias("allowed")),
            "subset",
        )
        candidates = matched_subsets.groupBy(tokens).agg(
            F.count("*").alias("growing"), F.min("allowed").alias("fewest")
        )
        with set_aside(
            candidates.filter(F.col("growing") == F.size(tokens))
        ) as candidates:
            next_level = (
                count_fn(candidates)
                .join(candidates, "tokens")
                .filter(allowed_count < F.col("fewest"))
            )
            level = materialise(next_level.select(level.columns), "url-sets")


def _match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join rows to rules on ``key``, keeping pairs where ``has`` contains all the rule's tokens."""
    candidates = df.withColumn("key", F.explode("has")).join(
        broadcast_if_small(rules), "key"
    )
    # Most pairs fail on the rule's first or last token, so check those before building a set.
    prefilters = (
        F.array_contains("has", F.try_element_at("tokens", F.lit(idx)))
        for idx in (1, -1)
    )
    return candidates.filter(
        all_of(prefilters) & (F.size(F.array_except("tokens", "has")) == 0)
    )


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    subset_pairs = _match_rules(rules.select(F.col("tokens").alias("has")), rules)
    supersets = subset_pairs.filter(F.size("has") > F.size("tokens")).select(
        F.col("has").alias("tokens")
    )
    return rules.join(supersets, "tokens", "left_anti")
