"""Group hosts into families by naming pattern to detect bulk registrations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.scale.joins import lookup
from postsieve.scale.stages import pin, pin_measured, run_concurrently
from postsieve.sources.suffixes import Suffixes

MIN_WORD_LETTERS = 3
# Maximum length of a DNS label.
LABEL_LETTERS = 63
# Minimum number of names that must start or end with a word, regardless of input size.
MIN_NAMES = 4
# Minimum lift and log-likelihood ratio of that count relative to the count expected by chance.
MIN_LIFT = 5
MIN_SIGNIFICANCE = 20

_SIGNIFICANCE_EXPR = "names * (log(names) - log_expected)"
_IS_SIGNIFICANT = f"names >= {MIN_NAMES} AND log(names / {MIN_LIFT}) >= log_expected AND {_SIGNIFICANCE_EXPR} >= {MIN_SIGNIFICANCE}"


def assign_name_families(
    hosts: DataFrame, suffixes: Suffixes, min_bulk_hosts: int = 10
) -> DataFrame:
    """Return the ``family`` and family size of each host that has a registrable domain.

    A family is a template such as ``snap*#.co.zz``, where ``*`` matches letters and ``#`` matches digits. The template
    preserves the public suffix and any significant leading or trailing word. For a subdomain, it preserves everything
    except the first label. Families with at least ``min_bulk_hosts`` hosts are flagged as ``bulk``, unless the hosts
    share only their public suffix. Names over the DNS length limit cannot have been registered, so they are excluded
    from word detection and get a generic template.
    """
    parsed_hosts = pin(suffixes.split(hosts)).where("registrable IS NOT NULL")
    parsed_hosts = parsed_hosts.selectExpr(
        "*",
        "substring_index(registrable, '.', 1) AS name",
        "rtrim('0123456789', name) AS stem",
    )
    domains = (
        parsed_hosts.where(f"length(name) <= {LABEL_LETTERS}")
        .select("registrable", "stem")
        .distinct()
    )
    stems = domains.groupBy("stem").agg(F.expr("count(*) AS names"))
    stem_prefixes, stem_suffixes = run_concurrently(
        lambda: find_significant_prefixes(stems).toDF("stem", "opener"),
        lambda: find_significant_prefixes(
            stems.selectExpr("reverse(stem) AS stem", "names")
        ),
    )
    stem_suffixes = stem_suffixes.selectExpr(
        "reverse(stem) AS stem", "reverse(word) AS closer"
    )
    name_parts = lookup(
        lookup(parsed_hosts, stem_prefixes, "stem"), stem_suffixes, "stem"
    ).selectExpr(
        "*",
        "coalesce(opener, '') AS head",
        "if(length(head) + length(closer) <= length(stem), closer, '') AS tail",
        "substring(stem, length(head) + 1, length(stem) - length(head) - length(tail)) AS middle",
    )
    domain_template = f"concat(head, {_to_name_template('middle')}, tail, if(name = stem, '', '#'), '.', suffix)"
    first_label = "substring_index(host, '.', 1)"
    subdomain_template = (
        f"concat({_to_name_template(first_label)}, substring(host, instr(host, '.')))"
    )
    host_families = pin(
        name_parts.selectExpr(
            "host",
            "suffix",
            f"if(host = registrable, {domain_template}, {subdomain_template}) AS family",
        )
    )
    bulk_expr = f"count >= {min_bulk_hosts} AND family != concat('*.', suffix) AS bulk"
    with_counts = lookup(
        host_families, host_families.groupBy("family").count(), "family"
    )
    return with_counts.selectExpr("host", "family", "count AS family_hosts", bulk_expr)


def find_significant_prefixes(stems: DataFrame) -> DataFrame:
    """Return each ``stem`` with its prefix (``word``), if far more ``names`` share that prefix than expected by chance.

    Expected counts come from a first-order Markov chain over letters. Among nested candidates, such as "sna", "snap"
    and "snapb", each stem is assigned the highest-scoring one. Each prefix is then retested on its assigned stems only.
    """
    letters_expr = "regexp_extract(stem, '^[a-z]*', 0) AS letters"
    stems, metrics = pin_measured(
        stems.selectExpr("*", letters_expr), names="coalesce(sum(names), 1)"
    )
    prefixes = stems.where(f"length(letters) >= {MIN_WORD_LETTERS}").selectExpr(
        "*",
        f"explode(transform(sequence({MIN_WORD_LETTERS}, length(letters)), n -> left(letters, n))) AS word",
    )
    bigram_log_probs = (
        stems.selectExpr("names", _explode_bigrams("letters"))
        .groupBy("pair")
        .agg(F.expr("sum(names) AS count"))
        .selectExpr(
            "pair",
            "log(count / sum(count) OVER (PARTITION BY left(pair, 1))) AS log_chance",
        )
    )
    frequent_prefixes = (
        prefixes.groupBy("word")
        .agg(F.expr("sum(names) AS names"))
        .where(f"names >= {MIN_NAMES}")
    )
    candidates = (
        lookup(
            frequent_prefixes.selectExpr("*", _explode_bigrams("word")),
            bigram_log_probs,
            "pair",
        )
        .groupBy("word", "names")
        .agg(
            F.expr(
                f"round(log({metrics['names']}) + sum(log_chance), 9) AS log_expected"
            )
        )
        .where(_IS_SIGNIFICANT)
        .selectExpr("word", "log_expected", f"{_SIGNIFICANCE_EXPR} AS evidence")
    )
    best_prefixes = pin(
        lookup(prefixes, candidates, "word", "inner")
        .groupBy("stem", "names")
        .agg(F.expr("max(struct(evidence, word, log_expected)) AS best"))
        .select("stem", "names", "best.word", "best.log_expected")
    )
    significant = (
        best_prefixes.groupBy("word", "log_expected")
        .agg(F.expr("sum(names) AS names"))
        .where(_IS_SIGNIFICANT)
    )
    return lookup(
        best_prefixes, significant.select("word"), "word", "left_semi"
    ).select("stem", "word")


def _explode_bigrams(text_expr: str) -> str:
    return (
        f"explode(regexp_extract_all(concat('^', {text_expr}), '(?=(..))', 1)) AS pair"
    )


def _to_name_template(text_expr: str) -> str:
    return (
        rf"regexp_replace(regexp_replace({text_expr}, r'\p{{L}}+', '*'), '[0-9]+', '#')"
    )
