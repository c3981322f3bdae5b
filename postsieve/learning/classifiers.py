"""Classifiers that score how likely a host is a throwaway one.

An example is a ``host`` with a ``label``, a ``held_out`` flag and a bag of ``tokens``. Both models are
logistic regressions over hashed tokens, so their size does not grow with the data.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.functions.hosts import extract_email_local_part
from postsieve.functions.sql import EMPTY_STRING_ARRAY, exprs
from postsieve.operators.catalogue import service_hosts
from postsieve.operators.signups import deduplicate_signups
from postsieve.scale.joins import lookup
from postsieve.scale.ordering import with_running_total
from postsieve.scale.stages import pin
from postsieve.sources.releases import Release

HOLDOUT_CONDITION = "left(sha1(host), 1) IN ('0', '1', '2', '3')"
NUM_FEATURES = 2**16


def name_tokens(host: str) -> str:
    """Character n-grams of a host, and the shape of its name."""
    marked = f"concat('^', {host}, '$')"
    grams = (f"regexp_extract_all({marked}, '(?s)(?=(.{{{n}}}))', 1)" for n in (3, 4))
    shape = f"regexp_replace(regexp_replace({host}, '[a-z]+', 'a'), '[0-9]', '0')"
    return f"concat({', '.join(grams)}, array(concat('shape:', {shape}), concat('digits:', {host} RLIKE '[0-9]')))"


def build_name_examples(release: Release, services: DataFrame) -> DataFrame:
    """Listed hosts against the hosts of catalogued services, by name alone. A host in both is a service's."""
    listed = release.listed().selectExpr("lower(host) AS host", "1 AS label")
    regular = service_hosts(services).selectExpr("host", "0 AS label")
    labelled = listed.union(regular).groupBy("host").agg(F.expr("min(label) AS label"))
    return labelled.selectExpr(
        "*", f"{HOLDOUT_CONDITION} AS held_out", f"{name_tokens('host')} AS tokens"
    )


def build_behaviour_examples(
    signups: DataFrame, release: Release, mx_verdicts: DataFrame
) -> DataFrame:
    """Every sign-up host, described by its sign-ups, its DNS answers, its name and its neighbours' labels."""
    mailbox = extract_email_local_part("email")
    usage = (
        deduplicate_signups(
            signups,
            "site_id",
            "signed_up_at",
            "account_id IS NULL AS anonymous",
            f"{mailbox} RLIKE '[0-9]' AS numbered",
            f"contains({mailbox}, '.') AS dotted",
        )
        .where("host IS NOT NULL")
        .groupBy("host")
        .agg(
            *exprs(
                "count(*) AS signups",
                "min(site_id) = max(site_id) AS one_site",
                "(unix_seconds(max(signed_up_at)) - unix_seconds(min(signed_up_at))) / 3600 AS hours",
                *(
                    f"int(round(avg(int({flag})) * 4)) AS {flag}"
                    for flag in ("anonymous", "numbered", "dotted")
                ),
            )
        )
    )
    hosts = pin(
        usage.join(release.listed(), "host", "left")
        .join(mx_verdicts.select("host", "servers", "reason"), "host", "left")
        .selectExpr(
            "*", "int(listed IS NOT NULL) AS label", f"{HOLDOUT_CONDITION} AS held_out"
        )
    )
    volume = "int(log2(signups))"
    facts = {
        "signups": volume,
        "sites": f"{volume}, '/', one_site",
        "span": f"{volume}, '/', int(log2(1 + hours))",
        "anonymous": "anonymous",
        "numbered": "numbered",
        "dotted": "dotted",
        "mail": "coalesce(reason, 'none')",
        "servers": "coalesce(array_size(servers), -1)",
    }
    described = ", ".join(
        f"concat('{name}:', {value})" for name, value in facts.items()
    )
    tokens = f"concat(array({described}), coalesce(company, {EMPTY_STRING_ARRAY}), {name_tokens('host')})"
    return hosts.join(_neighbour_label_tokens(hosts), "host", "left").selectExpr(
        "host", "label", "held_out", f"{tokens} AS tokens"
    )


def _neighbour_label_tokens(hosts: DataFrame) -> DataFrame:
    """Tokens for how many of the other training hosts on each of a host's mail servers are listed.

    A host's own label is left out of its counts, and held-out labels enter none.
    """
    links = hosts.selectExpr(
        "host",
        "int(NOT held_out) AS known",
        "if(held_out, 0, label) AS listed",
        "explode(servers) AS server",
    )
    totals = links.groupBy("server").agg(
        *exprs("sum(known) AS all_known", "sum(listed) AS all_listed")
    )
    share = "int(10 * (all_listed - listed + 0.5) / (all_known - known + 1))"
    evidence = "least(int(log2(all_known - known + 1)), 3)"
    company = f"sort_array(collect_set(concat('company:', {share}, '/', {evidence}))) AS company"
    return lookup(links, totals, "server").groupBy("host").agg(F.expr(company))


def train(examples: DataFrame, path: str) -> PipelineModel:
    """Fit a model to the examples that are not held out, save it, and return it as loaded from there."""
    # One blank example of each label acts as a prior, and keeps the fit defined when a label is absent.
    prior = examples.sparkSession.sql(
        f"SELECT explode(array(0, 1)) AS label, {EMPTY_STRING_ARRAY} AS tokens"
    )
    stages = [
        HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=NUM_FEATURES,
            binary=True,
        ),
        # Standardising would blow up the many rare tokens, and the model would learn names by heart.
        LogisticRegression(maxIter=25, regParam=0.01, standardization=False),
    ]
    Pipeline(stages=stages).fit(
        examples.where("NOT held_out").select("label", "tokens").union(prior)
    ).save(path)
    return PipelineModel.load(path)


def score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Each example's ``score`` from 0 to 1; higher means more likely throwaway."""
    probability = F.round(vector_to_array(F.col("probability"))[1], 6)
    return model.transform(examples).select(
        "host", "label", "held_out", probability.alias("score")
    )


def evaluate_holdout(scored: DataFrame) -> DataFrame:
    """One row with the held-out hosts of each label and the exact area under the ROC curve, null without both."""
    by_score = (
        scored.where("held_out")
        .groupBy("held_out", "score")
        .agg(
            *exprs(
                "count_if(label = 1) AS positives", "count_if(label = 0) AS negatives"
            )
        )
    )
    return (
        with_running_total(by_score, ["held_out"], ["score"], "negatives")
        .selectExpr("*", "total_before + negatives / 2 AS beaten")
        .selectExpr(
            "coalesce(sum(positives), 0) AS throwaway_hosts",
            "coalesce(sum(negatives), 0) AS other_hosts",
            "try_divide(sum(positives * beaten), double(sum(positives)) * sum(negatives)) AS roc_area",
        )
    )
