"""Jobs that train models and learn patterns from the lists."""

from pyspark.sql import DataFrame, SparkSession

from postsieve.learning import classifiers
from postsieve.learning.families import assign_name_families
from postsieve.learning.page_patterns import learn_patterns
from postsieve.operators import dns
from postsieve.scale.stages import pin, run_concurrently
from postsieve.sources.fetches import read_with_suffixes
from postsieve.sources.releases import Release
from postsieve.sources.suffixes import SuffixRules
from postsieve.sources.tables import TableReader
from postsieve.storage.folders import Folder, VersionedDirectory
from postsieve.storage.tables import save_table


def _train_and_score(examples: DataFrame, out: Folder) -> DataFrame:
    """Train and save a ``model``, score all examples with the saved model, and write holdout metrics to ``quality``."""
    examples = pin(examples)
    with VersionedDirectory(out / "model").writing() as model_folder:
        model = classifiers.train(examples, model_folder.path)
    scored = pin(classifiers.score(model, examples))
    save_table(classifiers.evaluate_holdout(scored), out / "quality")
    return scored


def host_name_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score domains on lexical features, the only signal available for a newly seen domain.

    Trains on listed hosts and service catalogue hosts. Writes the ``model`` and its holdout metrics (``quality``).
    """
    tables = TableReader(spark, data_dir)
    examples = classifiers.build_name_examples(Release.read(tables), tables["services"])
    return _train_and_score(examples, Folder.for_job(spark, "name-model", out_dir))


def host_behaviour_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score sign-up domains on usage and mail routing features to find domains that the feeds miss.

    High-scoring unlisted domains are listing candidates. Writes the ``model`` and its holdout metrics (``quality``).
    """
    tables = TableReader(spark, data_dir)
    release, verdicts = run_concurrently(
        lambda: Release.read(tables), lambda: dns.mx_verdicts(tables["dns_lookups"])
    )
    examples = classifiers.build_behaviour_examples(
        tables["signups"], release, verdicts
    )
    return _train_and_score(examples, Folder.for_job(spark, "behaviour-model", out_dir))


def host_name_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a name template to each listed domain. A widely shared template suggests automated registration."""
    tables = TableReader(spark, data_dir)
    release, suffixes = run_concurrently(
        lambda: Release.read(tables), lambda: SuffixRules.load(tables["suffix_rules"])
    )
    return assign_name_families(
        release.listed().selectExpr("lower(host) AS host").distinct(), suffixes
    )


def feed_pattern_learning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a new pattern for each HTML feed whose pattern no longer matches, and report what it would recover."""
    tables = TableReader(spark, data_dir)
    fetches, suffixes = read_with_suffixes(tables, lambda feeds: feeds.of_type("html"))
    return learn_patterns(fetches, suffixes, Release.read(tables).listed())
