import random

import pytest

from postsieve.learning import classifiers
from postsieve.learning.families import assign_name_families
from postsieve.operators.dns import mx_verdicts
from postsieve.plans import learning
from postsieve.sources.releases import Release
from postsieve.sources.suffixes import SuffixRules
from postsieve.sources.tables import TableReader
from tests.support.model import extract_page_matches
from tests.support.rows import (
    assert_same_rows,
    at,
    create_df,
    collect_tuples,
    write_tables,
)

# Only this dataset has enough holdout hosts for the stricter quality threshold.
MORE_TABLE_SETS = ["sf0.1"]


def labels_by_name(model):
    return dict.fromkeys(map(str.lower, model.listed), 1) | {
        row[-1]: 0 for row in model.sql("service_hosts")
    }


def labels_by_behaviour(model):
    return {
        host: int(verdict == "throwaway")
        for host, verdict, *_ in model.sql("host_signups")
    }


def test_holdout_labels_do_not_leak_into_scores(spark, data_folder, tmp_path):
    tables = TableReader(spark, data_folder("sf0.001"))
    release = Release.read(tables)
    mx_results_df = mx_verdicts(tables["dns_lookups"])
    train_lines_df = (
        release.listed()
        .where(f"NOT {classifiers.HOLDOUT_CONDITION}")
        .selectExpr("'domains.txt' AS file_name", "host AS line")
    )

    def train_and_score(label_release, model_name):
        examples_df = classifiers.build_behaviour_examples(
            tables["signups"], label_release, mx_results_df
        ).checkpoint()
        return sorted(
            collect_tuples(
                classifiers.score(
                    classifiers.train(examples_df, str(tmp_path / model_name)),
                    examples_df,
                )
            )
        )

    with_holdout = train_and_score(release, "whole")
    without_holdout = train_and_score(Release(train_lines_df), "without")
    assert [row[1] for row in with_holdout] != [row[1] for row in without_holdout]
    assert [row[3] for row in with_holdout] == pytest.approx(
        [row[3] for row in without_holdout], abs=2e-6
    )


@pytest.mark.parametrize("others", [600, 60_000])
def test_synthetic_name_families_are_detected_regardless_of_list_size(others):
    rng = random.Random(2)

    def generate_hosts(template, count):
        names = (
            "".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(4))
            for _ in range(count)
        )
        return {
            template.replace("*", name).replace("#", str(rng.randrange(100))): template
            for name in names
        }

    bulk_hosts = (
        generate_hosts("snap*.co.zz", 40)
        | generate_hosts("*-inbox#.test", 30)
        | generate_hosts("*.box.owner.test", 12)
    )
    bulk_hosts |= generate_hosts("snap*.test", 100) | generate_hosts(
        "temporaryinboxservice*.test", 20
    )
    family_by_host = (
        bulk_hosts | generate_hosts("*.test", others) | generate_hosts("#*.test", 2)
    )
    sizes = {
        family: list(family_by_host.values()).count(family)
        for family in set(family_by_host.values())
    }
    families_df = assign_name_families(
        create_df("host string", zip([*family_by_host, "co.zz", "no.suffix"])),
        SuffixRules([("test", "normal"), ("co.zz", "normal")]),
    )
    assert_same_rows(
        families_df,
        [
            (host, family, sizes[family], host in bulk_hosts)
            for host, family in family_by_host.items()
        ],
    )


def test_learned_pattern_generalises_to_unseen_pages(spark, tmp_path):
    long_tag = f'<td class="c(x)" title="{"long " * 60}" id="r{{n}}">'
    layouts = {
        1: long_tag + " @{host}</td>",
        2: '<a href="#{n}" data-domain="{host}">use</a>',
    }

    def render_page(layout, host_ids):
        rows = "".join(layout.format(n=n, host=f"h{n}.test") for n in host_ids)
        return (
            f'<script src="app.min.js"></script>{rows}<footer><b>h0.test</b></footer>'
        )

    old_layout = "<option>{host}</option>"
    bodies = [(feed_id, 0, render_page(old_layout, [1, 2])) for feed_id in (1, 2, 3, 4)]
    bodies += [
        (feed_id, day, render_page(layouts[feed_id], range(4 * day, 4 * day + 4)))
        for feed_id in layouts
        for day in (1, 2)
    ]
    # Feed 1 also has an outage, feed 3 has an outage but no layout change, and feed 4 reverts to its old layout.
    bodies += [
        (1, 3, render_page(old_layout, [])),
        (3, 1, render_page(old_layout, [])),
        (4, 1, render_page(layouts[1], range(8))),
        (4, 2, render_page(old_layout, [1])),
    ]
    data_dir = write_tables(
        tmp_path,
        feeds=[(feed_id, "site", "html") for feed_id in (1, 2, 3, 4)],
        payloads=[
            (n, n, feed_id, 1, at(day), 200, body.encode())
            for n, (feed_id, day, body) in enumerate(bodies)
        ]
        * 2,
        suffix_rules=[(1, "test")],
        published_lines=[(at(), "domains.txt", f"h{n}.test") for n in range(0, 12, 2)],
    )
    learned_patterns = collect_tuples(learning.feed_pattern_learning(spark, data_dir))
    assert_same_rows(
        [(row[0], *row[2:]) for row in learned_patterns],
        [(1, at(1), 3, 2, 8, 4), (2, at(1), 2, 2, 8, 4)],
    )
    for feed_id, pattern, *_ in learned_patterns:
        assert extract_page_matches(
            render_page(layouts[feed_id], [700, 701]), [pattern]
        ) == ["h700.test", "h701.test"]


@pytest.mark.parametrize(
    "job",
    [
        learning.host_name_families,
        learning.feed_pattern_learning,
        learning.host_name_classifier,
    ],
)
def test_learning_jobs_return_no_rows_for_empty_input(spark, data_folder, job):
    assert job(spark, data_folder("empty")).isEmpty()
