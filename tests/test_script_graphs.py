"""Compare downstream script lineage and migration groups with brute-force graph searches."""

import random

import pytest

from emberscope.operators import udfs
from tests.builders import files
from tests.results import rows
from tests.work import measured


class Corpus:
    """Random SQL scripts with dependency cycles, a table read by a third of them, and a null script."""

    def __init__(self, size=100):
        rng = random.Random(size)
        self.paths = [f"sql/{rng.choice('aZé😀')}/{index}.sql" for index in range(size)]

        def sample_names(prefix, pool_size, sample_sizes):
            return {
                path: {
                    f"{prefix}{n}"
                    for n in rng.sample(range(pool_size), rng.choice(sample_sizes))
                }
                for path in self.paths
            }

        self.calls = sample_names("lib.soj_f", size // 2, [0, 0, 0, 0, 0, 1, 2, 3])
        self.reads = sample_names("db.t", size, [1, 1, 2])
        self.writes = sample_names("db.t", size, [0, 1, 1, 2])
        for path in self.paths[::3]:
            self.reads[path].add("db.t0")

    def table(self, spark):
        def build_script(path):
            statements = [f"INSERT INTO {name.upper()}" for name in self.writes[path]]
            statements += [f"select {call}(x), {call}()" for call in self.calls[path]]
            return "\r\n".join(
                statements + [f"-- from {name}" for name in self.reads[path]]
            )

        return files(
            spark,
            "sql_files",
            {path: build_script(path) for path in self.paths} | {"x": None},
        )


@pytest.fixture(params=["one piece", "many pieces"])
def any_limits(request):
    if request.param == "many pieces":
        request.getfixturevalue("tiny_limits")


def test_downstream_scripts_match_breadth_first_search(spark):
    corpus = Corpus()
    frontier = {path: path for path in corpus.paths if corpus.calls[path]}
    expected, unvisited, hops = set(), set(corpus.paths), 0
    while frontier:
        expected |= {(path, hops, source) for path, source in frontier.items()}
        unvisited -= set(frontier)
        sources_by_path = {
            path: [
                source
                for upstream, source in frontier.items()
                if corpus.writes[upstream] & corpus.reads[path]
            ]
            for path in unvisited
        }
        frontier, hops = {
            path: min(sources) for path, sources in sources_by_path.items() if sources
        }, hops + 1

    assert hops > 3 and unvisited
    assert rows(udfs.udf_downstream_scripts(corpus.table(spark))) == expected


def test_migration_groups_match_connected_components(spark, any_limits):
    corpus, groups = Corpus(240), []
    for path in filter(corpus.calls.get, corpus.paths):
        connected_groups = [
            g for g in groups if any(corpus.calls[path] & corpus.calls[p] for p in g)
        ]
        groups = [g for g in groups if g not in connected_groups] + [
            {path}.union(*connected_groups)
        ]

    assert len(groups) > 3
    assert rows(udfs.udf_migration_groups(corpus.table(spark))) == {
        (path, min(group), len(group), len(set().union(*map(corpus.calls.get, group))))
        for group in groups
        for path in group
    }


@pytest.mark.parametrize("length", [12, 3000])
def test_job_count_is_logarithmic_for_randomly_named_dependency_chain(spark, length):
    paths = [f"{n:04d}" for n in random.Random(0).sample(range(length), length)]
    scripts = {path: f"into d.t{n + 1} from d.t{n}" for n, path in enumerate(paths)}
    scripts[paths[0]] += " a.soj_f(x)"
    with measured(spark) as metrics:
        actual = rows(udfs.udf_downstream_scripts(files(spark, "sql_files", scripts)))
    assert actual == {(path, hops, paths[0]) for hops, path in enumerate(paths)}
    assert metrics.jobs <= 11 * (length.bit_length() + 2)


def test_thousands_of_connected_scripts_form_one_migration_group(spark):
    scripts = {f"{n:04d}": f"a.soj_f{n}(x) a.soj_f{n + 1}(x)" for n in range(3000)}
    groups = udfs.udf_migration_groups(files(spark, "sql_files", scripts))
    assert rows(groups) == {(path, "0000", 3000, 3001) for path in scripts}
