import math
import re

import numpy as np
import pandas as pd
import pytest

from feedwright.llm import queries
from feedwright.llm.mixing import cyclic_weights, mix_sources, named_weights
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS

SCHEMA = "doc_id bigint, text string, source string, size string, cell string"


def reference_targets(sizes: dict, weights: dict) -> dict:
    targets, uncapped_sources, budget = {}, set(sizes), sum(sizes.values())
    while True:
        allocations = {
            name: budget
            * weights[name]
            / sum(weights[other] for other in uncapped_sources)
            for name in uncapped_sources
        }
        capped_targets = {
            name: 3 * sizes[name]
            for name in uncapped_sources
            if allocations[name] > 3 * sizes[name]
        }
        if not capped_targets:
            return targets | allocations
        targets, uncapped_sources, budget = (
            targets | capped_targets,
            uncapped_sources - set(capped_targets),
            budget - sum(capped_targets.values()),
        )


def aggregate_by_source(decisions: pd.DataFrame) -> pd.DataFrame:
    return (
        decisions.fillna({"source": "~null"})
        .groupby("source")
        .agg({"size": "sum", "target": "max", "taken": "sum"})
    )


def test_sample_mix_meets_targets_with_exponentially_tilted_rates(
    spark, sample_dir, sample_documents
):
    decisions = queries.source_mix(spark, sample_dir).toPandas().sort_values("doc_id")
    assert list(decisions["size"]) == [
        len(document["text"].split()) for document in sample_documents
    ]
    assert (
        decisions["copies"].between(0, 3).all()
        and (decisions["taken"] == decisions["copies"] * decisions["size"]).all()
    )
    totals = aggregate_by_source(decisions)
    weights = {name: 1 + i % 3 for i, name in enumerate(sorted(totals.index))}
    assert dict(totals["target"]) == pytest.approx(
        reference_targets(dict(totals["size"]), weights)
    )
    np.testing.assert_allclose(totals["taken"], totals["target"], rtol=0.01)

    for _, group in decisions.groupby("source"):
        assert (group["rate"] * group["size"]).sum() == pytest.approx(
            group["target"].max(), rel=1e-6
        )
        unclipped = group[group["rate"].between(1e-3, 2.999)]
        tilts = np.log(unclipped["rate"]) / unclipped["size"]
        np.testing.assert_allclose(tilts, tilts.median(), rtol=0.02, atol=1e-8)


def test_handles_edge_case_rows_skew_and_capped_sources(spark):
    rows = [(n, "w " * 10, "hot") for n in range(3000)]
    rows += [(5000 + n, "w " * (1 + n * n % 997), "Z") for n in range(100)]
    rows += [(6000 + n, text, "😀") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(None, "w " * (n + 1), None) for n in range(200)]
    rows += [
        (7000, None, "a"),
        (7001, "w " * 200_000, "\uff21"),
        (7002, "w w", "é"),
        (7002, "w w", "é"),
    ]
    documents_df = make_df(spark, [(*row, "own", "own") for row in rows], SCHEMA)
    mix = mix_sources(documents_df, cyclic_weights([1, 2, 3]))
    decisions = mix.decisions().toPandas()

    sizes = dict.fromkeys(["Z", "a", "hot", "é", "\uff21", "😀", "~null"], 0)
    for _, text, source in rows:
        sizes[source or "~null"] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    totals = aggregate_by_source(decisions)
    assert (
        len(decisions) == len(rows)
        and dict(totals["size"]) == sizes
        and decisions["copies"].between(0, 3).all()
    )
    targets = reference_targets(
        sizes, {name: 1 + i % 3 for i, name in enumerate(sizes)}
    )
    assert dict(totals["target"]) == pytest.approx(targets)
    assert (totals["taken"] - totals["target"]).drop("\uff21").abs().max() <= 10

    mixed_df = mix.mixed_documents()
    assert mixed_df.columns == documents_df.columns
    assert not re.search(
        "Python|Arrow|Pandas", mixed_df._jdf.queryExecution().executedPlan().toString()
    )
    assert collect_sorted_rows(mixed_df.groupBy("size", "cell").count()) == [
        ("own", "own", decisions["copies"].sum())
    ]
    repartitioned_mix = mix_sources(
        documents_df.repartition(5), cyclic_weights([1, 2, 3])
    )
    assert collect_sorted_rows(repartitioned_mix.decisions()) == collect_sorted_rows(
        mix.decisions()
    )


def test_zero_size_power_gives_uniform_rate_per_source(spark):
    rows = [(n, "w " * (1 + n % 40), "abc"[n % 3]) for n in range(1200)]
    mix = mix_sources(
        make_df(spark, rows, SCHEMA),
        named_weights({"a": 3, "b": 1}),
        share=0.5,
        size_power=0,
    )
    rates = collect_sorted_rows(mix.decisions().select("source", "rate").distinct())
    assert [name for name, _ in rates] == ["a", "b", "c"]
    assert all(
        math.isclose(rate, expected)
        for (_, rate), expected in zip(rates, [9 / 8, 3 / 8, 0])
    )


@pytest.mark.parametrize("key", [7, None])
def test_source_with_only_duplicate_rows_meets_target(spark, key):
    rows = [(key, "w " * 10, "repeats")] * 1000 + [
        (n, "w " * 10, "varied") for n in range(2000)
    ]
    documents_df = make_df(
        spark, [(*row, "own", "own") for row in rows], SCHEMA
    ).repartition(7)
    mix = mix_sources(documents_df, named_weights({"repeats": 9, "varied": 11}))
    duplicates_df = mix.decisions().where("source = 'repeats'")
    assert collect_sorted_rows(duplicates_df.groupBy("copies").count()) == [
        (1, 650),
        (2, 350),
    ]
    assert collect_sorted_rows(mix.mixed_documents().groupBy("source").count()) == [
        ("repeats", 1350),
        ("varied", 1650),
    ]
