"""The quality classifier: its trees against plain walks and sums, its scores on held-out text (all made up)."""

import random

import numpy as np
import pytest

from tillwise.llm import quality_trees as qt


def drawn(n=3000, seed=6):
    draw = np.random.default_rng(seed)
    x = np.round(draw.normal(size=(n, 4)), 2)
    return x, ((x[:, 0] > 0.3) ^ (x[:, 2] > -0.5)).astype(float)


def walk(trees, row):
    total = trees.start
    for feature, threshold, leaf in zip(trees.feature, trees.threshold, trees.leaf):
        node = 0
        while node < len(feature):
            node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
        total += leaf[node - len(feature)]
    return 1 / (1 + np.exp(-total))


def test_arrays_score_like_a_walk_through_each_tree():
    x, y = drawn()
    trees = qt.fit_trees(x, y, trees=20, depth=3)
    assert np.allclose(trees.scores(x[:300]), [walk(trees, row) for row in x[:300]])
    other, truth = drawn(seed=7)
    assert ((trees.scores(other) > 0.5) == truth).mean() > 0.98
    assert len(trees.scores(x[:0])) == 0


def test_first_split_is_the_best_of_all():
    x, y = drawn(300)
    trees = qt.fit_trees(x, y, trees=1, depth=1)
    slope, weight = y - y.mean(), y.mean() * (1 - y.mean())

    def gain(f, cut):
        left = x[:, f] <= cut
        return sum(slope[side].sum() ** 2 / (weight * side.sum() + qt.SHRINK) for side in (left, ~left))

    cuts = [(f, c) for f in range(4) for c in np.quantile(x[:, f], np.linspace(0, 1, qt.BINS + 1)[1:-1], method="lower")]
    assert gain(trees.feature[0, 0], trees.threshold[0, 0]) == pytest.approx(max(gain(f, c) for f, c in cuts))


def test_one_class_or_no_labels():
    x = np.zeros((5, 3))
    assert qt.fit_trees(x, np.ones(5)).scores(x) == pytest.approx(1)
    assert qt.fit_trees(x, np.zeros(5)).scores(x) == pytest.approx(0)
    assert qt.fit_trees(np.empty((0, 0)), np.empty(0)).scores(x) == pytest.approx(0)
    assert qt.fit_trees(x, np.array([1.0, 0, 0, 1, 0])).scores(x) == pytest.approx(0.4)  # nothing to split by


def test_scores_of_held_out_and_odd_text(spark, docs, clashing, no_docs):
    draw = random.Random(8)
    words = [f"{a}{b}" for a in ("lo", "mi", "ta", "ren", "su") for b in ("ka", "del", "no", "fi", "ra", "s")]

    def text(good):
        found = draw.choices(words, k=draw.randint(30, 200))
        return " ".join(found) + "." if good else " ".join(w + draw.choice(["%%%", "&&&", "$$$"]) for w in found)

    rows = [(text(i % 3 > 0), int(i % 3 > 0)) for i in range(600)]
    trees = qt.fit_quality(spark.createDataFrame(rows[:400], "text string, quality int").repartition(3))
    fresh = spark.createDataFrame([(i, t, q) for i, (t, q) in enumerate(rows[400:])], "doc_id long, text string, quality int")
    assert all((r.score > 0.5) == bool(r.quality) for r in qt.score_quality(fresh, trees).collect())
    found = qt.score_quality(clashing, trees).collect()
    assert len(found) == docs.count() and all(0 <= r.score <= 1 for r in found) and {r.size for r in found} == {"given"}
    assert len({r.score for r in found if not (r.text or "").strip()}) == 1  # NULL, empty and blank texts
    assert qt.score_quality(no_docs, trees).count() == 0
