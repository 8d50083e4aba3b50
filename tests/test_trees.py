"""The boosted-tree challenger on small rows built by the test."""

from itertools import combinations

import numpy as np
import pytest

from scorecraft import config
from scorecraft.plans import inputs, serving
from scorecraft.sources import read_table


def leaf_of(nodes: dict, request) -> float:
    """Value of the leaf that a request reaches, step by step."""
    place = 1
    while nodes[place]["variable"] is not None:
        node = nodes[place]
        x = request[node["variable"]]
        left = node["missing_left"] if x is None else x in node["categories"] if node["categories"] is not None else x <= node["threshold"]
        place = 2 * place + (not left)
    return nodes[place]["value"]


def test_requests_are_answered_by_the_model_they_name(spark, sf0001):
    got = {r["request_id"]: r for r in serving.score_requests(spark, sf0001).collect()}
    champion = {r["request_id"]: r for r in serving.score_applicants(spark, sf0001).collect()}
    requests = {r["request_id"]: r for r in inputs.applications(spark, sf0001).collect()}
    forest = {}
    for r in read_table(spark, sf0001, "tree_nodes").collect():
        forest.setdefault(r["tree_id"], {})[r["node_id"]] = r
    points = np.array(sorted(map(tuple, read_table(spark, sf0001, "calibration_points").select("raw_pd", "calibrated_pd").collect())))
    assert got.keys() == champion.keys() == requests.keys()
    for i, r in got.items():
        asked, own = requests[i]["model"], champion[i]
        assert (r["model"], r["valid"], r["errors"], r["warnings"]) == (asked, own["valid"], own["errors"], own["warnings"])
        by_champion, by_challenger = own["valid"] and asked != "challenger", own["valid"] and asked in ("challenger", "both")
        assert [r[f"champion_{c}"] for c in ("score", "pd", "grade", "reasons")] == [own[c] if by_champion else None for c in ("score", "pd", "grade", "reasons")]
        if not by_challenger:
            assert r["challenger_score"] is r["challenger_pd"] is r["challenger_grade"] is r["challenger_reasons"] is r["score_gap"] is None
            continue
        margin = sum(leaf_of(tree, requests[i]) for tree in forest.values())
        pd = np.interp(1 / (1 + np.exp(-margin)), *points.T)
        assert r["challenger_pd"] == pytest.approx(pd, abs=5.1e-7)
        assert r["challenger_score"] == pytest.approx(config.OFFSET - config.FACTOR * np.log(pd / (1 - pd)), abs=0.0501)
        sizes = [x["attribution"] for x in r["challenger_reasons"]]
        assert len(sizes) <= 3 and sizes == sorted(sizes, reverse=True) and all(x >= 0 for x in sizes)
        assert r["score_gap"] == (pytest.approx(r["challenger_score"] - r["champion_score"], abs=1e-6) if by_champion else None)
