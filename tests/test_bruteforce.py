"""Spark jobs against the plain-Python model on small tables (sf0.001 and the odd copy)."""

import pytest

from cardwarden import schemas
from cardwarden.plans import histories
from tests.bruteforce import Model, history

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, data_dir):
    sf_dir = f"{data_dir}/{request.param}"
    return sf_dir, Model(sf_dir)


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def test_histories(spark, case):
    sf_dir, model = case
    loaded = histories.Loaded(spark, sf_dir)
    assert loaded.days == model.days
    for e in schemas.ENTITIES:
        cols = list(e.columns) + ["deleted_flg", "effective_from", "effective_to"]
        got = [tuple(r) for r in loaded.history(e).select(*cols).collect()]
        assert _sorted(got) == _sorted(history(model.versions[e.name])), e.name
