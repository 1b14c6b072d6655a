import pytest

from tests.llm import corpora


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    """Write edge-case rows to every table, plus columns that collide with internal column names."""
    docs = corpora.make_edge_case_rows()
    benchmark = [(1, None), (2, ""), (3, "two words"), (3, "two words"), (None, "one")]
    toxicity_labels = [
        (0, 1),
        (0, 1),
        (1, 0),
        (-3, 0),
        (2, None),
        (None, 1),
        (999, 1),
        (7, 5),
    ]
    data_dir = tmp_path_factory.mktemp("odd_corpus")
    return corpora.write_corpus(
        data_dir, docs, benchmark, toxicity_labels, corpora.CLASHING_COLUMNS
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return corpora.write_corpus(tmp_path_factory.mktemp("empty_corpus"), [])


@pytest.fixture(params=["small_data", "odd_corpus", "empty_corpus"])
def any_corpus(request):
    return request.getfixturevalue(request.param)
