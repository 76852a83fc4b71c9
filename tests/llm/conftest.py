import os

import pytest


@pytest.fixture()
def shared(spark, tmp_path):
    """A folder for files that operators write."""
    return f"file://{tmp_path}"


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture()
def documents(spark):
    """Makes documents with an extra column whose name operators use themselves."""
    def make(*texts, ids=None):
        rows = [(i, t, "en", 0.5) for i, t in zip(ids or range(len(texts)), texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    return make
