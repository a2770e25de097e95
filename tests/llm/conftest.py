import os

import pytest

@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture()
def folder(spark):
    """A new folder below the shared checkpoint folder."""
    from mercado.session import new_run_folder

    return new_run_folder(spark, "tests")


@pytest.fixture(scope="session")
def odd_texts() -> list:
    """Texts made up for the tests: NULL, empty, white space, special strings,
    accents, marks, repeats and one very long text."""
    return [None, "", " ", "\n\n", "Hello  world\t\n it's <|endoftext|> fine", "a  <|endoftext|>", "aaaa " * 40,
            "Éléphant, naïve! ΑΣ 的 🙂 \x1c x", "one", "one", "word " * 30_000]
