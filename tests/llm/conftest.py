import os

import pytest


@pytest.fixture(scope="session")
def vocabulary() -> str:
    """JSON text of the public lower-case vocabulary in TOKENIZER_DIR."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()
